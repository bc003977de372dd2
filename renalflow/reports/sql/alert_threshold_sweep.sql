-- Alerts and alerted subjects per model and candidate threshold.
SELECT category, step::INT AS step, count(*) FILTER (p >= step / 20) AS alerts,
       count(DISTINCT (patientid, patientuuid)) FILTER (p >= step / 20) AS subjects,
       alerts / count(*) AS alert_share
FROM (SELECT *, unnest(range(21)) AS step FROM {{numbered_predictions}} WHERE p IS NOT NULL)
GROUP BY category, step
