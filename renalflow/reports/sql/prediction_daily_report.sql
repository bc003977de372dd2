-- Each model's day in figures.
SELECT category, day, count(*) AS row_count, count(*) FILTER (result = '1') AS alerts,
       count(*) FILTER (result IS NULL) AS unanswered, avg(p) AS mean_probability,
       count(*) FILTER (result IN ('0', '1') AND (result = '1') != (p >= t)) AS contradictions,
       count(DISTINCT t) AS thresholds
FROM {{numbered_predictions}}
GROUP BY category, day
