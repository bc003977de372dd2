-- Unbroken runs of alerts. In a run, a row's place less its place among alerts is constant.
WITH verdicts AS (
    SELECT *, lead(predictiondate) OVER series AS next_time, row_number() OVER series AS place,
           place - sum((result = '1')::INT) OVER series AS run
    FROM {{numbered_predictions}}
    WHERE patientuuid IS NOT NULL AND result IN ('0', '1')
    WINDOW series AS (PARTITION BY patientuuid, category, day ORDER BY predictiondate, id)
)
SELECT first(id ORDER BY place) AS first_id, patientuuid, category, min(predictiondate) AS started,
       max(predictiondate) AS ended, count(*) AS alerts, last(next_time ORDER BY place) AS cleared
FROM verdicts
WHERE result = '1'
GROUP BY patientuuid, category, day, run
