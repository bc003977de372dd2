-- Per job and day, the ids expected against the ids stored.
WITH due AS (
    SELECT 'cohort' AS job, day, patientid AS subject FROM {{active_sessions}}
    UNION SELECT 'monitor', day, chartid FROM {{active_sessions}}
),
kept AS (
    SELECT 'cohort' AS job, predictiondate::DATE - 1 AS day, patientid AS subject FROM predictions
    UNION SELECT 'monitor', predictiondate::DATE, patientuuid FROM predictions
)
SELECT job, day, count(due.subject) AS expected,
       count(*) FILTER (due.subject = kept.subject) AS scored,
       expected - scored AS missing, count(kept.subject) - scored AS stray
FROM due FULL JOIN kept USING (job, day, subject)
WHERE subject IS NOT NULL
GROUP BY job, day
