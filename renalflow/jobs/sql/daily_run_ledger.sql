-- The rows that each job selects on each date of the example fortnight.
WITH selected AS (
    SELECT 'static' AS job, day FROM {{static_features}}
    UNION ALL SELECT 'monitor', day FROM {{monitor_rows}}
    UNION ALL SELECT 'cohort', day + 1 FROM {{active_sessions}}
),
runs AS (
    SELECT unnest(['static', 'monitor', 'cohort']) AS job,
           DATE '2024-02-19' + range::INT AS run_date
    FROM range(14)
)
SELECT runs.job, run_date, count(day) AS rows_selected,
       if(rows_selected = 0, 'empty', 'sent') AS outcome
FROM runs LEFT JOIN selected ON selected.job = runs.job AND day = run_date
GROUP BY runs.job, run_date
