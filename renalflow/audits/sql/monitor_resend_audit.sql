-- A replay of runs every three minutes, each selecting a tag's three newest readings.
WITH readings AS (
    SELECT DISTINCT id, nfcno, day, hddate
    FROM {{treating_readings}}
    WHERE nfcno IS NOT NULL AND hddate IS NOT NULL
),
runs AS (
    SELECT day, day + to_minutes(unnest(range(0, 24 * 60, 3))) AS run_time
    FROM (SELECT DISTINCT day FROM readings)
),
selections AS (
    SELECT unnest(max_by(id, (hddate, id), 3)) AS id
    FROM readings JOIN runs USING (day)
    WHERE hddate <= run_time
    GROUP BY nfcno, run_time
)
SELECT nfcno, day, count(*) AS readings, coalesce(sum(times), 0)::BIGINT AS sends,
       count(*) FILTER (times IS NULL) AS never_sent, count(*) FILTER (times > 1) AS sent_again
FROM readings LEFT JOIN (SELECT id, count(*) AS times FROM selections GROUP BY id) USING (id)
GROUP BY nfcno, day
