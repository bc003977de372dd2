-- Each machine's runs of readings at most 30 minutes apart.
WITH gaps AS (
    SELECT id, machineid, hddate,
           epoch_us(hddate)
               - epoch_us(lag(hddate) OVER (PARTITION BY machineid ORDER BY hddate, id)) AS gap,
           coalesce(gap > 30 * 60 * 1000000, true) AS begins
    FROM (SELECT DISTINCT * FROM {{treating_readings}})
    WHERE machineid != '' AND hddate IS NOT NULL
)
SELECT machineid, min(hddate) AS first_time, max(hddate) AS last_time, count(*) AS readings,
       max(gap) FILTER (begins) // 1000000 AS silence_seconds
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY machineid ORDER BY hddate, id) AS run FROM gaps)
GROUP BY machineid, run
