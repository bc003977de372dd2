-- Figures per tag and half hour.
SELECT nfcno, time_bucket(INTERVAL 30 MINUTE, hddate) AS period_start, count(*) AS readings,
       min(systolic) FILTER (systolic > 0) AS min_systolic,
       avg(pulse) FILTER (pulse > 0) AS mean_pulse,
       max(ufrate::DOUBLE * factor) FILTER (isfinite(ufrate)) AS max_uf_rate
FROM (SELECT DISTINCT * FROM {{treating_readings}})
WHERE nfcno IS NOT NULL AND hddate IS NOT NULL
GROUP BY ALL
