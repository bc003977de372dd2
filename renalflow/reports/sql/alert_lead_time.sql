-- Every charted low pressure with its chart's first alert of the hour before.
SELECT m.id AS record_id, hdid, chartid AS patientuuid, m.hddate, systolic,
       min(predictiondate) AS first_alert,
       (epoch_us(m.hddate) - epoch_us(first_alert)) // 1000000 AS lead_seconds
FROM manual_vitals m
JOIN hd_sessions s ON s.id = hdid
LEFT JOIN predictions p
    ON p.patientuuid = chartid AND category = 'hypotension' AND result = '1'
   AND predictiondate < m.hddate AND predictiondate >= m.hddate - INTERVAL 60 MINUTE
WHERE systolic BETWEEN 1 AND 89 AND m.hddate IS NOT NULL
GROUP BY m.id, hdid, chartid, m.hddate, systolic
