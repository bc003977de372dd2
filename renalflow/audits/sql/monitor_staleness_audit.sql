-- Per day, the monitor rows that predate their session or are filled from a distant record.
SELECT day, count(*) AS monitor_rows, count(*) FILTER (is_early) AS before_session,
       count(*) FILTER (is_filled) AS filled,
       count(*) FILTER (is_filled AND is_far) AS filled_from_afar
FROM (
    SELECT f.day, r.hddate < s.hddate AS is_early,
           m.hdid IS NOT NULL
               AND (r.systolic IS NULL OR r.diastolic IS NULL
                    OR r.pulse IS NULL AND m.pulse IS NOT NULL) AS is_filled,
           abs(epoch_us(m.hddate) - epoch_us(r.hddate)) > 3600000000 AS is_far
    FROM {{monitor_rows}} f
    JOIN (SELECT DISTINCT * FROM machine_readings) r ON r.id = reading_id
    JOIN hd_sessions s ON s.id = f.hdid
    LEFT JOIN {{latest_complete_vitals}} m ON m.hdid = f.hdid AND m.day = f.day
)
GROUP BY day
