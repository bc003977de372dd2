-- Per machine, its systolic pressure against manual records up to 15 minutes later.
SELECT machineid, count(*) AS pairs, avg(difference) AS mean_difference,
       avg(abs(difference)) AS mean_abs_difference
FROM (
    SELECT machineid, r.systolic - m.systolic AS difference
    FROM manual_vitals m
    JOIN hd_sessions s ON s.id = m.hdid
    JOIN device_tags USING (patientid)
    JOIN {{treating_readings}} r USING (nfcno)
    WHERE m.systolic > 0 AND r.systolic > 0 AND machineid IS NOT NULL
      AND r.hddate BETWEEN m.hddate - INTERVAL 15 MINUTE AND m.hddate
    QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.hddate DESC, r.id DESC) = 1
)
GROUP BY machineid
