-- Each patient's treatment day in figures.
WITH readings AS (
    SELECT DISTINCT patientid, r.* FROM {{treating_readings}} r JOIN device_tags USING (nfcno)
)
SELECT s.patientid, s.day, s.id AS hdid, count(r.id) AS readings,
       min(r.hddate) AS first_time, max(r.hddate) AS last_time,
       min(systolic) FILTER (systolic > 0) AS min_systolic,
       avg(bloodflow::DOUBLE) FILTER (isfinite(bloodflow)) AS mean_blood_flow,
       max(ufvolumn::DOUBLE * factor) FILTER (isfinite(ufvolumn)) AS total_uf,
       (SELECT max(delta_weight) FROM {{net_weights}} w
        WHERE w.hdid = s.id AND w.hddate::DATE = s.day AND isfinite(delta_weight)) AS weight_lost
FROM {{current_sessions}} s
LEFT JOIN readings r ON r.patientid = s.patientid AND r.day = s.day
GROUP BY s.patientid, s.day, s.id
