-- Readings with gaps, filled from their patient's last complete record before them that day.
WITH pairs AS (
    SELECT DISTINCT r.*, patientid
    FROM {{treating_readings}} r JOIN device_tags USING (nfcno)
    WHERE hddate IS NOT NULL AND patientid IS NOT NULL
      AND (systolic IS NULL OR diastolic IS NULL OR pulse IS NULL)
),
records AS (
    SELECT m.*, patientid
    FROM manual_vitals m JOIN hd_sessions s ON s.id = m.hdid
    WHERE systolic IS NOT NULL AND diastolic IS NOT NULL
)
SELECT r.id AS reading_id, r.patientid, m.id AS record_id, coalesce(r.systolic, m.systolic) AS bps,
       coalesce(r.diastolic, m.diastolic) AS bpd, coalesce(r.pulse, m.pulse) AS pulse
FROM pairs r
LEFT JOIN records m ON m.patientid = r.patientid AND m.hddate::DATE = r.day AND m.hddate <= r.hddate
QUALIFY row_number() OVER (PARTITION BY r.id, r.patientid ORDER BY m.hddate DESC, m.id DESC) = 1
