-- Every reading's features, from the session and manual record that applied at its time.
WITH in_session AS (
    SELECT r.*,
           (SELECT s.id FROM {{active_sessions}} s
            WHERE s.patientid = t.patientid AND s.day = r.day AND s.hddate <= r.hddate
            ORDER BY s.hddate DESC, s.id DESC LIMIT 1) AS hdid
    FROM {{treating_readings}} r JOIN device_tags t USING (nfcno)
),
with_record AS (
    SELECT r.*,
           (SELECT m.id FROM manual_vitals m
            WHERE m.hdid = r.hdid AND m.systolic IS NOT NULL AND m.diastolic IS NOT NULL
              AND m.hddate::DATE = r.day AND m.hddate <= r.hddate
            ORDER BY m.hddate DESC, m.id DESC LIMIT 1) AS record_id
    FROM in_session r
)
SELECT r.hdid, r.id AS reading_id, chartid AS patient_uuid, r.hddate AS transfer_time,
       coalesce(r.systolic, m.systolic) AS bps, coalesce(r.diastolic, m.diastolic) AS bpd,
       coalesce(r.pulse, m.pulse) AS pulse, dryweight AS dry_weight,
       bloodflow AS arterial_blood_flow, bodytemperature AS blood_temperature,
       liqconct AS dialysate_conductivity, liqtemp AS dialysate_temperature,
       liqflow AS dialysisate_flow_rate, anticglflow AS heparin_delivery_rate, target_sodium,
       ufgoal AS target_uf, tmp, ufvolumn * factor AS total_uf, ufrate * factor AS uf_rate,
       vp AS venous_pressure
FROM with_record r
JOIN hd_sessions s ON s.id = r.hdid
JOIN {{plan_numbers}} p ON p.hdid = r.hdid AND p.hddate::DATE = r.day
LEFT JOIN manual_vitals m ON m.id = record_id
