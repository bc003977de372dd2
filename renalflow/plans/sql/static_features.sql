-- The static features of every day, with the labs last measured at any time.
SELECT s.day, s.id AS hdid, chartid AS patient_uuid, bedno AS bed_name, gender, age, height,
       dry_weight, weight_post_dialysis, weight_pre_dialysis, delta_weight,
       systolics AS bps, diastolics AS bpd, pulses AS hr,
       labs.* EXCLUDE (patientid),
       coalesce(COLUMNS(drugs.* EXCLUDE (patientid)), 0)
FROM {{current_sessions}} s
JOIN {{session_demographics}} person ON person.hdid = s.id
JOIN {{net_weights}} w ON w.hdid = s.id AND w.hddate::DATE = s.day
JOIN hd_plans p ON p.hdid = s.id AND p.hddate::DATE = s.day
LEFT JOIN {{last_known_labs}} labs ON labs.patientid = s.patientid
LEFT JOIN {{drug_class_flags}} drugs ON drugs.patientid = s.patientid
