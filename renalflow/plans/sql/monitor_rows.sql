-- The monitor rows of every day, with the id of the reading behind each.
WITH pairs AS (
    SELECT * FROM {{treating_readings}} JOIN device_tags USING (nfcno)
    QUALIFY row_number() OVER (
        PARTITION BY nfcno, day ORDER BY hddate DESC, id DESC, patientid DESC NULLS LAST) <= 3
)
SELECT s.day, r.id AS reading_id, s.id AS hdid, machineid, chartid AS patient_uuid,
       bedno AS bed_name, r.hddate AS transfer_time, startdt AS start_time, enddt AS end_time,
       coalesce(r.systolic, m.systolic) AS bps, coalesce(r.diastolic, m.diastolic) AS bpd,
       coalesce(r.pulse, m.pulse) AS pulse, coalesce(r.pulse, m.pulse)::FLOAT AS hr,
       dryweight AS dry_weight, bloodflow AS arterial_blood_flow,
       bodytemperature AS blood_temperature, liqconct AS dialysate_conductivity,
       liqtemp AS dialysate_temperature, liqflow AS dialysisate_flow_rate,
       anticglflow AS heparin_delivery_rate, 220::FLOAT AS target_arterial_blood_flow,
       target_sodium, ufgoal AS target_uf, tmp, ufvolumn * factor AS total_uf,
       ufrate * factor AS uf_rate, vp AS venous_pressure
FROM pairs r
JOIN {{current_sessions}} s ON s.patientid = r.patientid AND s.day = r.day
JOIN {{plan_numbers}} p ON p.hdid = s.id AND p.hddate::DATE = s.day
LEFT JOIN {{latest_complete_vitals}} m ON m.hdid = s.id AND m.day = s.day
