-- Every three-minute run of the example date, each worked out from what had arrived by its time.
WITH runs AS (
    SELECT TIMESTAMP '2024-03-01' + to_minutes(3 * n) AS run_time FROM range(480) t(n)
),
readings AS (
    SELECT *, coalesce((SELECT min(arrived_at) FROM reading_arrivals WHERE reading_id = id), hddate)
              AS arrival
    FROM {{treating_readings}} WHERE day = DATE '2024-03-01'
),
pairs AS (
    SELECT * FROM readings JOIN device_tags USING (nfcno) JOIN runs ON arrival <= run_time
    QUALIFY row_number() OVER (
        PARTITION BY run_time, nfcno ORDER BY hddate DESC, id DESC, patientid DESC NULLS LAST) <= 3
),
sessions AS (
    SELECT * FROM {{active_sessions}} JOIN runs ON hddate <= run_time WHERE day = DATE '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY run_time, patientid ORDER BY hddate DESC, id DESC) = 1
),
charted AS (
    SELECT *, coalesce((SELECT min(arrived_at) FROM record_arrivals WHERE record_id = id), hddate)
              AS arrival
    FROM manual_vitals
    WHERE hddate::DATE = DATE '2024-03-01' AND systolic IS NOT NULL AND diastolic IS NOT NULL
),
records AS (
    SELECT * FROM charted JOIN runs ON arrival <= run_time
    QUALIFY row_number() OVER (PARTITION BY run_time, hdid ORDER BY hddate DESC, id DESC) = 1
)
SELECT r.run_time, r.id AS reading_id, s.id AS hdid, machineid, chartid AS patient_uuid,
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
JOIN sessions s ON s.patientid = r.patientid AND s.run_time = r.run_time
JOIN {{plan_numbers}} p ON p.hdid = s.id AND p.hddate::DATE = s.day AND p.hddate <= r.run_time
LEFT JOIN records m ON m.hdid = s.id AND m.run_time = r.run_time
