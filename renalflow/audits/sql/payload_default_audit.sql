-- Per day and field, the patients who lack the value.
WITH gaps AS (
    SELECT day, (ltrim(trim(sex, ' '), '0') IN ('1', '2')) IS NOT TRUE AS gender,
           birthday IS NULL AS age, systolics IS NULL AS bps, diastolics IS NULL AS bpd,
           pulses IS NULL AS hr,
           NOT EXISTS (
               FROM patient_baselines b WHERE b.patientid = s.patientid AND sexamheight IS NOT NULL
           ) AS height,
           COLUMNS(labs.* EXCLUDE (patientid)) IS NULL
    FROM {{current_sessions}} s LEFT JOIN {{last_known_labs}} labs ON labs.patientid = s.patientid
)
SELECT day, field, count(*) AS patients, count(*) FILTER (lacking) AS defaulted
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (day)) INTO NAME field VALUE lacking)
GROUP BY ALL
