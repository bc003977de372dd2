-- The rows that break each rule of each table.
WITH entries AS (
    SELECT e.*, s.id AS session, s.hddate AS session_time
    FROM (
        SELECT 'hd_plans' AS table_name, hdid, hddate FROM hd_plans
        UNION ALL SELECT 'hd_weights', hdid, hddate FROM hd_weights
        UNION ALL SELECT 'manual_vitals', hdid, hddate FROM manual_vitals
    ) e
    LEFT JOIN hd_sessions s ON s.id = e.hdid
),
checks (table_name, rule, broken) AS (
    SELECT table_name, 'no_time', hddate IS NULL FROM entries
    UNION ALL SELECT table_name, 'no_session', session IS NULL FROM entries
    UNION ALL SELECT table_name, 'other_day', hddate::DATE != session_time::DATE FROM entries
    UNION ALL SELECT 'hd_plans', 'bad_sodium', na = '.' OR na LIKE '%.%.%' FROM {{plan_numbers}}
    UNION ALL SELECT 'hd_sessions', 'no_time', hddate IS NULL FROM hd_sessions
    UNION ALL SELECT 'hd_sessions', 'no_patient', patientid IS NULL FROM hd_sessions
    UNION ALL SELECT 'hd_sessions', 'bad_sex', sex NOT SIMILAR TO ' *[+-]?[0-9]+ *' FROM hd_sessions
    UNION ALL SELECT 'machine_readings', 'no_time', hddate IS NULL FROM machine_readings
    UNION ALL
    SELECT 'machine_readings', 'no_patient',
           NOT EXISTS (FROM device_tags t WHERE t.nfcno = r.nfcno AND patientid IS NOT NULL)
    FROM machine_readings r
),
rules_by_table (table_name, rules) AS (
    VALUES ('hd_sessions', ['no_time', 'no_patient', 'bad_sex']),
           ('hd_plans', ['no_time', 'no_session', 'other_day', 'bad_sodium']),
           ('hd_weights', ['no_time', 'no_session', 'other_day']),
           ('manual_vitals', ['no_time', 'no_session', 'other_day']),
           ('machine_readings', ['no_time', 'no_patient'])
)
SELECT r.table_name, r.rule, count(checks.rule) AS checked, count(*) FILTER (broken) AS failed
FROM (SELECT table_name, unnest(rules) AS rule FROM rules_by_table) r
LEFT JOIN checks ON checks.table_name = r.table_name AND checks.rule = r.rule
GROUP BY ALL
