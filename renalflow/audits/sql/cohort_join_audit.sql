-- The static rows that each current session gives, table by table.
SELECT *, weighings * plans * baselines AS static_rows,
       CASE static_rows WHEN 0 THEN 'dropped' WHEN 1 THEN 'single' ELSE 'multiplied' END AS verdict
FROM (
    SELECT patientid, day, id AS hdid,
           (SELECT count(*) FROM hd_weights w WHERE w.hdid = s.id AND w.hddate::DATE = s.day)
               AS weighings,
           (SELECT count(*) FROM hd_plans p WHERE p.hdid = s.id AND p.hddate::DATE = s.day)
               AS plans,
           (SELECT count(*) FROM patient_baselines b WHERE b.patientid = s.patientid) AS baselines,
           (SELECT count(*) FROM (FROM hd_weights UNION ALL BY NAME FROM hd_plans) e
            WHERE e.hdid = s.id AND e.hddate::DATE IS DISTINCT FROM s.day) AS misdated
    FROM {{current_sessions}} s
)
