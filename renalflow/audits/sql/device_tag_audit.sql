-- Every tag's listings, readings and verdict.
SELECT nfcno, count(patientid) AS listings, count(DISTINCT patientid) AS patients,
       count(DISTINCT id) AS readings,
       count(DISTINCT machineid) FILTER (machineid != '') AS machines, max(hddate) AS last_seen,
       CASE WHEN patients = 0 THEN 'unassigned' WHEN patients > 1 THEN 'shared'
            WHEN listings > 1 THEN 'listed_twice' WHEN readings = 0 THEN 'idle'
            ELSE 'ok' END AS verdict
FROM (FROM device_tags UNION ALL BY NAME FROM machine_readings)
WHERE nfcno IS NOT NULL
GROUP BY nfcno
