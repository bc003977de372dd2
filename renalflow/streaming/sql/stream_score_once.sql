-- The stand-in's score for every distinct reading and current session of its tag's holders.
SELECT reading_id, hdid, patientuuid, 'hypotension' AS category, if(p >= 0.5, '1', '0') AS result,
       regexp_replace(p::VARCHAR, '\.0$', '') AS probability, '0.5' AS threshold
FROM (
    SELECT DISTINCT r.id AS reading_id, s.id AS hdid, coalesce(chartid, '') AS patientuuid,
           least(greatest((160 - systolic) / 128, 0), 1) AS p
    FROM {{treating_readings}} r
    JOIN device_tags t USING (nfcno)
    JOIN {{current_sessions}} s ON s.patientid = t.patientid AND s.day = r.day
    WHERE systolic IS NOT NULL
)
