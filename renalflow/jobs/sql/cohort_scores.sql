-- The stand-in's four scores for every active session, dated the following night.
SELECT patientid, category, if(p >= 0.5, '1', '0') AS result,
       regexp_replace(p::VARCHAR, '\.0$', '') AS probability, '0.5' AS threshold, predictiondate
FROM (
    SELECT *, unnest(['anemia', 'admission', 'access_failure', 'fluid_overload']) AS category,
           checksum * unnest([7, 9, 11, 13]) % 64 / 64 AS p
    FROM {{cohort_checksums}}
)
