-- The stand-in's two scores for every monitor row of the example date.
SELECT patientuuid, category, if(p >= 0.5, '1', '0') AS result,
       regexp_replace(p::VARCHAR, '\.0$', '') AS probability, '0.5' AS threshold,
       TIMESTAMP '2024-03-01 23:57:00' AS predictiondate
FROM (
    SELECT coalesce(patient_uuid, '') AS patientuuid,
           unnest(['hypotension', 'tachycardia']) AS category,
           unnest([160 - coalesce(bps, 0), coalesce(pulse, 0) - 30]) AS excess,
           least(greatest(excess / 128, 0), 1) AS p
    FROM {{monitor_features_run}}
)
