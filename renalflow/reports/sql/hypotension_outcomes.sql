-- Each hypotension probability, and whether low pressure was charted in the following hour.
SELECT day, result, p AS probability,
       EXISTS (
           FROM manual_vitals m JOIN hd_sessions s ON s.id = m.hdid
           WHERE chartid = patientuuid AND systolic BETWEEN 1 AND 89
             AND m.hddate > predictiondate AND m.hddate <= predictiondate + INTERVAL 60 MINUTE
       ) AS event
FROM {{numbered_predictions}}
WHERE category = 'hypotension' AND patientuuid IS NOT NULL AND p IS NOT NULL
