-- The newest answer per subject and model.
SELECT if(patientid IS NULL, 'chart', 'patient') AS id_space,
       coalesce(patientid, patientuuid) AS subject, category, id AS prediction_id, result,
       probability, threshold, predictiondate,
       max(predictiondate) FILTER (result = '1') OVER (PARTITION BY id_space, subject, category)
           AS last_alert
FROM predictions
WHERE subject IS NOT NULL AND category IS NOT NULL AND result IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_space, subject, category ORDER BY predictiondate DESC, id DESC) = 1
