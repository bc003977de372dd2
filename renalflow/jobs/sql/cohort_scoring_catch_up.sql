-- The scores of the nights on which a patient got no prediction.
FROM {{cohort_scores}} due
WHERE NOT EXISTS (
    FROM predictions p
    WHERE p.patientid = due.patientid AND p.predictiondate::DATE = due.predictiondate::DATE
)
