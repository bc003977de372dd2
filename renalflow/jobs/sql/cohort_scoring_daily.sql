-- The scores of the night of the example date.
FROM {{cohort_scores}} WHERE predictiondate::DATE = DATE '2024-03-01'
