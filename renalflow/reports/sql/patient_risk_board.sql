-- Each patient's newest session with the newest answer of every model.
WITH beds AS (
    FROM {{current_sessions}} QUALIFY day = max(day) OVER (PARTITION BY patientid)
)
SELECT b.patientid, category, b.id AS hdid, bedno, p.id AS prediction_id, result, probability,
       predictiondate
FROM beds b JOIN predictions p ON p.patientid = b.patientid OR patientuuid = chartid
WHERE category IS NOT NULL AND result IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY b.patientid, category ORDER BY predictiondate DESC, p.id DESC) = 1
