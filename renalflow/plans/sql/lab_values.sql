-- One row per patient, lab panel and measured test.
SELECT patientid, examdate, lab, lab_value
FROM lab_results
UNPIVOT (lab_value FOR lab IN (nexam18, nexam40, nexam44, nexam46, nexam48, nexam50, nexam66))
WHERE patientid IS NOT NULL
