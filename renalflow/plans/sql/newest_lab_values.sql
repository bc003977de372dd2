-- Each patient's newest value of each test; undated is newest, and the greatest wins a tie.
SELECT patientid, lab, lab_value, examdate
FROM {{lab_values}}
QUALIFY row_number() OVER (
    PARTITION BY patientid, lab ORDER BY examdate DESC NULLS FIRST, lab_value DESC) = 1
