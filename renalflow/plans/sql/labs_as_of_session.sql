-- Per session and test, the newest value dated by the session's day.
SELECT s.id AS hdid, s.lab, lab_value, examdate, (s.hddate::DATE - examdate)::INT AS age_days
FROM (
    SELECT *, 'nexam' || unnest([18, 40, 44, 46, 48, 50, 66]) AS lab
    FROM hd_sessions
    WHERE patientid IS NOT NULL AND hddate IS NOT NULL
) s
LEFT JOIN {{lab_values}} l
    ON l.patientid = s.patientid AND l.lab = s.lab AND examdate <= s.hddate::DATE
QUALIFY row_number() OVER (PARTITION BY s.id, s.lab ORDER BY examdate DESC, lab_value DESC) = 1
