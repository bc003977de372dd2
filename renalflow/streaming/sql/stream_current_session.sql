-- Each patient's newest active session.
SELECT patientid, id AS hdid, chartid, bedno, hddate, startdt, enddt,
       count(*) OVER (PARTITION BY patientid) AS sessions
FROM {{active_sessions}}
WHERE patientid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patientid ORDER BY hddate DESC, id DESC) = 1
