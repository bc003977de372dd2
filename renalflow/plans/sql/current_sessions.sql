-- Each patient's newest active session of each day.
SELECT *, count(*) OVER (PARTITION BY patientid, day) AS active_sessions
FROM {{active_sessions}}
WHERE patientid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patientid, day ORDER BY hddate DESC, id DESC) = 1
