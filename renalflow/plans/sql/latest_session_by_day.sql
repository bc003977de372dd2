-- Each patient's current session of each day.
SELECT patientid, day, id AS hdid, hddate, chartid, bedno, rcdstatus, active_sessions
FROM {{current_sessions}}
