-- One patient id per active session.
SELECT day, id AS hdid, patientid FROM {{active_sessions}}
