-- The dated sessions that are being or have been given.
SELECT *, hddate::DATE AS day
FROM hd_sessions
WHERE rcdstatus BETWEEN '2' AND '4' AND hddate IS NOT NULL
