-- Each session's last manual record of a day with both pressures.
SELECT hdid, hddate::DATE AS day, id AS record_id, hddate, systolic, diastolic, pulse
FROM manual_vitals
WHERE hdid IS NOT NULL AND hddate IS NOT NULL AND systolic IS NOT NULL AND diastolic IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hdid, hddate::DATE ORDER BY hddate DESC, id DESC) = 1
