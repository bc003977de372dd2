-- Each tag's three newest distinct readings.
SELECT nfcno, (row_number() OVER (PARTITION BY nfcno ORDER BY hddate DESC, id DESC))::INT AS rn,
       id AS reading_id, hddate, systolic, diastolic, pulse, ufvolumn * factor AS total_uf,
       ufrate * factor AS uf_rate
FROM (SELECT DISTINCT * FROM {{treating_readings}})
WHERE nfcno IS NOT NULL AND hddate IS NOT NULL
QUALIFY rn <= 3
