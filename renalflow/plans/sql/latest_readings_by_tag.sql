-- The five newest readings per tag and day.
SELECT nfcno, day,
       (row_number() OVER (PARTITION BY nfcno, day ORDER BY hddate DESC, id DESC))::INT AS rn,
       id AS reading_id, hddate, machineid, systolic, diastolic, pulse, ufvolumn, ufrate
FROM {{treating_readings}}
WHERE nfcno IS NOT NULL AND hddate IS NOT NULL
QUALIFY rn <= 5
