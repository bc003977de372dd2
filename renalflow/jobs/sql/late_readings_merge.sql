-- The three newest distinct readings per tag and day, and whether a newer one came before each.
SELECT nfcno, day, rn, id AS reading_id, hddate, systolic, diastolic,
       EXISTS (
           FROM {{treating_readings}} other
           WHERE other.nfcno = r.nfcno AND other.day = r.day
             AND other.id < r.id AND other.hddate > r.hddate
       ) AS was_late
FROM (
    SELECT *, (row_number() OVER (PARTITION BY nfcno, day ORDER BY hddate DESC, id DESC))::INT AS rn
    FROM (SELECT DISTINCT * FROM {{treating_readings}})
    WHERE nfcno IS NOT NULL AND hddate IS NOT NULL
    QUALIFY rn <= 3
) r
