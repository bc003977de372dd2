-- Every reading with its tag's last measured vitals of the day.
SELECT id AS reading_id,
       last_value(systolic IGNORE NULLS) OVER so_far AS bps,
       last_value(diastolic IGNORE NULLS) OVER so_far AS bpd,
       last_value(pulse IGNORE NULLS) OVER so_far AS pulse,
       (epoch_us(hddate) - epoch_us(max(if(systolic IS NULL, NULL, hddate)) OVER so_far))
           // 1000000 AS bps_age_seconds
FROM (SELECT DISTINCT * FROM {{treating_readings}})
WHERE nfcno IS NOT NULL AND hddate IS NOT NULL
WINDOW so_far AS (PARTITION BY nfcno, day ORDER BY hddate, id)
