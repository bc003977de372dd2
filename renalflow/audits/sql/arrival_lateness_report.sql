-- Per source and day, how late rows reach the database.
WITH arrivals AS (
    SELECT 'machine' AS source, id, hddate, min(arrived_at) AS arrival
    FROM machine_readings LEFT JOIN reading_arrivals ON reading_id = id GROUP BY ALL
    UNION ALL
    SELECT 'manual', id, hddate, min(arrived_at)
    FROM manual_vitals LEFT JOIN record_arrivals ON record_id = id GROUP BY ALL
),
delays AS (
    SELECT source, hddate::DATE AS day, arrival, epoch_us(arrival) - epoch_us(hddate) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::BIGINT AS delay
    FROM arrivals WHERE hddate IS NOT NULL
)
SELECT source, day, count(*) AS row_count, count(*) - count(delay) AS unlogged,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 180) AS late,
       count(*) FILTER (arrival::DATE > day) AS missed_day,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS p50_seconds,
       list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY source, day
