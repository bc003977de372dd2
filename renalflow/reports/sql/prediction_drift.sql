-- Half the summed differences between a day's ten bin shares and those of all earlier days.
WITH binned AS (
    SELECT category, day, least(floor(p * 10), 9) AS bin
    FROM {{numbered_predictions}}
    WHERE p BETWEEN 0 AND 1
),
counts AS (
    SELECT d.category, d.day, count(*) FILTER (b.day = d.day) AS today,
           count(*) FILTER (b.day < d.day) AS earlier,
           (sum(today) OVER (PARTITION BY d.category, d.day))::BIGINT AS row_count,
           (sum(earlier) OVER (PARTITION BY d.category, d.day))::BIGINT AS earlier_count
    FROM (SELECT DISTINCT category, day FROM binned) d JOIN binned b USING (category)
    GROUP BY d.category, d.day, bin
)
SELECT category, day, row_count, earlier_count,
       sum(abs(today / row_count - earlier / nullif(earlier_count, 0))) / 2 AS distance
FROM counts
GROUP BY ALL
