-- What each of two runs stores if the first fails on every fourth day of the month.
SELECT day, count(*) AS id_count,
       if(dayofmonth(day) % 4 = 0, 0, 4 * id_count) AS stored_first,
       4 * id_count - stored_first AS stored_second, stored_second // 4 AS resent
FROM {{active_sessions}}
WHERE patientid IS NOT NULL
GROUP BY day
