-- Each machine's lower median fluid rate after the brand rule.
SELECT machineid, factor = 1000 AS scaled, count(*) AS readings,
       list(ufrate ORDER BY ufrate)[(count(*) + 1) // 2]::DOUBLE * factor AS median_uf_rate,
       median_uf_rate < 10 OR median_uf_rate > 10000 AS suspect
FROM (SELECT DISTINCT * FROM {{treating_readings}})
WHERE machineid IS NOT NULL AND isfinite(ufrate) AND ufrate > 0
GROUP BY machineid, factor
