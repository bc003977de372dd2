-- Per machine, its distinct messages and the two ways in which rows repeat them.
SELECT machineid, count(DISTINCT content) AS messages, count(*) - count(DISTINCT id) AS copies,
       count(DISTINCT id) - messages AS renumbered
FROM (SELECT id, machineid, row(*COLUMNS(* EXCLUDE (id))) AS content FROM machine_readings)
WHERE machineid IS NOT NULL
GROUP BY machineid
