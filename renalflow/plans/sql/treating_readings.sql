-- The readings of running treatments, with the factor that turns their fluid values into mL.
SELECT *, hddate::DATE AS day, if(upper(machineid) LIKE 'NIKKISO%', 1000, 1) AS factor
FROM machine_readings
WHERE startflag = '1'
