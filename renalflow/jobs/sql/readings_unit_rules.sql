-- All readings under the example rules, of which two change nothing.
SELECT id AS reading_id, machineid,
       if(upper(machineid) LIKE 'NIKKISO%', ufvolumn * 1000, ufvolumn) AS total_uf,
       if(upper(machineid) LIKE 'NIKKISO%', ufrate * 1000, ufrate) AS uf_rate,
       if(upper(machineid) LIKE 'ORTENZA%', liqconct / 100, liqconct) AS dialysate_conductivity,
       liqtemp AS dialysate_temperature, vp AS venous_pressure
FROM machine_readings
