-- Plans with the digits and dots of their two texts, and the finite numbers that those make.
SELECT *,
       array_to_string(regexp_extract_all(hdliqna, '[0-9.]'), '') AS na,
       array_to_string(regexp_extract_all(hdliqk, '[0-9.]'), '') AS k,
       nullif(try_cast(na AS DOUBLE), 'inf') AS target_sodium,
       nullif(try_cast(k AS DOUBLE), 'inf') AS target_potassium
FROM hd_plans
