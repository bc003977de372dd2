-- Every active session of a known patient, with the sum of the UTF-8 bytes of the patient's id.
SELECT patientid, day, day + INTERVAL 25 HOUR AS predictiondate,
       coalesce(list_sum([('0x' || b)::INT FOR b IN regexp_extract_all(hex(patientid), '..')]), 0)
           AS checksum
FROM {{active_sessions}}
WHERE patientid IS NOT NULL
