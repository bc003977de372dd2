-- The last monitor rows of every day.
SELECT day, hdid, patient_uuid, reading_id, transfer_time, bps, bpd, pulse, total_uf, uf_rate
FROM {{monitor_rows}}
