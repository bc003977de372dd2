-- Each monitor row beside the distinct static rows of its session.
SELECT m.hdid, m.patient_uuid, transfer_time, m.bps, m.bpd, pulse, total_uf, uf_rate,
       s.hdid IS NOT NULL AS has_static, gender, age, s.bps AS bps_before,
       s.* EXCLUDE (hdid, patient_uuid, bed_name, gender, age, weight_post_dialysis, delta_weight,
                    bps, bpd, hr)
FROM {{monitor_features_run}} m
LEFT JOIN (SELECT DISTINCT * FROM {{static_features_daily}}) s ON s.hdid = m.hdid
