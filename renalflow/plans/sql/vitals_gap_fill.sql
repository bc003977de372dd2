-- Every reading's vitals, filled from its session's last complete manual record.
SELECT r.id AS reading_id, s.id AS hdid,
       coalesce(r.systolic, m.systolic) AS bps,
       coalesce(r.diastolic, m.diastolic) AS bpd,
       coalesce(r.pulse, m.pulse) AS pulse,
       if(r.systolic NOTNULL, 'machine', if(m.systolic NOTNULL, 'manual', 'none')) AS bps_source,
       if(r.diastolic NOTNULL, 'machine', if(m.diastolic NOTNULL, 'manual', 'none')) AS bpd_source,
       if(r.pulse NOTNULL, 'machine', if(m.pulse NOTNULL, 'manual', 'none')) AS pulse_source
FROM {{treating_readings}} r
JOIN device_tags t USING (nfcno)
JOIN {{current_sessions}} s ON s.patientid = t.patientid AND s.day = r.day
LEFT JOIN {{latest_complete_vitals}} m ON m.hdid = s.id AND m.day = r.day
