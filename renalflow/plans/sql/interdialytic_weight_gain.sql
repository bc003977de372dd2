-- The weight put on between a patient's treatment days.
WITH days AS (
    SELECT patientid, day, id AS hdid,
           max(dry_weight) FILTER (isfinite(dry_weight) AND dry_weight > 0) AS dry,
           max(weight_pre_dialysis) FILTER (isfinite(weight_pre_dialysis)) AS pre,
           max(weight_post_dialysis) FILTER (isfinite(weight_post_dialysis)) AS post
    FROM {{current_sessions}} s LEFT JOIN {{net_weights}} w ON w.hdid = id AND w.hddate::DATE = day
    GROUP BY ALL
)
SELECT d.patientid, d.day, d.hdid, (d.day - previous.day)::INT AS days_since,
       d.pre - previous.post AS gain, gain / d.dry AS gain_share
FROM days d
ASOF LEFT JOIN days previous ON previous.patientid = d.patientid AND d.day > previous.day
