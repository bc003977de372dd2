-- Per test, the age of each patient's last value on the day of their last session.
SELECT lab, count(*) AS patients, count(*) - count(lab_value) AS never_measured,
       count(lab_value) - count(examdate) AS undated,
       count(*) FILTER (day - examdate > 90) AS stale, max(day - examdate)::INT AS oldest_days
FROM (
    SELECT patientid, day, 'nexam' || unnest([18, 40, 44, 46, 48, 50, 66]) AS lab
    FROM (SELECT patientid, max(day) AS day FROM {{current_sessions}} GROUP BY patientid)
)
LEFT JOIN {{newest_lab_values}} USING (patientid, lab)
GROUP BY lab
