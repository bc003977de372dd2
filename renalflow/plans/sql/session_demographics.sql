-- Gender, age and height per session and baseline.
SELECT id AS hdid, patientid,
       CASE ltrim(trim(sex, ' '), '0') WHEN '1' THEN 0 WHEN '2' THEN 1 END AS gender,
       year(age(hddate::DATE, birthday))::INT AS age,
       coalesce(sexamheight / 100, 1.77) AS height
FROM hd_sessions JOIN patient_baselines USING (patientid)
