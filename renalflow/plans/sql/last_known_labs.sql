-- Each patient's last value of every test.
SELECT patientid,
       max(lab_value) FILTER (lab = 'nexam40') AS creat,
       max(lab_value) FILTER (lab = 'nexam44') AS na_concentration,
       max(lab_value) FILTER (lab = 'nexam46') AS k_concentration,
       max(lab_value) FILTER (lab = 'nexam48') AS cl_concentration,
       max(lab_value) FILTER (lab = 'nexam18') AS hgb,
       max(lab_value) FILTER (lab = 'nexam66') AS hba1c,
       max(lab_value) FILTER (lab = 'nexam50') AS ca
FROM (SELECT DISTINCT patientid FROM lab_results WHERE patientid IS NOT NULL)
LEFT JOIN {{newest_lab_values}} USING (patientid)
GROUP BY patientid
