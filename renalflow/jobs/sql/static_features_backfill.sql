-- The static features of every day, with the labs known on that day.
SELECT f.* REPLACE (
    known['nexam40'] AS creat, known['nexam44'] AS na_concentration,
    known['nexam46'] AS k_concentration, known['nexam48'] AS cl_concentration,
    known['nexam18'] AS hgb, known['nexam66'] AS hba1c, known['nexam50'] AS ca)
FROM {{static_features}} f
JOIN (
    SELECT hdid, map_from_entries(list((lab, lab_value))) AS known
    FROM {{labs_as_of_session}}
    GROUP BY hdid
) USING (hdid)
