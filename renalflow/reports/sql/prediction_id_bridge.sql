-- Every prediction with the newest session that it can stem from.
WITH candidates AS (
    SELECT p.id AS prediction_id, s.*
    FROM predictions p
    JOIN {{active_sessions}} s ON s.patientid = p.patientid AND s.day = predictiondate::DATE - 1
    UNION ALL
    SELECT p.id, s.*
    FROM predictions p
    JOIN {{active_sessions}} s ON chartid = patientuuid AND s.day = predictiondate::DATE
    WHERE p.patientid IS NULL
)
SELECT p.id AS prediction_id, if(p.patientid IS NULL, 'monitor', 'cohort') AS job, c.id AS hdid,
       c.patientid, c.chartid, count(DISTINCT c.patientid) OVER (PARTITION BY p.id) > 1 AS ambiguous
FROM predictions p LEFT JOIN candidates c ON c.prediction_id = p.id
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY hddate DESC, c.id DESC) = 1
