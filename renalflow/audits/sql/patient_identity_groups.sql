-- Each patient id with all that a chain of shared charts and tags reaches from it.
WITH RECURSIVE holders AS (
    SELECT patientid, 'chart' AS kind, chartid AS link FROM hd_sessions
    UNION SELECT patientid, 'tag', nfcno FROM device_tags
),
reached (patientid, other) AS (
    SELECT DISTINCT patientid, patientid FROM holders WHERE patientid IS NOT NULL
    UNION
    SELECT reached.patientid, b.patientid
    FROM reached
    JOIN holders a ON a.patientid = other AND a.link != ''
    JOIN holders b ON b.kind = a.kind AND b.link = a.link
)
SELECT patientid, min(other) AS group_id, count(other) AS group_size FROM reached GROUP BY patientid
