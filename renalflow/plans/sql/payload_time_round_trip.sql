-- Session times as text at UTC+8, and that text read back.
SELECT id AS hdid,
       strftime(hddate + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS hd_text,
       strftime(startdt + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(enddt + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS end_text,
       start_text::TIMESTAMP AS start_local, end_text::TIMESTAMP AS end_local
FROM hd_sessions
