-- The monitor rows of the example date.
SELECT * EXCLUDE (day, reading_id) FROM {{monitor_rows}} WHERE day = DATE '2024-03-01'
