-- Rows, null cells and empty texts per table and day.
WITH all_rows (table_name, hddate, cells) AS (
    SELECT 'hd_sessions', hddate, [UNPACK(COLUMNS(*)::VARCHAR)] FROM hd_sessions
    UNION ALL SELECT 'hd_plans', hddate, [UNPACK(COLUMNS(*)::VARCHAR)] FROM hd_plans
    UNION ALL SELECT 'hd_weights', hddate, [UNPACK(COLUMNS(*)::VARCHAR)] FROM hd_weights
    UNION ALL SELECT 'manual_vitals', hddate, [UNPACK(COLUMNS(*)::VARCHAR)] FROM manual_vitals
    UNION ALL SELECT 'machine_readings', hddate, [UNPACK(COLUMNS(*)::VARCHAR)] FROM machine_readings
    UNION ALL SELECT 'lab_results', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM lab_results
    UNION ALL SELECT 'drug_orders', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM drug_orders
    UNION ALL SELECT 'price_codes', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM price_codes
    UNION ALL SELECT 'patient_baselines', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM patient_baselines
    UNION ALL SELECT 'device_tags', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM device_tags
)
SELECT table_name, coalesce(hddate::DATE::VARCHAR, 'none') AS day, count(*) AS row_count,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
       sum(len([cell FOR cell IN cells IF cell = '']))::BIGINT AS empty_texts
FROM all_rows
GROUP BY ALL
