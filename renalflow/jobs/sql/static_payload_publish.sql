-- Every field of the static payload. A field is fed by the column of like name.
WITH features AS {{static_features_daily}},
numbers AS (
    FROM (SELECT patient_uuid, COLUMNS(* EXCLUDE (patient_uuid, bed_name))::FLOAT FROM features)
    UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(* EXCLUDE (patient_uuid))))
),
fields AS (
    SELECT unnest([
        'Gender', 'Age', 'Height', 'DryWeight', 'WeightPostDialysis', 'WeightPreDialysis',
        'DeltaWeight', 'BPS', 'BPD', 'HR', 'CREAT', 'NaConcentration', 'KConcentration',
        'ClConcentration', 'HGB', 'HBA1C', 'ARBs_C09CA', 'BetaBlocker_C07AG',
        'CalciumChannelBlocker_C08CA', 'Diuretics_C03CA', 'Insulin_A10AB', 'Nitrates_C01DA', 'CA'
    ]) AS field
)
SELECT coalesce(patient_uuid, '') AS patient_uuid, field, NULL::VARCHAR AS text_value,
       if(isfinite(number), number::VARCHAR::DOUBLE, 0) AS number_value
FROM numbers JOIN fields ON replace(lower(field), '_', '') = replace(name, '_', '')
UNION ALL
SELECT coalesce(patient_uuid, ''),
       unnest(['patient_uuid', 'Timestamp', 'Bed_Name', 'X_ray_Image']),
       unnest([coalesce(patient_uuid, ''), '2024-03-02 07:00:00', coalesce(bed_name, ''), 'N/A']),
       NULL
FROM features
