-- Every field of the monitor payload. A field is fed by the column of like name, if there is one.
WITH features AS MATERIALIZED (
    SELECT row_number() OVER () AS object,
           * EXCLUDE (hdid, machineid, transfer_time, start_time, end_time),
           strftime(COLUMNS('_time$') + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S')
    FROM {{monitor_features_run}}
),
texts AS (
    UNPIVOT (SELECT object, COLUMNS(* EXCLUDE (object))::VARCHAR FROM features)
    ON COLUMNS(* EXCLUDE (object)) INTO NAME name VALUE shown
),
kinds (kind, fields) AS (
    VALUES ('text', ['patient_uuid', 'Bed_Name', 'TransferTime', 'Start_Time', 'End_Time']),
           ('number or 0', [
               'BPS', 'BPD', 'Pulse', 'HR', 'DryWeight', 'ArterialBloodFlow', 'DialysisateFlowRate',
               'HeparinAccumulatedBolusVolume', 'HeparinAccumulatedVolume', 'HeparinDeliveryRate',
               'TargetArterialBloodFlow', 'TargetUF', 'TMP', 'TotalUF', 'UFRate',
               'VenousPressure']),
           ('number or null', [
               'ArterialPressure', 'BiBagConductivity', 'BiBagTemperature', 'BicarbonateAdjustment',
               'BloodFlowRate', 'BloodTemperature', 'CyclicPressureHoldingTest',
               'DialysateConductivity', 'DialysateTemperature', 'TargetSodium'])
),
slots AS (
    SELECT * EXCLUDE (fields), unnest(fields) AS field
    FROM (SELECT *, unnest((SELECT list(kinds) FROM kinds), max_depth := 2) FROM features)
)
SELECT patient_uuid, transfer_time, field, if(kind = 'text', shown, NULL) AS text_value,
       CASE WHEN kind != 'text' AND isfinite(try_cast(shown AS FLOAT))
                THEN try_cast(shown AS FLOAT)::VARCHAR::DOUBLE
            WHEN kind = 'number or 0' THEN 0 END AS number_value
FROM slots
LEFT JOIN texts
    ON texts.object = slots.object AND replace(lower(field), '_', '') = replace(name, '_', '')
