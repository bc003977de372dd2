"""Gap filling for blood pressure and pulse, which about half of all machine readings lack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from renalflow.functions.times import seconds_between
from renalflow.operators.joins import hot_key_join, skew_join
from renalflow.operators.latest import latest_per_key
from renalflow.operators.ordered import with_running_aggregates
from renalflow.plans.readings import tagged_readings
from renalflow.plans.sessions import get_current_sessions, filter_dated_rows
from renalflow.sources.source import Days, Source, SourceLike, open_source, read_table

# Maps each vital sign to its column in machine readings and manual records.
VITAL_COLUMNS = {"bps": "systolic", "bpd": "diastolic", "pulse": "pulse"}

# Packs a manual record into a struct, with fields ordered so that the latest record is the maximum.
RECORD_STRUCT_EXPR = "struct(hddate, id, systolic, diastolic, pulse) AS record"


def complete_records(records: DataFrame) -> DataFrame:
    """Keep dated manual records with a session id and both systolic and diastolic pressure."""
    return filter_dated_rows(records).filter(
        "hdid IS NOT NULL AND systolic IS NOT NULL AND diastolic IS NOT NULL"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    return latest_per_key(complete_records(records), ["hdid", "day"], ["hddate", "id"])


def get_sessions_with_latest_record(tables: Source, days: Days = None) -> DataFrame:
    """Left join current sessions to their latest complete manual `record` of the day."""
    records = get_latest_records(tables.read("manual_vitals", days)).selectExpr(
        "hdid", "day", RECORD_STRUCT_EXPR
    )
    return get_current_sessions(tables.read("hd_sessions", days)).join(
        records, ["hdid", "day"], "left"
    )


def fill_vitals(readings: DataFrame) -> DataFrame:
    """Set `bps`, `bpd` and `pulse` from the reading, falling back to `record` for each null."""
    return readings.withColumns(
        {
            vital: expr(f"coalesce({column}, record.{column})")
            for vital, column in VITAL_COLUMNS.items()
        }
    )


def latest_complete_vitals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the latest manual record with both pressures per session and day."""
    records = get_latest_records(read_table(spark, source, "manual_vitals"))
    return records.selectExpr(
        "hdid", "day", "id AS record_id", "hddate", *VITAL_COLUMNS.values()
    )


def vitals_gap_fill(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Fill missing vitals in all readings as a monitor run does, and label each value's source.

    The small tables are pre-joined per tag and day so that the readings are joined only once.
    """
    tables = open_source(spark, source)
    sessions = get_sessions_with_latest_record(tables).select(
        "patientid", "day", "hdid", "record"
    )
    tag_days = skew_join(tables.read("device_tags"), sessions, ["patientid"])
    readings = hot_key_join(
        tagged_readings(tables.read("machine_readings")), tag_days, ["nfcno", "day"]
    )
    provenance_columns = {
        f"{vital}_source": expr(
            f"CASE WHEN {column} IS NOT NULL THEN 'machine' "
            f"WHEN record.{column} IS NOT NULL THEN 'manual' ELSE 'none' END"
        )
        for vital, column in VITAL_COLUMNS.items()
    }
    filled = fill_vitals(readings.withColumns(provenance_columns))
    return filled.selectExpr(
        "id AS reading_id", "hdid", *VITAL_COLUMNS, *provenance_columns
    )


def vitals_carry_forward(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Forward-fill vitals per tag and day, and add the age of the systolic value in seconds."""
    readings = tagged_readings(read_table(spark, source, "machine_readings"))
    readings = readings.select("id", "nfcno", "day", "hddate", *VITAL_COLUMNS.values())
    measurement_structs = {
        f"last_{vital}": expr(
            f"IF({column} IS NULL, NULL, struct(hddate, id, {column} AS value))"
        )
        for vital, column in VITAL_COLUMNS.items()
    }
    filled = with_running_aggregates(
        readings,
        ["nfcno", "day"],
        ["hddate", "id"],
        maxima=measurement_structs,
        distinct=True,
    )
    return filled.select(
        col("id").alias("reading_id"),
        *(col(f"last_{vital}.value").alias(vital) for vital in VITAL_COLUMNS),
        seconds_between("last_bps.hddate", "hddate").alias("bps_age_seconds"),
    )
