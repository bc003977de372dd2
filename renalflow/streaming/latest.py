"""Tables of the latest row per key, for ward dashboards.

Each function runs its stream on `schedule` and returns the stored table when the stream ends.
Calling it again with the same `target` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from renalflow.operators.latest import top_n_per_key
from renalflow.plans.readings import tagged_readings
from renalflow.plans.sessions import active_sessions
from renalflow.plans.vitals import VITAL_COLUMNS
from renalflow.session import persisted, get_scratch_path
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import SourceLike
from renalflow.sources.versioned_table import VersionedTable
from renalflow.streaming.deliveries import (
    AVAILABLE_NOW,
    Schedule,
    read_source_stream,
    run_stream,
)

_SESSION_SCHEMA = (
    "patientid string, hdid bigint, chartid string, bedno string, hddate timestamp_ntz, "
    "startdt timestamp_ntz, enddt timestamp_ntz, sessions bigint"
)
_PREDICTION_SCHEMA = (
    "id_space string, subject string, category string, prediction_id bigint, result string, "
    "probability string, threshold string, predictiondate timestamp_ntz, last_alert timestamp_ntz"
)
_READING_SCHEMA = (
    "nfcno string, rn int, reading_id bigint, hddate timestamp_ntz, systolic int, diastolic int, "
    "pulse int, total_uf float, uf_rate float, bucket int"
)
# Number of tag hash buckets for the latest readings. Existing tables depend on this value.
TAG_BUCKETS = 32


def stream_current_session(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Track the latest active session and active session count, with one state row per patient."""
    folder = f"{target or get_scratch_path(spark, 'stream')}/current_session"
    table = VersionedTable(spark, folder, _SESSION_SCHEMA, key=["patientid"])
    updates = (
        active_sessions(read_source_stream(spark, source, "hd_sessions", schedule))
        .filter("patientid IS NOT NULL")
        .groupBy("patientid")
        .agg(
            expr("max(struct(hddate, hdid, chartid, bedno, startdt, enddt)) AS newest"),
            expr("count(*) AS sessions"),
        )
        .select("patientid", "newest.*", "sessions")
    )
    run_stream(updates, table.upsert, folder, schedule, "update")
    return table.read()


def stream_latest_prediction(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Track the latest prediction and last alert time per subject (patient or chart) and model."""
    folder = f"{target or get_scratch_path(spark, 'stream')}/latest_prediction"
    key = ["id_space", "subject", "category"]
    table = VersionedTable(spark, folder, _PREDICTION_SCHEMA, key)
    prediction_expr = (
        "struct(predictiondate, id AS prediction_id, result, probability, threshold)"
    )
    updates = (
        read_source_stream(spark, source, "predictions", schedule)
        .withColumn("id_space", expr("IF(patientid IS NULL, 'chart', 'patient')"))
        .withColumn("subject", expr("coalesce(patientid, patientuuid)"))
        .filter("subject IS NOT NULL AND category IS NOT NULL AND result IS NOT NULL")
        .groupBy(*key)
        .agg(
            expr(f"max({prediction_expr}) AS newest"),
            expr("max(IF(result = '1', predictiondate, NULL)) AS last_alert"),
        )
        .select(*key, "newest.*", "last_alert")
    )
    run_stream(updates, table.upsert, folder, schedule, "update")
    return table.read()


def stream_latest_readings(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each tag's latest N readings across all days, in normalized units.

    The table is the only state: duplicates of stored readings are removed, and duplicates of
    evicted readings fall outside the top N again. Each micro-batch overwrites the buckets of its
    tags, so the active files contain no evicted readings.
    """
    folder = f"{target or get_scratch_path(spark, 'stream')}/latest_readings"
    table = VersionedTable(spark, folder, _READING_SCHEMA, divided_by="bucket")

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        order_by = ["hddate", "reading_id"]
        return top_n_per_key(
            readings, ["nfcno"], order_by, settings.readings_per_tag, distinct=True
        )

    def merge_batch(readings: DataFrame, batch_id: int) -> None:
        with persisted(get_latest_readings(readings)) as candidates:
            buckets = [
                row.bucket for row in candidates.select("bucket").distinct().collect()
            ]
            combined = candidates.unionByName(table.read(buckets)).drop("rn")
            table.replace(get_latest_readings(combined), buckets, batch_id)

    readings = tagged_readings(
        read_source_stream(spark, source, "machine_readings", schedule)
    ).select(
        "nfcno",
        col("id").alias("reading_id"),
        "hddate",
        *VITAL_COLUMNS.values(),
        settings.unit_rules.convert("total_uf", col("ufvolumn")).alias("total_uf"),
        settings.unit_rules.convert("uf_rate", col("ufrate")).alias("uf_rate"),
        pmod(F.hash("nfcno"), lit(TAG_BUCKETS)).alias("bucket"),
    )
    run_stream(readings, merge_batch, folder, schedule)
    return table.read().drop("bucket")
