"""Feature tables, backfilled by day or updated incrementally by merging new batches."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from renalflow.jobs.daily import JOB_TABLES
from renalflow.jobs.polling import MONITOR_INTERVAL
from renalflow.operators.latest import last_non_null
from renalflow.operators.ordered import with_running_aggregates
from renalflow.plans.arrivals import replayed_runs
from renalflow.plans.labs import latest_lab_results, unpivot_lab_results
from renalflow.plans.monitor import monitor_history
from renalflow.plans.readings import newest_readings, tagged_readings
from renalflow.plans.static import static_features
from renalflow.session import persisted, get_scratch_path
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import Days, SourceLike, open_validated_source
from renalflow.sources.versioned_table import VersionedTable

_READING_COLUMNS = ("nfcno", "day", "id", "hddate", "systolic", "diastolic")


def static_features_backfill(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    days: Days = None,
) -> DataFrame:
    """Backfill static features for `days` (default: all) and return the full table.

    Lab values are point-in-time: each day uses only results dated on or before it.
    """
    tables = open_validated_source(spark, source, *JOB_TABLES["static"])
    features = static_features(spark, tables, days, labs_as_of_day=True)
    return _overwrite_day_partitions(features, target, "static_features", days)


def monitor_features_backfill(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    days: Days = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill features for every reading on `days` (default: all) and return the full table."""
    tables = open_validated_source(spark, source, *JOB_TABLES["monitor"])
    features = monitor_history(spark, tables, days, settings)
    return _overwrite_day_partitions(features, target, "monitor_features", days).drop(
        "day"
    )


def replay_monitor_runs(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    day: date,
    interval: timedelta = MONITOR_INTERVAL,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay a past day's monitor runs, then store and return the rows as of each run."""
    tables = open_validated_source(spark, source, *JOB_TABLES["monitor"])
    runs_df = replayed_runs(spark, tables, day, interval, settings)
    return (
        _overwrite_day_partitions(runs_df, target, "monitor_runs", [day])
        .filter(col("day") == day)
        .drop("day")
    )


def last_labs_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table holding the latest value per patient and lab test."""
    schema = "patientid string, lab string, lab_value double, examdate date"
    return VersionedTable(
        spark, f"{target}/last_labs", schema, key=["patientid", "lab"]
    )


def merge_labs(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert lab results into `last_labs_table`. The merge is idempotent and order-independent."""

    def keep_latest(results: DataFrame) -> DataFrame:
        results = results.withColumnRenamed("examdate", "day")
        return last_non_null(results, ["patientid", "lab"], ["lab_value"]).selectExpr(
            "patientid",
            "lab",
            "lab_value.day AS examdate",
            "lab_value.value AS lab_value",
        )

    updates = unpivot_lab_results(latest_lab_results(batch_df), "patientid")
    table.merge(updates.filter("lab_value IS NOT NULL"), keep_latest)


def update_last_labs(spark: SparkSession, source: SourceLike, target: str) -> DataFrame:
    """Upsert the source's lab results as a single batch and return the updated table."""
    table = last_labs_table(spark, target)
    merge_labs(table, open_validated_source(spark, source).read("lab_results"))
    return table.read()


def newest_readings_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table holding the latest readings per tag and day."""
    schema = (
        "nfcno string, day date, rn int, id bigint, hddate timestamp_ntz, systolic int, "
        "diastolic int, was_late boolean"
    )
    return VersionedTable(
        spark, f"{target}/newest_readings", schema, key=["nfcno", "day"]
    )


def merge_readings(
    table: VersionedTable,
    readings: DataFrame,
    late: bool,
    settings: Settings = DEFAULTS,
) -> None:
    """Merge `tagged_readings` into `newest_readings_table`. The merge is idempotent."""
    keep_latest = partial(newest_readings, n=settings.readings_per_tag)

    def deduplicate_and_rank(df: DataFrame) -> DataFrame:
        return keep_latest(
            df.groupBy(*_READING_COLUMNS).agg(expr("min(was_late) AS was_late"))
        )

    candidates = keep_latest(readings.select(*_READING_COLUMNS), distinct=True).drop(
        "rn"
    )
    table.merge(candidates.withColumn("was_late", lit(late)), deduplicate_and_rank)


def with_late_flag(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and flag late arrivals.

    A reading is `late` if it arrived (in ID order) after a newer one for the same tag and day.
    """
    max_cols = {"newest": col("hddate")}
    df = with_running_aggregates(
        readings, ["nfcno", "day"], ["id"], maxima=max_cols, distinct=True
    )
    return df.withColumn("late", expr("newest > hddate")).drop("newest")


def late_readings_merge(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the latest on-time readings, merge in the late arrivals, and return the table."""
    table = newest_readings_table(
        spark, target or get_scratch_path(spark, "late-readings")
    )
    readings = tagged_readings(
        open_validated_source(spark, source).read("machine_readings")
    )
    with persisted(with_late_flag(readings.select(*_READING_COLUMNS))) as flagged_df:
        merge_readings(
            table, flagged_df.filter("NOT late"), late=False, settings=settings
        )
        merge_readings(table, flagged_df.filter("late"), late=True, settings=settings)
    return table.read().withColumnRenamed("id", "reading_id")


def _overwrite_day_partitions(
    features: DataFrame, target: str | None, name: str, days: Days
) -> DataFrame:
    target = target or get_scratch_path(features.sparkSession, "backfill")
    table = VersionedTable.like(features, f"{target}/{name}")
    table.replace(features, days)
    return table.read()
