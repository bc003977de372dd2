"""Streaming time-series aggregations that stay exact regardless of how late data arrives.

Spark's built-in time and session windows drop data that arrives behind the watermark. These
jobs instead aggregate each micro-batch and merge the result into a stored table. Each job runs
its stream on `schedule` and returns the table once the stream terminates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, lit

from renalflow.functions.numbers import null_if_not_finite
from renalflow.functions.times import day_ranges, period_start, seconds_between
from renalflow.plans.readings import tagged_readings, filter_treatment_readings
from renalflow.plans.sessions import filter_dated_rows
from renalflow.session import persisted, get_scratch_path
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import SourceLike
from renalflow.sources.versioned_table import VersionedTable, collect_distinct_days
from renalflow.streaming.deliveries import (
    AVAILABLE_NOW,
    Schedule,
    SeenReadings,
    read_source_stream,
    run_stream,
)

PERIOD_MINUTES = 30
# Inactivity gap: a run ends when a machine sends no readings for longer than this.
RUN_GAP_MINUTES = 30

_PERIOD_SCHEMA = (
    "nfcno string, period_start timestamp_ntz, readings bigint, min_systolic int, "
    "pulse_sum bigint, pulse_count bigint, max_uf_rate double, day date"
)
_RUN_SCHEMA = "machineid string, first_time timestamp_ntz, last_time timestamp_ntz, readings bigint, day date"
# For each start day, the date range in which a new reading could merge into one of its runs.
_DATE_RANGE_SCHEMA = "start_day date, reach_from date, reach_to date"


def stream_vitals_trend(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute reading count, min systolic, mean pulse and max UF rate per tag and half hour."""
    table_path = f"{target or get_scratch_path(spark, 'stream')}/vitals_trend"
    table = VersionedTable(
        spark, table_path, _PERIOD_SCHEMA, key=["nfcno", "period_start"]
    )
    seen_readings = SeenReadings(spark, table_path)

    def aggregate_periods(periods_df: DataFrame) -> DataFrame:
        return periods_df.groupBy("nfcno", "period_start", "day").agg(
            expr("sum(readings) AS readings"),
            expr("min(min_systolic) AS min_systolic"),
            expr("sum(pulse_sum) AS pulse_sum"),
            expr("sum(pulse_count) AS pulse_count"),
            expr("max(max_uf_rate) AS max_uf_rate"),
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_readings.first_arrivals(batch_df, batch_id) as new_df:
            table.merge(aggregate_periods(new_df), aggregate_periods, batch_id)

    uf_rate = settings.unit_rules.convert("uf_rate", col("ufrate"), "double")
    reading_metrics_df = tagged_readings(
        read_source_stream(spark, source, "machine_readings", schedule)
    ).select(
        "id",
        "day",
        "nfcno",
        period_start("hddate", PERIOD_MINUTES).alias("period_start"),
        expr("1 AS readings"),
        expr("IF(systolic > 0, systolic, NULL) AS min_systolic"),
        expr("IF(pulse > 0, pulse, 0) AS pulse_sum"),
        expr("IF(pulse > 0, 1, 0) AS pulse_count"),
        null_if_not_finite(uf_rate).alias("max_uf_rate"),
    )
    run_stream(reading_metrics_df, merge_batch, table_path, schedule)
    mean_pulse = "try_divide(pulse_sum, pulse_count) AS mean_pulse"
    return table.read().selectExpr(
        "nfcno", "period_start", "readings", "min_systolic", mean_pulse, "max_uf_rate"
    )


def stream_machine_runs(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each machine's readings into runs and compute the idle time before each run.

    Runs are partitioned by start day, and an index with one row per day tracks their date range.
    A micro-batch reads only the partitions whose range overlaps its days, and writes only the runs
    of its machines. A late reading can merge two runs; the superseded run is then upserted as a
    tombstone with zero readings.
    """
    table_path = f"{target or get_scratch_path(spark, 'stream')}/machine_runs"
    key_columns = ["machineid", "first_time"]
    table = VersionedTable(spark, table_path, _RUN_SCHEMA, key_columns)
    range_index = VersionedTable(spark, f"{table_path}/reach", _DATE_RANGE_SCHEMA)
    seen_readings = SeenReadings(spark, table_path)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_readings.first_arrivals(batch_df, batch_id) as new_df:
            if not (new_days := collect_distinct_days(new_df)):
                return
            affected_days = collect_distinct_days(
                range_index.read()
                .filter(_overlaps_days(new_days))
                .selectExpr("start_day AS day")
            )
            existing_df = table.read(
                affected_days, among=new_df.select("machineid")
            ).filter("readings > 0")
            with persisted(
                _merge_intervals(
                    _aggregate_into_intervals(new_df).unionByName(
                        existing_df.drop("day")
                    )
                )
            ) as runs_df:
                range_index.replace(
                    _extend_date_ranges(range_index.read(), runs_df), delivery=batch_id
                )
                tombstones_df = existing_df.join(
                    runs_df, key_columns, "left_anti"
                ).withColumn("readings", lit(0))
                table.upsert(runs_df.unionByName(tombstones_df), batch_id)

    readings_df = filter_dated_rows(
        filter_treatment_readings(
            read_source_stream(spark, source, "machine_readings", schedule)
        )
    )
    readings_df = readings_df.filter("machineid != ''").select(
        "id", "day", "machineid", "hddate"
    )
    run_stream(readings_df, merge_batch, table_path, schedule)
    previous_end = lag("last_time").over(
        Window.partitionBy("machineid").orderBy("first_time")
    )
    idle_seconds = seconds_between(previous_end, "first_time")
    return (
        table.read()
        .filter("readings > 0")
        .withColumn("silence_seconds", idle_seconds)
        .drop("day")
    )


def _extend_date_ranges(ranges_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    gap = f"INTERVAL {RUN_GAP_MINUTES} MINUTES"
    new_ranges_df = runs_df.selectExpr(
        "day", f"date(first_time - {gap})", f"date(last_time + {gap})"
    )
    bounds = expr("min(reach_from) AS reach_from"), expr("max(reach_to) AS reach_to")
    return ranges_df.union(new_ranges_df).groupBy("start_day").agg(*bounds)


def _overlaps_days(days: Sequence[date]) -> Column:
    """Build a predicate matching index rows whose date range includes any of `days`."""
    conditions = (
        f"reach_to >= DATE '{first}' AND reach_from <= DATE '{last}'"
        for first, last in day_ranges(days)
    )
    return expr(" OR ".join(conditions))


def _aggregate_into_intervals(readings_df: DataFrame) -> DataFrame:
    """Pre-aggregate readings into tumbling windows of RUN_GAP_MINUTES.

    Readings in one window always belong to the same run. Aggregating them bounds the rows per
    machine and day, regardless of input volume.
    """
    return (
        readings_df.groupBy(
            "machineid", period_start("hddate", RUN_GAP_MINUTES).alias("period")
        )
        .agg(
            expr("min(hddate) AS first_time"),
            expr("max(hddate) AS last_time"),
            expr("count(*) AS readings"),
        )
        .drop("period")
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each machine's intervals that overlap or are at most RUN_GAP_MINUTES apart."""
    window_spec = "PARTITION BY machineid ORDER BY first_time, last_time"
    max_previous_end = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals_df.selectExpr(
            "*",
            f"first_time > {max_previous_end} + INTERVAL {RUN_GAP_MINUTES} MINUTES AS gap",
        )
        .selectExpr("*", f"count_if(gap) OVER ({window_spec}) AS run")
        .groupBy("machineid", "run")
        .agg(
            expr("min(first_time) AS first_time"),
            expr("max(last_time) AS last_time"),
            expr("sum(readings) AS readings"),
        )
        .withColumn("day", expr("date(first_time)"))
        .drop("run")
    )
