"""Dialysis sessions: daily cohorts, current sessions and patient demographics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from renalflow.functions.clinical import gender_code, height_metres, is_active
from renalflow.functions.times import (
    age_years,
    day_of,
    local_time_text,
    parse_time_text,
)
from renalflow.operators.joins import skew_join
from renalflow.operators.latest import latest_per_key
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import Days, SourceLike, open_source, read_table


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `hddate` and add its date as `day`."""
    return df.filter("hddate IS NOT NULL").withColumn("day", day_of("hddate"))


def active_sessions(sessions: DataFrame) -> DataFrame:
    """Return dated sessions that are in progress or completed, with `id` renamed to `hdid`."""
    return (
        filter_dated_rows(sessions)
        .filter(is_active("rcdstatus"))
        .withColumnRenamed("id", "hdid")
    )


def get_current_sessions(sessions: DataFrame) -> DataFrame:
    """Return the latest active session per patient and day."""
    active = active_sessions(sessions).filter("patientid IS NOT NULL")
    return latest_per_key(active, ["patientid", "day"], ["hddate", "hdid"])


def active_cohort(
    spark: SparkSession, source: SourceLike, days: Days = None
) -> DataFrame:
    """Return the ids for nightly scoring, one per active session, keeping duplicates and nulls."""
    sessions = active_sessions(read_table(spark, source, "hd_sessions", days))
    return sessions.select("day", "hdid", "patientid")


def latest_session_by_day(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the latest active session and the active session count per patient and day."""
    return (
        active_sessions(read_table(spark, source, "hd_sessions"))
        .filter("patientid IS NOT NULL")
        .groupBy("patientid", "day")
        .agg(
            expr("max(struct(hddate, hdid, chartid, bedno, rcdstatus)) AS newest"),
            expr("count(*) AS active_sessions"),
        )
        .select(
            "patientid",
            "day",
            *(
                f"newest.{column}"
                for column in ("hdid", "hddate", "chartid", "bedno", "rcdstatus")
            ),
            "active_sessions",
        )
    )


def session_demographics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return gender code, age at session and height in metres per session and patient baseline."""
    tables = open_source(spark, source)
    joined = skew_join(
        tables.read("hd_sessions"), tables.read("patient_baselines"), ["patientid"]
    )
    return joined.select(
        col("id").alias("hdid"),
        "patientid",
        gender_code("sex").alias("gender"),
        age_years("birthday", day_of("hddate")).alias("age"),
        height_metres("sexamheight").alias("height"),
    )


def payload_time_round_trip(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format session timestamps as payload strings, then parse the start and end times back."""
    formatted = read_table(spark, source, "hd_sessions").select(
        col("id").alias("hdid"),
        local_time_text("hddate", settings.zone).alias("hd_text"),
        local_time_text("startdt", settings.zone).alias("start_text"),
        local_time_text("enddt", settings.zone).alias("end_text"),
    )
    return formatted.withColumns(
        {
            "start_local": parse_time_text("start_text"),
            "end_local": parse_time_text("end_text"),
        }
    )
