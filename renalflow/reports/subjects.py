"""Reports that link predictions to patients and sessions.

The nightly job keys predictions by patient id on the day after a session, while the monitor keys
them by chart id during the session. The two kinds of id can collide as strings, so they must only
be mapped to each other through sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub, expr

from renalflow.functions.times import day_of
from renalflow.operators.joins import skew_join
from renalflow.operators.latest import latest_per_key
from renalflow.plans.sessions import active_sessions
from renalflow.sources.source import SourceLike, open_source


def prediction_id_bridge(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Map each prediction to its latest matching active session, if any.

    A prediction is flagged `ambiguous` if its chart belonged to multiple patients that day.
    """
    tables = open_source(spark, source)
    candidates = (
        _explode_subject_ids(active_sessions(tables.read("hd_sessions")), "chartid")
        .groupBy("job", "subject", "day")
        .agg(
            expr("max(struct(hddate, hdid, patientid, chartid)) AS newest"),
            expr("min(patientid) < max(patientid) AS ambiguous"),
        )
    )
    predictions = tables.read("predictions").selectExpr(
        "id AS prediction_id",
        "IF(patientid IS NULL, 'monitor', 'cohort') AS job",
        "coalesce(patientid, patientuuid) AS subject",
        "predictiondate",
    )
    joined = skew_join(
        _with_session_day(predictions), candidates, ["job", "subject", "day"], "left"
    )
    return joined.selectExpr(
        "prediction_id",
        "job",
        "newest.hdid",
        "newest.patientid",
        "newest.chartid",
        "coalesce(ambiguous, false) AS ambiguous",
    )


def patient_risk_board(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each patient's latest bed and latest non-null result per model, from either job."""
    tables = open_source(spark, source)
    order_by = ["predictiondate", "prediction_id"]
    sessions = active_sessions(tables.read("hd_sessions")).filter(
        "patientid IS NOT NULL"
    )
    latest_sessions = _explode_subject_ids(
        latest_per_key(sessions, ["patientid"], ["hddate", "hdid"]), "chartid"
    )
    predictions = _explode_subject_ids(
        tables.read("predictions").dropna(subset=["category", "result"]), "patientuuid"
    ).withColumnRenamed("id", "prediction_id")
    predictions = latest_per_key(
        predictions.drop("patientid"), ["job", "subject", "category"], order_by
    )
    latest_predictions = latest_per_key(
        skew_join(latest_sessions, predictions, ["job", "subject"]),
        ["patientid", "category"],
        order_by,
    )
    output_columns = [
        "hdid",
        "bedno",
        "prediction_id",
        "result",
        "probability",
        "predictiondate",
    ]
    return latest_predictions.select("patientid", "category", *output_columns)


def prediction_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count expected, scored, missing and unexpected subject ids per job and treatment day."""
    tables = open_source(spark, source)
    expected = _explode_subject_ids(
        active_sessions(tables.read("hd_sessions")), "chartid"
    )
    stored = _with_session_day(
        _explode_subject_ids(tables.read("predictions"), "patientuuid")
    )
    return (
        expected.selectExpr("job", "day", "subject", "true AS is_session")
        .union(stored.selectExpr("job", "day", "subject", "false"))
        .groupBy("job", "day", "subject")
        .agg(
            expr("bool_or(is_session) AS due"),
            expr("bool_or(NOT is_session) AS stored"),
        )
        .groupBy("job", "day")
        .agg(
            expr("count_if(due) AS expected"),
            expr("count_if(due AND stored) AS scored"),
            expr("count_if(NOT stored) AS missing"),
            expr("count_if(NOT due) AS stray"),
        )
    )


def _explode_subject_ids(df: DataFrame, chart_column: str) -> DataFrame:
    """Unpivot non-null patient and chart ids into `subject`, with the `job` that uses each id."""
    stack_expr = (
        f"stack(2, 'cohort', patientid, 'monitor', {chart_column}) AS (job, subject)"
    )
    return df.selectExpr("*", stack_expr).filter("subject IS NOT NULL")


def _with_session_day(predictions: DataFrame) -> DataFrame:
    lag_days = expr("IF(job = 'cohort', 1, 0)")
    return predictions.withColumn("day", date_sub(day_of("predictiondate"), lag_days))
