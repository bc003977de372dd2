"""Evaluation of the monitor's hypotension predictions against nurse-charted outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from renalflow.functions.times import seconds_between
from renalflow.operators.joins import skew_join
from renalflow.operators.ordered import as_of_join, with_running_aggregates
from renalflow.reports.alerts import read_model_predictions
from renalflow.session import checkpointed
from renalflow.sources.source import SourceLike, open_source

# A systolic pressure below this is hypotension. Zero indicates a failed measurement.
LOW_SYSTOLIC_THRESHOLD = 90
HORIZON_MINUTES = 60


def read_hypotension_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read manual records of hypotension, with the session's chart id as `patientuuid`."""
    tables = open_source(spark, source)
    events = tables.read("manual_vitals").filter(
        f"systolic > 0 AND systolic < {LOW_SYSTOLIC_THRESHOLD}"
    )
    charts = tables.read("hd_sessions").selectExpr(
        "id AS hdid", "chartid AS patientuuid"
    )
    return skew_join(events, charts, ["hdid"])


def read_hypotension_predictions(spark: SparkSession, source: SourceLike) -> DataFrame:
    predictions = read_model_predictions(spark, source)
    return predictions.filter("category = 'hypotension' AND patientuuid IS NOT NULL")


def hypotension_outcomes(
    spark: SparkSession, source: SourceLike, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Label each scored prediction with `event`: whether hypotension followed within the horizon.

    This holds if and only if the chart's latest hypotension record as of the horizon's end is
    after the prediction. An as-of join finds it without building every prediction-record pair.
    """
    predictions = (
        read_hypotension_predictions(spark, source)
        .filter("probability IS NOT NULL")
        .select("patientuuid", "day", "result", "probability", "predictiondate")
        .withColumn(
            "until", expr(f"predictiondate + INTERVAL {horizon_minutes:d} MINUTES")
        )
    )
    events = read_hypotension_records(spark, source)
    events = events.selectExpr("patientuuid", "hddate AS until", "hddate AS last_low")
    return as_of_join(
        predictions, events, ["patientuuid"], "until", "last_low"
    ).selectExpr(
        "day",
        "result",
        "probability",
        "coalesce(last_low > predictiondate, false) AS event",
    )


def hypotension_alert_evaluation(
    spark: SparkSession, source: SourceLike, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Compute the daily confusion matrix and exact ROC AUC for hypotension alerts.

    AUC is derived from cumulative counts over the distinct probabilities, with ties weighted 0.5.
    """
    confusion_conditions = {
        "true_positives": "result = '1' AND event",
        "false_positives": "result = '1' AND NOT event",
        "false_negatives": "result = '0' AND event",
        "true_negatives": "result = '0' AND NOT event",
    }
    counts_by_probability = checkpointed(
        hypotension_outcomes(spark, source, horizon_minutes)
        .filter("result IN ('0', '1')")
        .groupBy("day", "probability")
        .agg(
            expr("double(count_if(event)) AS events"),
            expr("double(count_if(NOT event)) AS calm"),
            *(
                expr(f"count_if({condition}) AS {metric}")
                for metric, condition in confusion_conditions.items()
            ),
        )
    )
    cumulative_counts = with_running_aggregates(
        counts_by_probability,
        ["day"],
        ["probability"],
        sums={"calm_so_far": col("calm")},
    )
    return cumulative_counts.groupBy("day").agg(
        *(expr(f"sum({metric}) AS {metric}") for metric in confusion_conditions),
        expr(
            "try_divide(sum(events * (calm_so_far - calm / 2)), sum(events) * sum(calm)) AS auc"
        ),
    )


def alert_lead_time(
    spark: SparkSession, source: SourceLike, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Match each hypotension event to its chart's first alert in the preceding horizon, if any.

    Unlike the alert evaluation, which counts predictions, this reports per event how much warning
    nurses had. The first alert is found with an as-of join on negated timestamps.
    """

    def negate_timestamp(timestamp_expr: str) -> str:
        return f"TIMESTAMP_NTZ '1970-01-01' - ({timestamp_expr}) AS backwards"

    alerts = (
        read_hypotension_predictions(spark, source)
        .filter("result = '1'")
        .selectExpr("patientuuid", "predictiondate", negate_timestamp("predictiondate"))
        .withColumn("alert", struct("backwards", "predictiondate"))
    )
    horizon_start = negate_timestamp(f"hddate - INTERVAL {horizon_minutes:d} MINUTES")
    events = (
        read_hypotension_records(spark, source)
        .filter("hddate IS NOT NULL")
        .selectExpr(
            "id AS record_id",
            "hdid",
            "patientuuid",
            "hddate",
            "systolic",
            horizon_start,
        )
    )
    first_alert_expr = "IF(alert.predictiondate < hddate, alert.predictiondate, NULL)"
    return (
        as_of_join(events, alerts, ["patientuuid"], "backwards", "alert")
        .withColumn("first_alert", expr(first_alert_expr))
        .withColumn("lead_seconds", seconds_between("first_alert", "hddate"))
        .drop("backwards", "alert")
    )
