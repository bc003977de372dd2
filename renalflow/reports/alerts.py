"""Model output reports: daily metrics, drift, alert episodes and threshold sweeps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from renalflow.functions.numbers import stored_number
from renalflow.functions.times import day_of
from renalflow.operators.ordered import with_running_aggregates
from renalflow.sources.source import SourceLike, read_table


def read_model_predictions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read predictions that have a model `category`, add `day` and parse the numeric columns."""
    return (
        read_table(spark, source, "predictions")
        .filter("category IS NOT NULL")
        .withColumns(
            {
                "day": day_of("predictiondate"),
                "probability": stored_number("probability"),
                "threshold": stored_number("threshold"),
            }
        )
    )


def prediction_daily_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count alerts, null results and results that contradict their threshold per model and day."""
    contradiction_expr = "result = '1' AND probability < threshold OR result = '0' AND probability >= threshold"
    return (
        read_model_predictions(spark, source)
        .groupBy("category", "day")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(result = '1') AS alerts"),
            expr("count_if(result IS NULL) AS unanswered"),
            expr("avg(probability) AS mean_probability"),
            expr(f"count_if({contradiction_expr}) AS contradictions"),
            expr("count(DISTINCT threshold) AS thresholds"),
        )
    )


def alert_episodes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per episode of consecutive alerts for each chart, model and day.

    Uses gaps-and-islands grouping: an episode's alerts and the negative result that ends it are
    preceded by the same number of negative results, so that count is the grouping key.
    """
    partition_keys = ["patientuuid", "category", "day"]
    predictions = (
        read_model_predictions(spark, source)
        .filter("patientuuid IS NOT NULL AND result IN ('0', '1')")
        .selectExpr(
            *partition_keys, "predictiondate", "id", "int(result = '0') AS clear"
        )
    )
    return (
        with_running_aggregates(
            predictions,
            partition_keys,
            ["predictiondate", "id"],
            sums={"clears": col("clear")},
        )
        .groupBy(*partition_keys, expr("clears - clear AS episode"))
        .agg(
            expr("min(struct(predictiondate, id)) AS first"),
            expr("max(predictiondate) FILTER (WHERE clear = 0) AS ended"),
            expr("count_if(clear = 0) AS alerts"),
            expr("max(predictiondate) FILTER (WHERE clear = 1) AS cleared"),
        )
        .filter("alerts > 0")
        .selectExpr(
            "first.id AS first_id",
            "patientuuid",
            "category",
            "first.predictiondate AS started",
            "ended",
            "alerts",
            "cleared",
        )
    )


def alert_threshold_sweep(
    spark: SparkSession, source: SourceLike, steps: int = 20
) -> DataFrame:
    """Count alerts and alerted subjects per model at thresholds from 0 to 1 in `steps` steps."""
    step_indices = range(steps + 1)
    alert_count_exprs = [
        expr(f"count_if(probability >= {n}D / {steps}) AS at_{n}") for n in step_indices
    ]
    step_structs = ", ".join(
        f"struct({n} AS step, sum(at_{n}) AS alerts, count_if(at_{n} > 0) AS subjects)"
        for n in step_indices
    )
    return (
        read_model_predictions(spark, source)
        .groupBy("category", "patientid", "patientuuid")
        .agg(expr("count(probability) AS scored"), *alert_count_exprs)
        .groupBy("category")
        .agg(expr("sum(scored) AS scored"), expr(f"array({step_structs}) AS sweep"))
        .filter("scored > 0")
        .selectExpr("category", "scored", "inline_outer(sweep)")
        .selectExpr(
            "category", "step", "alerts", "subjects", "alerts / scored AS alert_share"
        )
    )


def prediction_drift(
    spark: SparkSession, source: SourceLike, bins: int = 10
) -> DataFrame:
    """Compute the total variation distance of each model's daily probabilities from all prior days.

    The window runs over one histogram per model and day, so partition size is bounded by the
    number of days.
    """
    prior_days_window = "OVER (PARTITION BY category ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    l1_distance_expr = " + ".join(
        f"abs(bin_{n} / row_count - sum(bin_{n}) {prior_days_window} / sum(row_count) {prior_days_window})"
        for n in range(bins)
    )
    return (
        read_model_predictions(spark, source)
        .filter("probability BETWEEN 0 AND 1")
        .withColumn("bin", expr(f"least(floor(probability * {bins}), {bins - 1})"))
        .groupBy("category", "day")
        .agg(
            expr("count(*) AS row_count"),
            *(expr(f"count_if(bin = {n}) AS bin_{n}") for n in range(bins)),
        )
        .selectExpr(
            "category",
            "day",
            "row_count",
            f"coalesce(sum(row_count) {prior_days_window}, 0) AS earlier_count",
            f"({l1_distance_expr}) / 2 AS distance",
        )
    )
