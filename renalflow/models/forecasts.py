"""Regression models trained on data before a cutoff date and used to score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, log1p, struct

from renalflow.functions.numbers import clamp
from renalflow.functions.times import seconds_between
from renalflow.models.inputs import (
    PRE_TREATMENT_FEATURES,
    plausible_labs,
    session_inputs,
    with_drug_flags,
)
from renalflow.models.linear import fit_and_estimate
from renalflow.operators.joins import skew_join
from renalflow.operators.latest import last_non_null_by_day
from renalflow.operators.ordered import with_lag_values
from renalflow.plans.labs import LAB_COLUMNS
from renalflow.plans.prescriptions import DRUG_CLASSES
from renalflow.plans.readings import tagged_readings
from renalflow.reports.alerts import read_model_predictions
from renalflow.session import checkpointed, get_scratch_path
from renalflow.sources.source import SourceLike, open_validated_source


def systolic_forecast_model(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    train_before: date = date(2024, 2, 28),
) -> DataFrame:
    """Forecast systolic pressure from `train_before` onward using the previous three readings.

    Each time series is keyed by tag, machine and day. If there is no training data, the forecast
    falls back to the previous systolic value.
    """
    series_keys = ["nfcno", "machineid", "day"]
    readings = (
        tagged_readings(open_validated_source(spark, source).read("machine_readings"))
        .filter("systolic > 0 AND machineid IS NOT NULL")
        .select(*series_keys, "hddate", "id", "systolic", "diastolic", "pulse")
    )
    vitals = struct("hddate", "systolic", "diastolic", "pulse")
    features = {
        f"{vital}_{lag}": expr(f"nullif(before_{lag}.{vital}, 0)")
        for vital in ("systolic", "diastolic", "pulse")
        for lag in (1, 2, 3)
    } | {"waited": log1p(seconds_between("before_1.hddate", "hddate"))}
    examples = checkpointed(
        with_lag_values(
            readings, series_keys, ["hddate", "id"], vitals, 3, distinct=True
        )
        .filter("before_3 IS NOT NULL")
        .withColumns(features)
        .selectExpr("id", "day", "'systolic' AS model", "systolic AS label", *features)
    )
    is_train = col("day") < train_before
    path = f"{target or get_scratch_path(spark, 'models')}/systolic_model"
    scored_df = fit_and_estimate(
        examples.filter(is_train), examples.filter(~is_train), features, path
    )
    return scored_df.selectExpr(
        "id AS reading_id",
        "label AS actual",
        "systolic_1 AS previous",
        "coalesce(estimate, systolic_1) AS forecast",
    )


def cohort_fallback_model(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    train_before: date = date(2024, 2, 25),
) -> DataFrame:
    """Fit a surrogate to each nightly model's stored predictions and estimate later probabilities.

    Each feature takes its last non-null value from before the prediction date.
    """
    tables = open_validated_source(spark, source)
    stored_predictions = (
        read_model_predictions(spark, tables)
        .filter("patientid IS NOT NULL AND probability BETWEEN 0 AND 1")
        .selectExpr(
            "id",
            "patientid",
            "category AS model",
            "probability AS label",
            f"day < DATE '{train_before}' AS earlier",
            "date_sub(day, 1) AS day",
        )
    )
    feature_cols = [*PRE_TREATMENT_FEATURES, "weight_lost", *LAB_COLUMNS]
    history = session_inputs(spark, tables).unionByName(
        plausible_labs(tables).withColumnRenamed("examdate", "day"),
        allowMissingColumns=True,
    )
    features_df = last_non_null_by_day(
        history, stored_predictions, "patientid", feature_cols
    )
    features_df = features_df.selectExpr(
        "patientid", "day", *(f"{name}.value AS {name}" for name in feature_cols)
    )
    features_df = with_drug_flags(spark, tables, features_df)
    examples = checkpointed(
        skew_join(stored_predictions, features_df, ["patientid", "day"])
    )
    scored_df = fit_and_estimate(
        examples.filter("earlier"),
        examples.filter("NOT earlier"),
        [*feature_cols, *DRUG_CLASSES],
        f"{target or get_scratch_path(spark, 'models')}/cohort_models",
        ridge=30,
    )
    return scored_df.filter("estimate IS NOT NULL").select(
        col("id").alias("prediction_id"),
        col("model").alias("category"),
        col("label").alias("actual"),
        clamp("estimate", 0, 1).alias("estimate"),
    )
