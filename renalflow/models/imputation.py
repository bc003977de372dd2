"""Impute missing heights and lab values that payloads would otherwise fill with a constant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, year

from renalflow.functions.clinical import DEFAULT_HEIGHT_CM, gender_code
from renalflow.functions.numbers import clamp, null_if_not_finite, null_if_out_of_range
from renalflow.models.inputs import BODY_WEIGHT_RANGE
from renalflow.models.linear import fit_and_estimate
from renalflow.plans.labs import LAB_COLUMNS, latest_lab_results
from renalflow.session import checkpointed, get_scratch_path
from renalflow.sources.source import SourceLike, open_validated_source

# Valid heights in centimetres. Values outside this range are zeros or were entered in millimetres.
HEIGHT_RANGE = (100, 230)
BIRTH_YEAR_RANGE = (1900, 2100)


def missing_height_model(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Return each patient's height in metres, imputed from sex, age and dry weight if missing."""
    tables = open_validated_source(spark, source)
    weights = (
        tables.read("hd_weights")
        .groupBy(col("hdid").alias("id"))
        .agg(
            F.max(null_if_out_of_range("dryweight", *BODY_WEIGHT_RANGE)).alias(
                "dry_weight"
            )
        )
    )
    features_df = (
        tables.read("hd_sessions")
        .join(weights, "id", "left")
        .groupBy("patientid")
        .agg(
            avg(gender_code("sex")).alias("gender"),
            avg(null_if_out_of_range(year("birthday"), *BIRTH_YEAR_RANGE)).alias(
                "birth_year"
            ),
            # Decimal sums are order-independent, so identical inputs give identical estimates.
            expr("double(avg(CAST(dry_weight AS decimal(6, 2)))) AS dry_weight"),
        )
    )
    patients = checkpointed(
        tables.read("patient_baselines")
        .filter("patientid IS NOT NULL")
        .groupBy("patientid")
        .agg(F.max(null_if_out_of_range("sexamheight", *HEIGHT_RANGE)).alias("label"))
        .join(features_df, "patientid", "left")
        .withColumn("model", lit("height"))
    )
    path = f"{target or get_scratch_path(spark, 'models')}/height_model"
    scored_df = fit_and_estimate(
        patients, patients, ["gender", "birth_year", "dry_weight"], path
    )
    estimate = clamp(coalesce("estimate", lit(DEFAULT_HEIGHT_CM)), *HEIGHT_RANGE)
    return scored_df.withColumn("estimate", estimate).selectExpr(
        "patientid",
        "label AS measured",
        "estimate",
        "coalesce(label, estimate) / 100 AS height",
    )


def missing_labs_model(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Return each patient's latest value for seven labs, imputed from the other six if missing."""
    labs = open_validated_source(spark, source).read("lab_results")
    latest_labs = latest_lab_results(
        labs.withColumns({test: null_if_not_finite(test) for test in LAB_COLUMNS})
    )
    patients = checkpointed(
        latest_labs.selectExpr(
            "patientid", *(f"{test}.value AS {test}" for test in LAB_COLUMNS)
        )
    )
    stack_args = ", ".join(f"'{test}', {test}" for test in LAB_COLUMNS)
    examples = patients.selectExpr(
        "*", f"stack({len(LAB_COLUMNS)}, {stack_args}) AS (model, label)"
    )
    # Mask each test in its own model's features to prevent target leakage.
    examples = examples.withColumns(
        {test: expr(f"IF(model = '{test}', NULL, {test})") for test in LAB_COLUMNS}
    )
    path = f"{target or get_scratch_path(spark, 'models')}/lab_models"
    return fit_and_estimate(
        examples, examples, LAB_COLUMNS, path, ridge=0.01
    ).selectExpr(
        "patientid",
        "model AS lab",
        "label AS measured",
        "estimate",
        "coalesce(label, estimate) AS filled",
    )
