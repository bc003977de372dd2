"""Prescription and weight features: dialysate targets, drug classes and net weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from renalflow.functions.clinical import is_flag_set, net_weight
from renalflow.functions.numbers import (
    null_if_not_finite,
    is_malformed_number,
    numeric_from_text,
)
from renalflow.operators.flags import presence_flags
from renalflow.operators.joins import skew_join
from renalflow.plans.sessions import get_current_sessions, filter_dated_rows
from renalflow.sources.source import Days, SourceLike, open_source, read_table

# Maps each drug class flag required by the scoring service to its ATC code.
DRUG_CLASSES = {
    "arbs_c09ca": "C09CA",
    "betablocker_c07ag": "C07AG",
    "calciumchannelblocker_c08ca": "C08CA",
    "diuretics_c03ca": "C03CA",
    "insulin_a10ab": "A10AB",
    "nitrates_c01da": "C01DA",
}


def read_orders_with_atc_code(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read patients' active drug orders, with one row per `atc_code` of the order's fee code."""
    tables = open_source(spark, source)
    orders = (
        tables.read("drug_orders")
        .filter(is_flag_set("onflag"))
        .filter("patientid IS NOT NULL")
    )
    return skew_join(orders, tables.read("price_codes").distinct(), ["feecode"])


def drug_class_flags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a 0/1 flag per drug class for every patient who takes at least one of them."""
    return presence_flags(
        read_orders_with_atc_code(spark, source), "patientid", "atc_code", DRUG_CLASSES
    )


def dialysate_targets(
    spark: SparkSession, source: SourceLike, strict: bool = False
) -> DataFrame:
    """Parse each plan's free-text sodium and potassium targets as numbers.

    Malformed numbers become null and set `malformed`, or raise an error if `strict` is set.
    """
    return read_table(spark, source, "hd_plans").select(
        "hdid",
        "hddate",
        numeric_from_text("hdliqna", strict).alias("target_sodium"),
        numeric_from_text("hdliqk", strict).alias("target_potassium"),
        (is_malformed_number("hdliqna") | is_malformed_number("hdliqk")).alias(
            "malformed"
        ),
    )


def net_weights(
    spark: SparkSession, source: SourceLike, days: Days = None
) -> DataFrame:
    """Compute weights net of clothing and wheelchair, and the weight lost during treatment."""
    weights = read_table(spark, source, "hd_weights", days).select(
        "hdid",
        "hddate",
        col("dryweight").alias("dry_weight"),
        net_weight("preweight", "clothweight", "wchairweight").alias(
            "weight_pre_dialysis"
        ),
        net_weight("postweight", "clothweight2", "wchairweight2").alias(
            "weight_post_dialysis"
        ),
    )
    return weights.selectExpr(
        "*", "weight_pre_dialysis - weight_post_dialysis AS delta_weight"
    )


def interdialytic_weight_gain(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each patient's net weight gain since the end of their previous treatment day.

    The gain is the fluid the session has to remove. Unlike `delta_weight`, it is known before
    treatment. Multiple weight records for a session are aggregated to each measure's maximum.
    Each window partition has one row per day.
    """
    tables = open_source(spark, source)
    measures = "dry_weight", "weight_pre_dialysis", "weight_post_dialysis"
    weights = (
        filter_dated_rows(net_weights(spark, tables))
        .groupBy("hdid", "day")
        .agg(
            *(F.max(null_if_not_finite(measure)).alias(measure) for measure in measures)
        )
    )
    patient_window = "OVER (PARTITION BY patientid ORDER BY day)"
    return (
        get_current_sessions(tables.read("hd_sessions"))
        .join(weights, ["hdid", "day"], "left")
        .withColumn(
            "gain",
            expr(f"weight_pre_dialysis - lag(weight_post_dialysis) {patient_window}"),
        )
        .selectExpr(
            "patientid",
            "day",
            "hdid",
            f"date_diff(day, lag(day) {patient_window}) AS days_since",
            "gain",
            "IF(dry_weight > 0, gain / dry_weight, NULL) AS gain_share",
        )
    )
