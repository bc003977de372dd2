"""Audits for data that the static job silently drops, duplicates or replaces with defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from renalflow.functions.clinical import gender_code
from renalflow.functions.times import day_of
from renalflow.plans.labs import LAB_TESTS, latest_lab_results, unpivot_lab_results
from renalflow.plans.prescriptions import DRUG_CLASSES, read_orders_with_atc_code
from renalflow.plans.sessions import active_sessions, get_current_sessions
from renalflow.sources.source import SourceLike, open_source

# A drug class is the first five characters of an ATC code.
ATC_CLASS_LENGTH = 5


def cohort_join_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count static rows per current session and show which table drops or duplicates the session.

    `misdated` counts the session's weight and plan records with a null or mismatched date. Join
    cardinality is computed by multiplying per-table counts, so the audit itself never fans out.
    """
    tables = open_source(spark, source)
    entry_counts = (
        tables.read("hd_weights")
        .selectExpr("hdid", "hddate", "true AS is_weighing")
        .union(tables.read("hd_plans").selectExpr("hdid", "hddate", "false"))
        .groupBy("hdid", day_of("hddate").alias("entry_day"))
        .agg(
            expr("count_if(is_weighing) AS weighings"),
            expr("count_if(NOT is_weighing) AS plans"),
        )
    )
    baseline_counts = tables.read("patient_baselines").groupBy("patientid").count()
    match_counts = (
        get_current_sessions(tables.read("hd_sessions"))
        .join(entry_counts, "hdid", "left")
        .groupBy("patientid", "day", "hdid")
        .agg(
            expr("sum(IF(entry_day = day, weighings, 0)) AS weighings"),
            expr("sum(IF(entry_day = day, plans, 0)) AS plans"),
            expr(
                "coalesce(sum(IF(entry_day = day, 0, weighings + plans)), 0) AS misdated"
            ),
        )
        .join(baseline_counts, "patientid", "left")
        .withColumn("baselines", expr("coalesce(count, 0)"))
        .select(
            "patientid", "day", "hdid", "weighings", "plans", "baselines", "misdated"
        )
    )
    return match_counts.selectExpr(
        "*", "weighings * plans * baselines AS static_rows"
    ).selectExpr(
        "*",
        """CASE static_rows WHEN 0 THEN 'dropped' WHEN 1 THEN 'single'
                            ELSE 'multiplied' END AS verdict""",
    )


def payload_default_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count patients per day and field whose missing value would be defaulted in the payload."""
    tables = open_source(spark, source)
    measurement_columns = {"height": "sexamheight"} | LAB_TESTS
    patient_measurements = (
        tables.read("lab_results")
        .unionByName(tables.read("patient_baselines"), allowMissingColumns=True)
        .groupBy("patientid")
        .agg(
            *(
                expr(f"max({column}) AS {column}")
                for column in measurement_columns.values()
            )
        )
    )
    input_columns = {
        "gender": "gender",
        "age": "birthday",
        "bps": "systolics",
        "bpd": "diastolics",
        "hr": "pulses",
    } | measurement_columns
    null_counts = [
        expr(f"count_if({column} IS NULL) AS {field}")
        for field, column in input_columns.items()
    ]
    return (
        get_current_sessions(tables.read("hd_sessions"))
        .withColumn("gender", gender_code("sex"))
        .join(patient_measurements, "patientid", "left")
        .groupBy("day")
        .agg(expr("count(*) AS patients"), *null_counts)
        .unpivot(["day", "patients"], list(input_columns), "field", "defaulted")
        .select("day", "field", "patients", "defaulted")
    )


def lab_freshness_audit(
    spark: SparkSession, source: SourceLike, fresh_days: int = 90
) -> DataFrame:
    """Report per-test freshness of the labs the static job sends for each patient's last session.

    The job uses the latest result regardless of age, and undated results take precedence over dated
    ones. `stale` counts patients whose result was more than `fresh_days` old on the session date.
    """
    tables = open_source(spark, source)
    patient_labs = (
        active_sessions(tables.read("hd_sessions"))
        .filter("patientid IS NOT NULL")
        .groupBy("patientid")
        .agg(F.max("day").alias("day"))
        .join(latest_lab_results(tables.read("lab_results")), "patientid", "left")
    )
    return (
        unpivot_lab_results(patient_labs, "day")
        .groupBy("lab")
        .agg(
            expr("count(*) AS patients"),
            expr("count_if(lab_value IS NULL) AS never_measured"),
            expr("count_if(lab_value IS NOT NULL AND examdate IS NULL) AS undated"),
            expr(f"count_if(date_diff(day, examdate) > {fresh_days:d}) AS stale"),
            expr("max(date_diff(day, examdate)) AS oldest_days"),
        )
    )


def drug_flag_near_misses(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find patients whose drug flag is 0 only because of the ATC code format in the price list."""
    return (
        read_orders_with_atc_code(spark, source)
        .withColumn(
            "drug_class", expr(f"left(upper(trim(atc_code)), {ATC_CLASS_LENGTH})")
        )
        .filter(col("drug_class").isin(*DRUG_CLASSES.values()))
        .groupBy("patientid", "drug_class")
        .agg(
            expr("count(DISTINCT feecode) AS fee_codes"),
            expr("min(atc_code) AS example_code"),
            expr("bool_or(atc_code = drug_class) AS flagged"),
        )
        .filter("NOT flagged")
        .drop("flagged")
    )
