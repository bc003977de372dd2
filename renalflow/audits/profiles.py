"""Approximate profiles of machine readings, using fixed-size sketches to avoid shuffling rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    lit,
)

from renalflow.functions.numbers import null_if_not_finite
from renalflow.operators.joins import skew_join
from renalflow.plans.readings import (
    SIGNAL_COLUMNS,
    get_tag_patient_pairs,
    filter_treatment_readings,
)
from renalflow.plans.sessions import filter_dated_rows
from renalflow.plans.vitals import VITAL_COLUMNS
from renalflow.sources.source import SourceLike, open_source, read_table

# KLL quantile sketch size, giving a normalized rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16384
# HyperLogLog distinct counts use 2**14 registers, for a standard error below 1%.
HLL_PRECISION = 14
# Number of scan tasks whose sketches are combined in each partial merge before the final merge.
TASKS_PER_MERGE = 1000


def approx_signal_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each unscaled signal per machine brand."""
    signals = [*VITAL_COLUMNS.values(), *SIGNAL_COLUMNS.values()]
    finite_values = {
        signal: null_if_not_finite(signal).cast("double") for signal in signals
    }
    sketches = [
        kll_sketch_agg_double(s, QUANTILE_SKETCH_SIZE).alias(s) for s in signals
    ]
    brand = expr("upper(regexp_extract(coalesce(machineid, ''), '^[A-Za-z]*', 0))")
    quantiles = "kll_sketch_get_quantile_double(sketch, array(0.01D, 0.5D, 0.99D))"
    return (
        filter_treatment_readings(read_table(spark, source, "machine_readings"))
        .withColumns(finite_values | {"brand": brand, "tasks": _merge_group_id()})
        .groupBy("brand", "tasks")
        .agg(*sketches)
        .unpivot("brand", signals, "signal", "sketch")
        .groupBy("brand", "signal")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("n", kll_sketch_get_n_double("sketch"))
        .filter("n > 0")
        .selectExpr("brand", "signal", "n", f"{quantiles} AS at")
        .selectExpr(
            "brand", "signal", "n", "at[0] AS p01", "at[1] AS p50", "at[2] AS p99"
        )
    )


def approx_monitor_reach(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate daily distinct tags, machines and patients, and rolling 7-day distinct patients."""
    tables = open_source(spark, source)
    readings = filter_dated_rows(
        filter_treatment_readings(tables.read("machine_readings"))
    )
    daily_counts = readings.groupBy("day").agg(
        expr("count(*) AS readings"),
        hll_sketch_estimate(_distinct_sketch("nfcno")).alias("tags"),
        hll_sketch_estimate(_distinct_sketch("machineid")).alias("machines"),
    )
    tag_days = readings.select("nfcno", col("day").alias("seen")).distinct()
    patient_counts = (
        skew_join(
            tag_days, get_tag_patient_pairs(tables.read("device_tags")), ["nfcno"]
        )
        .groupBy("seen")
        .agg(_distinct_sketch("patientid").alias("sketch"))
        .selectExpr("*", "explode(sequence(0, 6)) AS days_ago")
        .groupBy(expr("date_add(seen, days_ago) AS day"))
        .agg(
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE days_ago = 0) AS patients"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS patients_week"),
        )
    )
    return daily_counts.join(patient_counts, "day", "left").fillna(0)


def approx_flooding_tags(
    spark: SparkSession, source: SourceLike, share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter tags that account for at least `share` of all readings.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total. It is sized
    to keep the error below `share` / 4, and the reporting threshold is 0.75 * `share`, so every
    tag at or above `share` is returned and no tag below `share` / 2 is.
    """
    num_counters = int(20 / share)
    return (
        read_table(spark, source, "machine_readings")
        .filter("nfcno IS NOT NULL")
        .withColumn("tasks", _merge_group_id())
        .groupBy("tasks")
        .agg(
            expr(f"approx_top_k_accumulate(nfcno, {num_counters}) AS sketch"),
            expr("count(*) AS total"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would yield one.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            expr("sum(total) AS total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (nfcno, readings)",
            "total",
        )
        .filter(col("readings") >= col("total") * (0.75 * share))
    )


def _merge_group_id() -> Column:
    return expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(
        expr(f"IF({column} IS NULL, NULL, xxhash64({column}))"), HLL_PRECISION
    )
