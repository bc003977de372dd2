"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from renalflow.cli import QUERIES
from renalflow.operators import ordered
from renalflow.operators.joins import hot_key_join, skew_join
from renalflow.plans.readings import latest_readings_by_tag
from renalflow.plans.sessions import active_cohort
from renalflow.service.payloads import pack_requests
from renalflow.service.replies import (
    LENIENT,
    reject_invalid_replies,
    unpivot_predictions,
    with_predictions,
)
from renalflow.sources.source import read_table
from tests.comparison import assert_rows_equal
from tests.ward import TODAY, YESTERDAY, at, append_table_file, rows

ROWS = 300_000


@pytest.fixture
def like_a_cluster(set_conf):
    """Disable automatic broadcast joins and scale partition sizes down to the test data."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, ROWS, 1, 16).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 0, id), 1) AS key"
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df, *required_cols: str) -> float:
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), *map(F.max, required_cols))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_tables, query
):
    plan = get_executed_plan(query(spark, small_tables))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)


def test_active_cohort_prunes_columns_and_partitions(spark, small_tables, tmp_path):
    sessions = read_table(spark, small_tables, "hd_sessions").withColumn(
        "day", expr("date(hddate)")
    )
    sessions.write.partitionBy("day").parquet(str(tmp_path / "hd_sessions.parquet"))
    cohort = active_cohort(spark, tmp_path, [TODAY])
    assert re.search(
        r"PartitionFilters: \[.*day#\d+ = 2024-03-01", get_executed_plan(cohort)
    )
    assert "birthday" not in get_executed_plan(cohort)
    assert_rows_equal(cohort, active_cohort(spark, small_tables, [TODAY]))


def test_date_filter_is_pushed_down_to_readings_scan(spark, tmp_path):
    yesterday_rows = [(n, at("08:00", YESTERDAY)) for n in range(900)]
    today_rows = [(n, at("08:00")) for n in range(900, 1000)]
    for batch in (yesterday_rows, today_rows):
        append_table_file(tmp_path, "machine_readings", rows("id hddate", *batch))
    readings = read_table(spark, tmp_path, "machine_readings", [TODAY])
    assert len(readings.collect()) == 100
    scan = readings._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


def test_latest_readings_applies_window_group_limit_before_shuffle(spark, small_tables):
    plan = get_executed_plan(latest_readings_by_tag(spark, small_tables))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_replies_are_parsed_once_without_shuffle(spark, small_tables):
    parsed_df = with_predictions(
        read_table(spark, small_tables, "service_replies"), LENIENT
    )
    plan = get_executed_plan(
        unpivot_predictions(reject_invalid_replies(parsed_df), "id")
    )
    assert plan.count("regexp_replace(body") == 1 and "Exchange" not in plan


def test_skew_join_splits_hot_key_unlike_plain_join(skewed, like_a_cluster):
    key_counts = skewed.groupBy("key").count()
    assert (
        largest_task_share(skewed.join(key_counts, "key", "left"), "id", "count")
        > 1 / 3
    )
    assert (
        largest_task_share(
            skew_join(skewed, key_counts, ["key"], "left"), "id", "count"
        )
        < 0.15
    )


def test_hot_key_join_distributes_duplicate_rows_without_aqe(
    skewed, like_a_cluster, set_conf
):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    keys_df = skewed.select("key")
    joined_df = hot_key_join(keys_df, keys_df.groupBy("key").count(), ["key"], "left")
    assert largest_task_share(joined_df, "count") < 0.15


def test_running_aggregates_distribute_hot_key_across_partitions(
    skewed, like_a_cluster
):
    totals = ordered.with_running_aggregates(
        skewed, ["key"], ["id"], sums={"total": col("id")}
    )
    assert largest_task_share(totals, "total") < 0.15


def test_as_of_join_distributes_duplicate_probes_across_partitions(
    skewed, like_a_cluster
):
    events = skewed.where("id < 100").selectExpr("key", "id AS time", "id AS value")
    probes = skewed.selectExpr("key", "50L AS time")
    joined_df = ordered.as_of_join(probes, events, ["key"], "time", "value")
    assert largest_task_share(joined_df, "value") < 0.15


def test_as_of_join_preaggregates_events_with_same_timestamp(skewed, like_a_cluster):
    events = skewed.selectExpr("key", "50L AS time", "id AS value")
    probes = skewed.where("id < 4").selectExpr("key", "50L AS time")
    joined_df = ordered.as_of_join(probes, events, ["key"], "time", "value")
    assert "partial_max(value" in get_executed_plan(joined_df)
    assert_rows_equal(
        joined_df.select("value"), [(ROWS - 3,), (None,), (2,), (ROWS - 3,)]
    )


def test_pack_requests_distributes_same_day_duplicates_across_partitions(
    skewed, like_a_cluster
):
    items = skewed.select(
        lit(TODAY).alias("day"), expr("nvl(string(key), '1') AS element")
    )
    assert largest_task_share(pack_requests(items, 50), "body") < 0.15
