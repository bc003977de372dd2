"""Ingestion latency audit for machine readings and manual records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit

from renalflow.functions.times import exact_seconds
from renalflow.plans.arrivals import with_arrival
from renalflow.plans.sessions import filter_dated_rows
from renalflow.sources.source import SourceLike, open_source


def arrival_lateness_report(
    spark: SparkSession, source: SourceLike, late_seconds: int = 180
) -> DataFrame:
    """Report daily delays and early, late and unlogged counts for 'machine' and 'manual' rows.

    `missed_day` counts rows that arrived after their event date, too late for any monitor run.
    Percentiles are exact. They are computed from cumulative counts of the delays in whole seconds,
    which avoids collecting all of a day's rows.
    """
    tables = open_source(spark, source)

    def read_arrivals(label: str, table: str) -> DataFrame:
        df = filter_dated_rows(
            tables.read(table).groupBy("id").agg(F.max("hddate").alias("hddate"))
        )
        return with_arrival(df, tables, table).withColumn("source", lit(label))

    count_prefix = "sum(IF(delay IS NULL, 0, n)) OVER (PARTITION BY source, day"
    return (
        read_arrivals("machine", "machine_readings")
        .union(read_arrivals("manual", "manual_vitals"))
        .withColumn(
            "delay", floor(exact_seconds("hddate", "arrived_at")).cast("bigint")
        )
        .groupBy("source", "day", "delay")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(date(arrived_at) > day) AS missed_day"),
        )
        .selectExpr(
            "*",
            f"{count_prefix} ORDER BY delay) AS so_far",
            f"{count_prefix}) AS logged",
        )
        .groupBy("source", "day")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(IF(delay IS NULL, n, 0)) AS unlogged"),
            expr("sum(IF(delay < 0, n, 0)) AS early"),
            expr(f"sum(IF(delay > {late_seconds:d}, n, 0)) AS late"),
            expr("sum(missed_day) AS missed_day"),
            expr("min(delay) FILTER (WHERE 2 * so_far >= logged) AS p50_seconds"),
            expr(
                "min(delay) FILTER (WHERE 100 * so_far >= 99 * logged) AS p99_seconds"
            ),
            expr("max(delay) AS max_seconds"),
        )
    )
