"""Select the latest rows and latest non-null values per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import dense_rank, desc, expr, row_number, spark_partition_id


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    distinct: bool = False,
) -> DataFrame:
    """Return the top `n` rows per key by `order_by` (descending, nulls last), ranked as `rn`.

    Duplicate rows are ranked separately unless `distinct` is set. Each input partition is limited
    to `n` rows per key before the final ranking, so a hot key costs no more than any other.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")

    def filter_top_n(
        df: DataFrame, rank_expr: Column, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*map(desc, order_by))
        return df.withColumn("rn", rank_expr.over(window)).filter(f"rn <= {n}")

    # For `n` up to this threshold, Spark applies the per-partition limit itself, without a shuffle.
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if distinct or n > limit_threshold:
        with_partition_id = df.withColumn("_part", spark_partition_id())
        rank_expr = dense_rank() if distinct else row_number()
        df = filter_top_n(with_partition_id, rank_expr, [*keys, "_part"]).drop(
            "_part", "rn"
        )
    return filter_top_n(df.distinct() if distinct else df, row_number(), keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, which should end in a tie-breaking id."""
    return top_n_per_key(df, keys, order_by, 1).drop("rn")


def last_non_null(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's latest non-null value per key, as a struct with `day` and `value`.

    Rows are ordered by `day`. A null day counts as the latest, and ties go to the greatest value.
    A column with no non-null values yields null.
    """
    latest_exprs = [
        expr(
            f"max(struct(day IS NULL AS undated, day, {column} AS value)) "
            f"FILTER (WHERE {column} IS NOT NULL) AS {column}"
        )
        for column in columns
    ]
    return df.groupBy(*keys).agg(*latest_exprs)


def last_non_null_by_day(
    df: DataFrame, spine_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return `last_non_null` as of each distinct key and `day` in `spine_df`, including that day.

    Rows with a null day are ignored. Both sides are first aggregated to one row per key and day,
    so each window partition is bounded by the number of days, however many rows the key has.
    """
    timeline = (
        df.select(key, "day", *columns)
        .unionByName(
            spine_df.selectExpr(key, "day", "true AS _wanted"), allowMissingColumns=True
        )
        .filter(f"{key} IS NOT NULL AND day IS NOT NULL")
        .groupBy(key, "day")
        .agg(*(expr(f"max({column}) AS {column}") for column in [*columns, "_wanted"]))
    )
    forward_fill_exprs = [
        f"last(IF({column} IS NULL, NULL, struct(day, {column} AS value)), true) "
        f"OVER (PARTITION BY {key} ORDER BY day ROWS UNBOUNDED PRECEDING) AS {column}"
        for column in columns
    ]
    return (
        timeline.selectExpr(key, "day", *forward_fill_exprs, "_wanted")
        .filter("_wanted")
        .drop("_wanted")
    )
