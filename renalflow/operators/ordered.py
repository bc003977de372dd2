"""Running aggregates, lags, as-of joins and row numbers over groups of any size.

A standard window sends each group to one task, which fails when a spare tag or a placeholder
patient has a third of all rows. These operators split each group into blocks (fixed ranges of its
first sort column) and run the window within each block. State from earlier blocks is computed from
per-block summaries and prepended to each block as seed rows. The query plan is the same at any
data size, and results are exact for any block width.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    floor,
    lag,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    rint,
    signum,
    spark_partition_id,
)
from pyspark.sql.types import FractionalType, IntegralType, TimestampNTZType

from renalflow.operators.joins import skew_join
from renalflow.operators.latest import top_n_per_key
from renalflow.session import checkpointed, run_concurrently

# Spark config keys and defaults for the block width of timestamp and integer columns.
BLOCK_SECONDS = ("spark.renalflow.blockSeconds", "1800")
BLOCK_IDS = ("spark.renalflow.blockIds", "16384")
# Maximum number of tasks (salt values) per block for the left side of an as-of join.
MAX_LANES = 64


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    maxima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add the named running maxima and sums per group, up to and including the current row.

    Nulls are ignored. To forward-fill a value, take the maximum of a struct that starts with the
    sort columns. If `distinct` is set, rows are deduplicated first.
    `df` is read again for the block summaries, so checkpoint it first if it is more than a scan.
    """
    maxima, sums = maxima or {}, sums or {}
    agg_exprs = {name: F.max(name) for name in maxima} | {
        name: F.sum(name) for name in sums
    }
    df = _with_block(df.distinct() if distinct else df, order_by[0])
    df = df.withColumns({**maxima, **sums})
    block_aggs = df.groupBy(*keys, "_block").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    seeds = block_aggs.withColumns(
        _apply_window(agg_exprs, _cumulative_window(keys, ["_block"], until=-1))
    )
    timeline = _union_by_name(df, seeds.withColumn("_seed", lit(1)))
    block_window = _cumulative_window([*keys, "_block"], [desc("_seed"), *order_by])
    result = timeline.withColumns(_apply_window(agg_exprs, block_window))
    return result.filter("_seed IS NULL").drop("_seed", "_block")


def with_lag_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    num_lags: int,
    distinct: bool = False,
) -> DataFrame:
    """Add per-group lags of `value` as `before_1` to `before_<num_lags>`, null if unavailable.

    `order_by` must be unique within a group. If `distinct` is set, rows are deduplicated first.
    """
    lags = {f"before_{n}": lag("_value", n) for n in range(1, num_lags + 1)}
    df = _with_block(df.distinct() if distinct else df, order_by[0]).withColumn(
        "_value", value
    )
    # Keep each block's last rows. The lags of the first of them are the rows preceding that block.
    cross_block_window = _ordered_window(keys, order_by)
    seeds = (
        top_n_per_key(df, [*keys, "_block"], order_by, num_lags)
        .withColumns(
            _apply_window(lags | {"_block_before": lag("_block")}, cross_block_window)
        )
        .filter("NOT _block_before <=> _block")
        .select(*keys, "_block", posexplode(array(*lags)).alias("_seed", "_value"))
    )
    block_window = _ordered_window([*keys, "_block"], [desc("_seed"), *order_by])
    result = _union_by_name(df, seeds).withColumns(_apply_window(lags, block_window))
    return result.filter("_seed IS NULL").drop("_seed", "_block", "_value")


def as_of_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each left row the maximum `value_col` among its key's events at or before its time.

    Both sides must have `keys` and `time_col`. To get the latest event, make `value_col` a struct
    that starts with the time. Each left row is returned once; null keys and times never match.
    The sides are unioned and sorted, so cost scales with the sum of their sizes, not the product.

    Each side is eagerly computed once. Blocks cannot split left rows with the same timestamp, so
    they are also salted by input partition id (`_lane`), and a block's events are replicated for
    each of its salts.
    """
    block_keys = [*keys, "_block"]
    max_value = F.max(value_col).alias(value_col)
    sides = [
        left.withColumn("_lane", spark_partition_id() % MAX_LANES),
        events.dropna(subset=[*keys, time_col]).groupBy(*keys, time_col).agg(max_value),
    ]
    sides = run_concurrently(left.sparkSession, checkpointed, sides)
    left, deduped_events = (_with_block(side, time_col) for side in sides)

    block_salts = left.select(*block_keys, "_lane").distinct()
    prior_blocks_window = _cumulative_window(keys, ["_block", asc_nulls_last("_lane")])
    seeds = _union_by_name(
        block_salts, deduped_events.groupBy(*block_keys).agg(max_value)
    )
    seeds = seeds.withColumn(
        value_col, F.max(value_col).over(prior_blocks_window)
    ).filter("_lane IS NOT NULL")
    salted_events = _union_by_name(
        skew_join(deduped_events, block_salts, block_keys), seeds
    )
    timeline = _union_by_name(left.withColumn("_probe", lit(True)), salted_events)
    salted_window = _cumulative_window([*block_keys, "_lane"], [time_col, "_probe"])
    matched_df = timeline.withColumn(value_col, F.max(value_col).over(salted_window))
    return matched_df.filter("_probe").drop("_probe", "_block", "_lane")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a global row number by `order_by`, beginning at `start`. Eagerly computes `df` once.

    Rows are numbered per partition after a distributed sort; only partition counts are collected.
    """
    local_index_cols = {
        "_part": spark_partition_id(),
        output_col: monotonically_increasing_id() % 2**33,
    }
    df = checkpointed(df.orderBy(*order_by).withColumns(local_index_cols))
    counts = dict(df.groupBy("_part").count().collect())
    preceding_counts = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    offsets = lit(list(accumulate(preceding_counts, initial=start)))
    return df.withColumn(output_col, offsets[col("_part")] + col(output_col)).drop(
        "_part"
    )


def _with_block(df: DataFrame, column: str) -> DataFrame:
    """Add a `_block` id that is monotonically non-decreasing in `column`."""
    data_type = df.schema[column].dataType
    value = col(column)
    conf = df.sparkSession.conf
    if isinstance(data_type, FractionalType):
        # Log-scale blocks: about 0.01 wide near zero, and about 1% of the value far from zero.
        block = rint(signum(value) * log1p(F.abs(value)) * 100)
    elif isinstance(data_type, IntegralType):
        block = floor(value / int(conf.get(*BLOCK_IDS)))
    else:
        since_epoch = (
            value - F.expr("TIMESTAMP_NTZ '1970-01-01'")
            if data_type == TimestampNTZType()
            else value
        )
        block = floor(since_epoch.cast("bigint") / int(conf.get(*BLOCK_SECONDS)))
    return df.withColumn("_block", block)


def _union_by_name(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return df.unionByName(other_df, allowMissingColumns=True)


def _ordered_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str], until: int = 0
) -> WindowSpec:
    return _ordered_window(keys, order_by).rowsBetween(Window.unboundedPreceding, until)


def _apply_window(
    columns: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    return {name: column.over(window) for name, column in columns.items()}
