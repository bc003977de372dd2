"""Bin-pack pieces into as few sequences as possible, reporting each partition's optimality gap.

The lower bounds are from Fekete and Schepers, "New Classes of Fast Lower Bounds for Bin
Packing Problems" (Mathematical Programming 91, 2001).
"""

from bisect import bisect_left, insort
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from renalflow.llm.batches import sizes_to_offsets
from renalflow.llm.tables import wrap_row_in_struct, stored

PARTITION_PIECES = 20_000
SHUFFLE_ROUNDS = 2
MAX_STAIRS = 10

_RESULT_COLUMNS = ("sequence_id", "offset", "partition_id", "partition_gap")
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_full boolean, "
    "partition_id long, partition_gap long"
)


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = PARTITION_PIECES,
    exchanges: int = SHUFFLE_ROUNDS,
) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and a contiguous `offset` in that sequence.

    The total `length` of a sequence is at most `capacity`. Rows are hashed into partitions of about
    `partition_pieces`, and each is packed by best-fit decreasing. A partition that reaches its
    lower bound is provably optimal and final. Underfilled sequences from the others are shuffled
    and repacked up to `exchanges` times, keeping a new packing only if it uses fewer sequences.
    `partition_id` is the partition that last packed the row, and `partition_gap` is the number of
    sequences that partition used above its lower bound.

    Every row is packed, including duplicates, and length ties keep input order. A null length
    counts as 0; a negative length or one above the capacity raises ValueError. Empty input gives
    empty output. Other columns pass through, including nulls, and existing columns with an output
    column's name are overwritten.
    """
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    items = stored(
        wrap_row_in_struct(pieces, length, monotonically_increasing_id().alias("item")),
        "pieces",
    )
    n_items, n_invalid = items.agg(
        count("*"), count_if(~col("length").between(0, capacity))
    ).first()
    if n_invalid or capacity < 1:
        raise ValueError(
            f"{n_invalid} pieces do not fit a sequence of {capacity} tokens"
        )

    def repack(df: DataFrame, n_items: int, round_idx: int) -> DataFrame:
        n_partitions = max(ceil(n_items / partition_pieces), 1)
        partition_id = pmod(
            xxhash64("sequence_id", lit(round_idx)), lit(n_partitions)
        ) + (round_idx << 32)
        df = df.select(
            "item", "length", "sequence_id", partition_id.alias("partition_id")
        )
        groups = df.groupBy("partition_id")
        return groups.applyInPandas(
            lambda group: _pack_partition(group, capacity), _PLACEMENT_SCHEMA
        )

    singletons = items.withColumn("sequence_id", col("item"))
    placements = stored(repack(singletons, n_items, 0), "packing")
    needs_repack = expr("partition_gap > 0 AND NOT is_full")
    for round_idx in range(1, exchanges + 1):
        underfilled = placements.where(needs_repack)
        n_items, n_partitions = underfilled.agg(
            count("*"), count_distinct("partition_id")
        ).first()
        if n_partitions < 2:
            break
        placements = placements.where(~needs_repack).unionByName(
            repack(underfilled, n_items, round_idx)
        )
        placements = stored(placements, "packing")

    row = col("row")
    for name in _RESULT_COLUMNS:
        row = row.withField(name, col(name))
    return (
        items.join(placements.drop("length"), "item")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `token_pieces` into one row per sequence, with concatenated `ids` and the
    pieces' `doc_ids` and `offsets`. Each group is one sequence, so the capacity bounds its size.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, which is the index of the first item placed in that bin."""
    bin_ids = np.empty(len(lengths), np.int64)
    bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(bins, (length,))
        free_space, bin_id = (
            bins.pop(best_fit) if best_fit < len(bins) else (capacity, item)
        )
        bin_ids[item] = bin_id
        insort(bins, (free_space - length, bin_id))
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual-feasible function maps sizes so that items that fit in a bin still fit, making the mapped
    total a bound. This tries the identity and staircase functions of 1 to MAX_STAIRS steps, each
    after every threshold e that drops sizes below e and counts those above `capacity` - e as a
    full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    dual_feasible_functions = [sizes]
    for steps in range(1, MAX_STAIRS + 1):
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        dual_feasible_functions.append(
            np.where(remainder == 0, steps * sizes, quotient * capacity)
        )
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    n_oversized = len(lengths) - sizes_to_offsets(counts)[high]
    bound = min(len(lengths), 1)
    for values in dual_feasible_functions:
        prefix_sums = sizes_to_offsets(values * counts)
        bound = max(
            bound,
            (n_oversized - (prefix_sums[low] - prefix_sums[high]) // values[-1]).max(),
        )
    return int(bound)


def _pack_partition(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one partition. Each sequence takes the id of one of its items, so ids never collide."""
    group = group.sort_values(["length", "item"], ascending=[False, True])
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    sequence_ids = items[best_fit_decreasing(lengths, capacity)]
    if len(set(sequence_ids)) < group["sequence_id"].nunique():
        group["sequence_id"] = sequence_ids
    sequences = group.groupby("sequence_id")["length"]
    return group.assign(
        offset=sequences.cumsum() - lengths,
        is_full=sequences.transform("sum") == capacity,
        partition_gap=sequences.ngroups - lower_bound(lengths, capacity),
    )
