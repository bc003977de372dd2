import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from renalflow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_sequences,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import table

PIECES_SCHEMA = "doc_id long, length long"


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(compute_min_bins(rest, capacity, candidate) for candidate in candidates)


def group_and_check_sequences(rows: list, capacity: int) -> list[list]:
    """Group rows by sequence and assert that each sequence is contiguous and within `capacity`."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *expected_offsets, total_length = accumulate(
            (piece.length or 0 for piece in pieces), initial=0
        )
        assert (
            expected_offsets == [piece.offset for piece in pieces]
            and total_length <= capacity
        )
    return list(sequences.values())


def test_uses_best_fit_rather_than_first_fit():
    assert best_fit_decreasing(np.array([1, 12, 10, 9]), 20).tolist() == [2, 1, 2, 2]


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(0, capacity), min_size=1, max_size=7))
    )
    bound = lower_bound(lengths, capacity)
    optimal_bins = compute_min_bins(lengths.tolist(), capacity)
    assert lengths.sum() / capacity <= bound <= optimal_bins
    assert optimal_bins <= len(set(best_fit_decreasing(lengths, capacity)))


@pytest.mark.parametrize("lengths, bins", [([34] * 30, 15), ([75] * 10 + [26] * 9, 13)])
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > sum(lengths) / 100 + 2


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(spark):
    rng = random.Random(3)
    pieces_df = table(
        spark, PIECES_SCHEMA, [(n, rng.randint(15, 70)) for n in range(2000)]
    )
    before, after = (
        pack_sequences(pieces_df, 100, partition_pieces=40, exchanges=n).collect()
        for n in (0, 2)
    )
    assert sorted(row.doc_id for row in after) == list(range(2000))
    assert len(group_and_check_sequences(after, 100)) < len(
        group_and_check_sequences(before, 100)
    )
    optimally_packed_rows = {row for row in before if row.partition_gap == 0}
    assert optimally_packed_rows and optimally_packed_rows <= set(after)


def test_duplicate_rows_do_not_skew_partitions(spark):
    packed_df = pack_sequences(
        table(spark, PIECES_SCHEMA, [(1, 25)] * 1000), 100, partition_pieces=100
    )
    assert (
        max(row["count"] for row in packed_df.groupBy("partition_id").count().collect())
        < 150
    )


def test_assembles_sequences_from_pieces(spark):
    rows = [(1, 1, b"aaaa"), (2, 2, b"bbbbcccc"), (3, 3, b"ddddeeeeffff")]
    packed_df = pack_sequences(table(spark, f"{PIECES_SCHEMA}, ids binary", rows), 3)
    expected = [(b"bbbbccccaaaa", [2, 1], [0, 2]), (b"ddddeeeeffff", [3], [0])]
    assert_rows_equal(assemble_sequences(packed_df).drop("sequence_id"), expected)


def test_handles_nulls_duplicates_and_extra_columns(spark):
    rows = [
        (1, 6, "a", "b"),
        (1, 6, "a", "b"),
        (None, 4, None, None),
        (2, None, "a", "b"),
    ]
    rows.append((3, 10, "a", "b"))
    packed_df = pack_sequences(
        table(spark, f"{PIECES_SCHEMA}, item string, offset string", rows), 10
    )
    assert len(group_and_check_sequences(packed_df.collect(), 10)) == 3
    assert_rows_equal(
        packed_df.select("doc_id", "length", "item"), [row[:3] for row in rows]
    )


def test_handles_empty_input(spark):
    assert pack_sequences(table(spark, PIECES_SCHEMA, []), 10).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_sequences(table(spark, PIECES_SCHEMA, [(1, 11)]), 10)
