from collections import Counter

import pytest

from renalflow.llm import mixing
from renalflow.llm.mixing import MixConfig, mix_sources, source_targets
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import get_executed_plan, table

DOCS_SCHEMA = "doc_id long, source string, text string"


def compute_targets(spark, sizes: dict, config: MixConfig):
    sizes_df = table(spark, "source string, size long", sizes.items())
    return source_targets(sizes_df, config).select("source", "target")


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_sources = ["", "B", "a", "￮", "😀", None]
    actual = compute_targets(
        spark, dict.fromkeys(reversed(sorted_sources), 200), MixConfig((3, 1, 2))
    )
    assert_rows_equal(actual, zip(sorted_sources, [300.0, 100.0, 200.0] * 2))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of the 1,500-word budget, source a is capped at 200. Redistributing its excess would raise
    # source c to 867, above its cap of 600.
    actual = compute_targets(
        spark, {"a": 100, "b": 600, "c": 300, "d": 0}, MixConfig((3, 1, 2), budget=1.5)
    )
    assert_rows_equal(actual, [("a", 200.0), ("b", 700.0), ("c", 600.0), ("d", 0.0)])


def test_named_weights_with_infeasible_budget(spark):
    actual = compute_targets(
        spark, {"a": 10, None: 20, "b": 70}, MixConfig({"a": 1, None: 1})
    )
    assert_rows_equal(actual, [("a", 20.0), (None, 40.0), ("b", 0.0)])


def test_copy_count_is_floor_or_ceil_of_sampling_rate(spark, monkeypatch):
    rows = [(n, "rare" if n < 1000 else "hot", "two words") for n in range(4000)]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    config = MixConfig({"rare": 5, "hot": 3}, max_repeats=4)
    mixed_df = mix_sources(docs_df, config)
    copy_counts = Counter(row[0] for row in collect_sorted_rows(mixed_df))
    rare_counts = [copy_counts[n] for n in range(1000)]
    hot_counts = [copy_counts[n] for n in range(1000, 4000)]
    assert set(rare_counts) == {2, 3} and sum(rare_counts) == pytest.approx(
        2500, abs=60
    )
    assert set(hot_counts) == {0, 1} and sum(hot_counts) == pytest.approx(1500, abs=100)
    assert "Python" not in get_executed_plan(
        mixed_df
    ) and "Exchange hash" not in get_executed_plan(mixed_df)

    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 1)
    assert_rows_equal(mix_sources(docs_df.repartition(3), config), mixed_df)


def test_handles_nulls_duplicates_and_blank_text(spark):
    retained_rows = [(1, None, "a b c", 7, 8)] * 2 + [(None, None, None, None, None)]
    retained_rows.append((2, "long", "w " * 200_000, 7, 8))
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, rate int, row int",
        [*retained_rows, (3, "wordless", " \n", 7, 8)],
    )
    assert_rows_equal(
        mix_sources(docs_df, MixConfig((1,), budget=2)), retained_rows * 2
    )


def test_handles_empty_input(spark):
    assert mix_sources(table(spark, DOCS_SCHEMA, []), MixConfig((1, 2))).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
