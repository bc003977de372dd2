"""Test that sketch estimates stay within their stated error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from renalflow.audits import profiles
from renalflow.plans.readings import SIGNAL_COLUMNS
from renalflow.plans.vitals import VITAL_COLUMNS
from tests.comparison import collect_sorted_rows, run_sql

EXACT_REACH_SQL = """
WITH readings AS (
    SELECT *, hddate::DATE AS day FROM machine_readings WHERE startflag = '1' AND hddate IS NOT NULL
),
seen AS (SELECT DISTINCT day, patientid FROM readings JOIN device_tags USING (nfcno))
SELECT day, count(*), count(DISTINCT nfcno), count(DISTINCT machineid),
       (SELECT count(patientid) FROM seen WHERE seen.day = r.day),
       (SELECT count(DISTINCT patientid) FROM seen WHERE seen.day BETWEEN r.day - 6 AND r.day)
FROM readings r
GROUP BY day
"""


@pytest.fixture(
    params=["sample_tables", "messy_tables", "small_tables", "empty_tables"]
)
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    values = defaultdict(list)
    for reading in run_sql(
        tables, "FROM machine_readings WHERE startflag = '1'"
    ).to_pylist():
        brand = re.match("[A-Za-z]*", reading["machineid"] or "")[0].upper()
        for signal in [*VITAL_COLUMNS.values(), *SIGNAL_COLUMNS.values()]:
            if reading[signal] is not None and math.isfinite(reading[signal]):
                values[brand, signal].append(reading[signal])
    result = profiles.approx_signal_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in result) == sorted(values)
    for brand, signal, n, *estimates in result:
        sorted_values = sorted(values[brand, signal])
        assert n == len(sorted_values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert min_rank <= max_rank and min_rank - (
                0.001 * n + 1
            ) <= quantile * n <= max_rank + (0.001 * n + 1)


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    estimates = collect_sorted_rows(profiles.approx_monitor_reach(spark, tables))
    for estimate, exact in zip(
        estimates, collect_sorted_rows(run_sql(tables, EXACT_REACH_SQL)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def assert_heavy_hitters(result, counts: dict[str, int], total: int) -> None:
    reported = {row.nfcno: row for row in result.collect()}
    assert {
        tag for tag, count in counts.items() if count >= 0.01 * total
    } <= reported.keys()
    for tag, row in reported.items():
        assert counts[tag] >= 0.005 * total and row.total == total
        assert abs(row.readings - counts[tag]) <= 0.005 * total


def test_finds_all_heavy_hitter_tags(spark, tables):
    sql = "SELECT nfcno, count(*) FROM machine_readings WHERE nfcno IS NOT NULL GROUP BY nfcno"
    counts = dict(collect_sorted_rows(run_sql(tables, sql)))
    assert_heavy_hitters(
        profiles.approx_flooding_tags(spark, tables), counts, sum(counts.values())
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(profiles, "TASKS_PER_MERGE", 4)
    tag_expr = """CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 250 = 1 THEN 'below'
                  WHEN id % 4 = 2 THEN '' ELSE string(id) END AS nfcno"""
    readings = spark.range(0, 200_000, 1, 16).selectExpr(tag_expr)
    result = profiles.approx_flooding_tags(spark, {"machine_readings": readings})
    assert_heavy_hitters(result, {"just": 2000, "": 50_000}, 200_000)
