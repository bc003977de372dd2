"""Test loading, validating, backfilling and merging stored tables."""

from datetime import date

import pytest

from renalflow.jobs import feature_tables, loading
from renalflow.jobs.predictions import predictions_compaction
from renalflow.plans.labs import latest_lab_results, unpivot_lab_results
from renalflow.plans.readings import tagged_readings
from renalflow.sources.schemas import DATED_TABLES, SCHEMAS
from renalflow.sources.source import (
    DataFrameSource,
    MixedSource,
    ParquetSource,
    SchemaError,
    read_table,
)
from renalflow.sources.versioned_table import VersionedTable
from tests.comparison import assert_rows_equal
from tests.ward import TODAY, at, rows, make_small_ward, write_ward


def test_load_repartitions_input_into_one_file_per_day(spark, small_tables, target):
    plans = spark.range(0, 400, 1, 4).selectExpr(
        "id AS hdid",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 20)) AS hddate",
        "'2' AS hdliqk",
        "'140' AS hdliqna",
        "60F AS dryweight",
    )
    plans_source = DataFrameSource({"hd_plans": plans})
    source = MixedSource(ParquetSource(spark, small_tables), hd_plans=plans_source)
    loading.source_tables_load(spark, source, target)
    assert len(loading.LoadedSource(spark, target).read("hd_plans").inputFiles()) == 20


def test_load_reports_schema_mismatches_and_writes_nothing(
    spark, small_tables, tmp_path, target
):
    invalid_df = spark.sql("SELECT 'tall' AS sexamheight")
    invalid_df.write.parquet(str(tmp_path / "patient_baselines.parquet"))
    message = (
        "patientid is missing, expected string; sexamheight is string, expected int"
    )
    with pytest.raises(SchemaError, match=message):
        ParquetSource(spark, tmp_path).check("patient_baselines")
    baselines = DataFrameSource({"patient_baselines": invalid_df})
    source = MixedSource(
        ParquetSource(spark, small_tables), patient_baselines=baselines
    )
    with pytest.raises(SchemaError, match=message):
        loading.source_tables_load(spark, source, target)
    with pytest.raises(FileNotFoundError):
        loading.LoadedSource(spark, target).read("hd_sessions")


def test_validation_passes_or_quarantines_every_row(spark, messy_tables, target):
    loading.source_validation(spark, messy_tables, target)
    for name in DATED_TABLES:
        table = loading.validated_table(spark, target, name)
        valid_df = table.read(["passed"])
        quarantined_df = table.read(["quarantine"])
        combined_df = valid_df.union(quarantined_df).drop("broken_rules", "verdict")
        assert_rows_equal(combined_df, read_table(spark, messy_tables, name))
        assert valid_df.filter("hddate IS NULL").isEmpty()
        assert quarantined_df.filter(
            "array_contains(broken_rules, 'no_time') != isnull(hddate)"
        ).isEmpty()


def test_validation_reports_zeros_for_empty_tables(spark, empty_tables):
    report = loading.source_validation(spark, empty_tables)
    assert_rows_equal(report.select("checked", "failed"), [(0, 0)] * 15)


@pytest.mark.parametrize(
    "backfill, day",
    [
        (feature_tables.static_features_backfill, "day"),
        (feature_tables.monitor_features_backfill, "date(transfer_time)"),
    ],
)
def test_backfill_overwrites_only_requested_days(
    spark, messy_tables, empty_tables, target, backfill, day
):
    features = backfill(spark, messy_tables, target)
    all_rows = features.toArrow()
    other_day_rows = features.filter(f"{day} != '{TODAY}'").toArrow()
    assert 0 < len(other_day_rows) < len(all_rows)
    assert_rows_equal(backfill(spark, empty_tables, target, [TODAY]), other_day_rows)
    assert_rows_equal(backfill(spark, messy_tables, target, [TODAY]), all_rows)


def test_backfilled_labs_are_point_in_time_correct(spark, tmp_path):
    source_data = make_small_ward()
    source_data["lab_results"] += rows(
        "patientid examdate nexam18", ("P1", date(2024, 3, 2), 13)
    )
    features = feature_tables.static_features_backfill(
        spark, write_ward(tmp_path, source_data)
    )
    assert_rows_equal(
        features.select("hdid", "hgb").distinct(),
        [(102, 11.0), (103, 9.5), (105, None)],
    )


def test_merging_overlapping_out_of_order_lab_batches_matches_full_recompute(
    spark, messy_tables, target
):
    labs = read_table(spark, messy_tables, "lab_results")
    for condition in [
        "examdate >= '2024-02-29'",
        "examdate IS NULL",
        "examdate < '2024-03-01'",
        "false",
    ]:
        merged = feature_tables.update_last_labs(
            spark, {"lab_results": labs.filter(condition)}, target
        )
    expected = unpivot_lab_results(latest_lab_results(labs), "patientid").filter(
        "lab_value IS NOT NULL"
    )
    assert_rows_equal(merged, expected)


def test_merge_readings_is_idempotent(spark, messy_tables, target):
    merged = feature_tables.late_readings_merge(spark, messy_tables, target).toArrow()
    table = feature_tables.newest_readings_table(spark, target)
    readings = tagged_readings(read_table(spark, messy_tables, "machine_readings"))
    feature_tables.merge_readings(table, readings, late=True)
    assert_rows_equal(table.read(), merged)


def test_compaction_quarantines_raw_malformed_rows(spark, frame, target):
    raw_probabilities = ["0,25", "0,25", " 0.5", " 0.5", None]
    records = rows(
        "id probability predictiondate",
        *((n, p, at("01:00")) for n, p in enumerate(raw_probabilities)),
    )
    compacted_df = predictions_compaction(
        spark, {"predictions": frame(SCHEMAS["predictions"], *records)}, target
    )
    expected = [(0, 0.25, 2, False), (2, None, 2, True), (4, None, 1, False)]
    assert_rows_equal(
        compacted_df.select("id", "probability", "copies", "unreadable"), expected
    )
    assert all(f"day={TODAY}" in file for file in compacted_df.inputFiles())
    quarantine = VersionedTable(
        spark, f"{target}/unreadable_predictions", SCHEMAS["predictions"]
    )
    assert_rows_equal(
        quarantine.read().select("id", "probability"), [(2, " 0.5"), (3, " 0.5")]
    )
