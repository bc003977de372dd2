"""Streaming results do not depend on micro-batch boundaries or on where a query is interrupted."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from renalflow.sources.append_table import AppendTable
from renalflow.sources.schemas import SCHEMAS
from renalflow.streaming import gap_fill, ingest, latest, trends
from renalflow.streaming.deliveries import AVAILABLE_NOW, Schedule
from tests.comparison import assert_rows_equal
from tests.stops import stop_at
from tests.ward import (
    YESTERDAY,
    make_arrow_table,
    at,
    append_table_file,
    make_messy_ward,
    rows,
    make_small_ward,
    write_ward,
)

ONE_FILE_PER_TRIGGER = Schedule(files_per_delivery=1)
READING_COLUMNS = "id nfcno machineid hddate startflag systolic"
READING_TABLES = ["machine_readings"]


def test_replaying_fully_written_micro_batch_is_idempotent(spark, small_tables, target):
    expected = trends.stream_vitals_trend(spark, small_tables, target).toArrow()
    for commit_file in Path(target, "vitals_trend", "progress", "commits").iterdir():
        commit_file.unlink()
    assert_rows_equal(trends.stream_vitals_trend(spark, small_tables, target), expected)


@pytest.mark.parametrize(
    "run, table, written",
    [
        (gap_fill.stream_vitals_gap_fill, "vitals_gap_fill/readings", 1),
        (trends.stream_machine_runs, "machine_runs", 1),
    ],
)
def test_new_reading_writes_only_affected_key(spark, ward, target, run, table, written):
    readings = [(n, f"T{n}", f"M{n}", at("09:00"), "1", 99) for n in range(50)]
    source = ward(
        hd_sessions=rows(
            "id patientid hddate rcdstatus",
            *((n, f"P{n}", at("08:00"), "2") for n in range(50)),
        ),
        hd_plans=rows("hdid hddate", *((n, at("07:00")) for n in range(50))),
        device_tags=rows("nfcno patientid", *((f"T{n}", f"P{n}") for n in range(50))),
        machine_readings=rows(READING_COLUMNS, *readings),
    )
    run(spark, source, target, AVAILABLE_NOW)
    append_table_file(
        source,
        "machine_readings",
        rows(READING_COLUMNS, (50, "T7", "M7", at("09:03"), "1", 99)),
    )
    run(spark, source, target, AVAILABLE_NOW)
    assert pq.read_table(max(Path(target, table, "data").iterdir())).num_rows == written


def test_active_files_retain_three_readings_per_tag(spark, ward, target):
    source = ward(**make_small_ward())
    for n in range(20, 23):
        append_table_file(
            source,
            "machine_readings",
            rows(READING_COLUMNS, (n, "T1", "M", at("14:00"), "1", 99)),
        )
    files = latest.stream_latest_readings(
        spark, source, target, ONE_FILE_PER_TRIGGER
    ).inputFiles()
    stored_df = spark.read.parquet(*files).filter("nfcno = 'T1'")
    assert_rows_equal(stored_df.select("reading_id"), [(20,), (21,), (22,)])


def test_late_reading_merges_two_runs_across_midnight(spark, tmp_path, target):
    timestamps = [
        at("23:15", YESTERDAY),
        at("23:45", YESTERDAY),
        at("00:45"),
        at("01:15:00.000001"),
    ]
    readings = rows(
        READING_COLUMNS,
        *((n, "T", "M", ts, "1", None) for n, ts in enumerate(timestamps)),
    )
    source = write_ward(tmp_path / "source", {"machine_readings": readings})
    assert trends.stream_machine_runs(spark, source, target).count() == 3
    append_table_file(
        source,
        "machine_readings",
        rows(READING_COLUMNS, (9, "T", "M", at("00:15"), "1", None)),
    )
    assert_rows_equal(
        trends.stream_machine_runs(spark, source, target),
        [
            ("M", timestamps[0], timestamps[2], 4, None),
            ("M", timestamps[3], timestamps[3], 1, 1800),
        ],
    )


def test_late_manual_record_updates_stored_reading(spark, tmp_path, target):
    source = write_ward(tmp_path / "source", make_small_ward())
    unfilled_row = (7, "P2", None, None, None, None)
    filled_df = gap_fill.stream_vitals_gap_fill(spark, source, target)
    assert_rows_equal(filled_df, [(4, "P1", None, None, 81, None), unfilled_row])
    late_rows = rows(
        "id hdid hddate systolic diastolic pulse", (9, 101, at("13:04"), 120, 60, 66)
    )
    append_table_file(source, "manual_vitals", late_rows)
    filled_df = gap_fill.stream_vitals_gap_fill(spark, source, target)
    assert_rows_equal(filled_df, [(4, "P1", 9, 120, 81, 66), unfilled_row])


def test_ingest_deduplicates_and_quarantines_invalid_messages(spark, tmp_path, target):
    messages = make_arrow_table(
        SCHEMAS["machine_readings"], make_messy_ward(seed=3)["machine_readings"]
    )
    lines = [
        json.dumps(row, default=lambda ts: ts.isoformat())
        for row in messages.to_pylist()
    ]
    # Synthetic invalid input: truncated JSON, a type mismatch and a message without an id.
    invalid_lines = [
        '{"id": 1, "nfc',
        '{"id": 2, "systolic": "high"}',
        '{"nfcno": "T"}',
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, file_lines in enumerate(
        [lines[0::2] + invalid_lines, lines[1::2], lines[0::3]]
    ):
        (input_dir / f"{index}.json").write_text("\n".join(file_lines))
    for write_number in (3, 4, 2):
        with stop_at(target, write_number):
            ingest.ingest_readings(spark, str(input_dir), target, ONE_FILE_PER_TRIGGER)
    result = ingest.ingest_readings(spark, str(input_dir), target, ONE_FILE_PER_TRIGGER)

    distinct_rows = {
        row["id"]: tuple(row.values()) for row in messages.to_pylist()
    }.values()
    valid_rows = [
        row for row in distinct_rows if row[1] is not None and row[3] is not None
    ]
    assert_rows_equal(result.stored.read().drop("day", "batch_id"), valid_rows)
    assert result.stored.read().filter("day != date(hddate)").isEmpty()
    quarantine_df = result.set_aside.read()
    incomplete_df = quarantine_df.filter("reason IN ('no_tag', 'no_time')").select(
        *messages.schema.names
    )
    assert_rows_equal(
        incomplete_df, [row for row in distinct_rows if row not in valid_rows]
    )
    malformed_df = quarantine_df.filter("reason NOT IN ('no_tag', 'no_time')").select(
        "reason", "line"
    )
    assert_rows_equal(
        malformed_df,
        [
            ("unparsable", invalid_lines[0]),
            ("unparsable", invalid_lines[1]),
            ("no_id", None),
        ],
    )


@pytest.mark.parametrize("messages, gathered", [(1000, True), (100_000, False)])
def test_ingest_shuffles_by_day_only_to_avoid_small_files(
    spark, tmp_path, target, monkeypatch, messages, gathered
):
    plans, original_write = [], AppendTable._write

    def capture_plan_and_write(table, batch_df):
        plans.append(batch_df._jdf.queryExecution().analyzed().toString())
        original_write(table, batch_df)

    monkeypatch.setattr(AppendTable, "_write", capture_plan_and_write)
    duplicated_df = spark.range(2 * messages).selectExpr(f"id % {messages} AS id")
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(int(id % 2)) AS hddate"
    )
    input_dir = str(tmp_path / "inbox")
    duplicated_df.selectExpr("id", "'T' AS nfcno", timestamp_expr).write.json(
        input_dir, compression="gzip"
    )
    stored_df = ingest.ingest_readings(spark, input_dir, target).stored.read()
    assert stored_df.selectExpr("count(*)", "count(DISTINCT id)").first() == (
        messages,
        messages,
    )
    assert ("Rebalance" in plans[0]) == gathered


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, target):
    source = write_ward(tmp_path / "source", make_small_ward())

    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(
            target, "latest_readings", "progress", "commits", str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            latest.stream_latest_readings, spark, source, target, Schedule("1 second")
        )
        try:
            wait_for_commit(0)
            append_table_file(
                source,
                "machine_readings",
                rows(READING_COLUMNS, (20, "T9", "M", at("12:00"), "1", 99)),
            )
            wait_for_commit(1)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().filter("nfcno = 'T9'").count() == 1
