"""Test the three daily jobs on the small ward dataset against hand-computed results."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from renalflow.jobs.daily import build_http_services, run_cycle, run_job
from renalflow.jobs.ledger import run_date_range
from renalflow.jobs.predictions import append_predictions, predictions_table
from renalflow.operators.units import UnitRules
from renalflow.reports.subjects import patient_risk_board
from renalflow.settings import DEFAULTS
from renalflow.sources.source import read_table
from tests.comparison import assert_rows_equal
from tests.stops import stop_at
from tests.ward import TODAY, YESTERDAY, at, rows

SUMMARY_COLUMNS = "outcome", "rows_selected", "rows_sent", "rows_appended"
SINGLE_ITEM_SETTINGS = replace(DEFAULTS, request_size=1)


def read_published_items(target: str, job: str, day: date = TODAY) -> list:
    files = Path(target, job, "payloads", f"day={day}").rglob("part-*")
    return [item for file in files for line in file.open() for item in json.loads(line)]


def with_request_logging(service, log_path: Path):
    """Wrap `service` to append the ID of each request it receives to `log_path`."""
    log_path.touch()

    def log_and_forward(request):
        with log_path.open("a") as file:
            print(request.request_id, file=file)
        return service(request)

    return log_and_forward


def test_static_job_selects_rows_and_writes_payloads(spark, small_tables, target):
    run = run_job(spark, small_tables, target, "static", TODAY, at("23:00"))
    weight_columns = "weight_post_dialysis", "weight_pre_dialysis", "delta_weight"
    assert_rows_equal(
        run.selected.select(
            "hdid",
            "gender",
            "age",
            "height",
            *weight_columns,
            "hgb",
            "creat",
            "arbs_c09ca",
        ),
        [
            (102, 0, 74, 1.7, 61.6, 64.0, 2.4, 11.0, 8.0, 1),
            (103, 1, 63, 1.77, None, 55.0, None, 9.0, None, 0),
            (105, None, 24, 1.6, 71.0, 73.0, 2.0, None, None, 0),
            (105, None, 24, 1.6, 70.5, 73.0, 2.5, None, None, 0),
        ],
    )
    payload_fields = (
        "patient_uuid",
        "Timestamp",
        "Bed_Name",
        "Gender",
        "DeltaWeight",
        "X_ray_Image",
    )
    assert_rows_equal(
        [
            [item[name] for name in payload_fields]
            for item in read_published_items(target, "static")
        ],
        [
            (chart_number, "2024-03-02 07:00:00", "", gender, delta_weight, "N/A")
            for chart_number, gender, delta_weight in [
                ("C1", 0, 2.4),
                ("C2", 1, 0.0),
                ("C4", 0, 2.0),
                ("C4", 0, 2.5),
            ]
        ],
    )
    assert_rows_equal(run.record().select(*SUMMARY_COLUMNS), [("written", 4, 0, 0)])
    assert_rows_equal(
        run.outbox.statuses.read().select("items", "outcome"), [(4, "written")]
    )


def test_monitor_job_applies_custom_settings(spark, small_tables, target):
    rules = UnitRules({"OTHER": {"total_uf": "/100"}})
    settings = replace(DEFAULTS, readings_per_tag=1, unit_rules=rules, zone="UTC")
    run_job(
        spark, small_tables, target, "monitor", TODAY, at("14:00"), settings=settings
    )
    assert_rows_equal(
        [
            (item["TransferTime"][11:], item["TotalUF"])
            for item in read_published_items(target, "monitor")
        ],
        [("13:04:00", 1.25), ("08:30:00", 2.0), ("08:20:00", 0.875), ("09:40:00", 5.0)],
    )


@pytest.mark.parametrize("urls", [{}, {"static": "http://scoring.invalid/static"}])
def test_cycle_requires_service_url_for_every_job(spark, small_tables, target, urls):
    services = build_http_services(replace(DEFAULTS, service_urls=urls))
    with pytest.raises(ValueError, match="no service for: .*monitor, cohort"):
        run_cycle(spark, small_tables, target, TODAY, at("14:00"), services)
    assert not Path(target).exists()


@pytest.mark.parametrize("step", [2, 3, 6])
def test_ledger_resumes_incomplete_runs_and_skips_completed_runs(
    spark, small_tables, target, step
):
    tomorrow = date(2024, 3, 2)
    end_date = date(2024, 3, 3)
    with stop_at(target, step):
        run_date_range(spark, small_tables, target, TODAY, tomorrow, ["cohort"])
    ledger_df = run_date_range(
        spark, small_tables, target, YESTERDAY, end_date, ["cohort"]
    )
    expected = [
        (YESTERDAY, 0, "empty"),
        (TODAY, 3, "sent"),
        (tomorrow, 4, "sent"),
        (end_date, 0, "empty"),
    ]
    assert_rows_equal(ledger_df.drop("job"), expected)
    assert sorted(read_published_items(target, "cohort")) == ["P2", "P6", "P6"]
    assert sorted(read_published_items(target, "cohort", tomorrow)) == [
        "P1",
        "P1",
        "P2",
        "P4",
    ]

    paths_before_rerun = set(Path(target).rglob("*"))
    assert (
        run_date_range(spark, small_tables, target, TODAY, end_date, ["cohort"]).count()
        == 3
    )
    assert set(Path(target).rglob("*")) == paths_before_rerun


def test_append_predictions_records_rows_appended_per_run(spark, messy_tables, target):
    predictions_df = read_table(spark, messy_tables, "predictions")
    batches_df = predictions_df.selectExpr(
        "*", "string(date(predictiondate)) AS batch_id"
    )
    with stop_at(target, write=3):
        append_predictions(spark, target, batches_df)
    appended_counts = [
        append_predictions(spark, target, batches_df).first().rows_appended
        for _ in range(2)
    ]
    assert appended_counts == [predictions_df.count(), 0]
    assert_rows_equal(predictions_table(spark, target).read(), batches_df)
