"""Test the command-line interface."""

import inspect
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from renalflow import cli
from renalflow.sources.schemas import SCHEMAS
from renalflow.sources.source import SchemaError
from tests.ward import make_arrow_table


@pytest.fixture
def command(spark, small_tables, target, capsys):
    """Provide a CLI runner that returns the exit code and printed JSON records.

    The source defaults to the small ward dataset.
    """

    def run_command(
        command_line: str, source: str = small_tables
    ) -> tuple[int, list[dict]]:
        exit_code = cli.main(
            [*command_line.split(), "--source", source, "--target", target]
        )
        return exit_code, [
            json.loads(record) for record in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.fixture(scope="module")
def lacking_tables(tmp_path_factory) -> str:
    """Write every source table, empty and missing its last column, and return the directory."""
    source_dir = tmp_path_factory.mktemp("lacking")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema.rpartition(",")[0], []),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def test_run_date_uses_storage_time_zone_even_late_in_day(command):
    exit_code, records = command(
        "run cohort monitor static --time 2024-03-01T17:00:00 --stand-in"
    )
    summaries = [
        (record["job"], record["outcome"], record["rows_selected"])
        for record in records
    ]
    assert exit_code == 0
    assert summaries == [
        ("static", "sent", 4),
        ("monitor", "sent", 6),
        ("cohort", "sent", 3),
    ]


def test_unused_lists_paths_superseded_by_rebuild(command, target):
    for _ in range(2):
        command("build reply_outcome_log")
    unused_paths = [
        record["path"].partition("/reply_outcomes/")[2]
        for record in command("unused")[1]
    ]
    assert unused_paths == ["data/write=000000001", "versions/000000001.json"]


def test_failed_run_exits_nonzero_and_resend_succeeds(command, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setitem(cli.STAND_INS, "cohort", lambda request: (503, ""))
        assert command("run cohort --date 2024-03-01 --stand-in")[0] == 1
    exit_code, [record] = command("resend cohort --stand-in")
    assert (exit_code, record["rows_appended"]) == (0, 12)


def test_scoring_requires_service_or_stand_in_flag(command):
    for command_line in ("catch-up", "resend cohort", "stream run_monitor_stream"):
        with pytest.raises(SystemExit, match="--stand-in"):
            command(command_line)


def test_jobs_run_on_loaded_tables_with_settings_file(command, tmp_path, target):
    (tmp_path / "settings.json").write_text('{"readings_per_tag": 1}')
    command("build source_tables_load")
    options = f"--source-kind loaded --settings {tmp_path}/settings.json"
    _, records = command(
        f"range monitor --first 2024-03-01 --last 2024-03-02 {options}", target
    )
    assert [(r["run_date"], r["rows_selected"]) for r in records] == [
        ("2024-03-01", 4),
        ("2024-03-02", 0),
    ]


def test_reports_and_streams_read_predictions_written_by_jobs(command, spark, target):
    command("run cohort --date 2024-03-01 --stand-in")
    predictions_option = f"--predictions {target}/stand_in"
    # Readers must ignore a partially written batch.
    spark.read.parquet(f"{target}/stand_in/predictions").replace(
        "P2", "P9"
    ).write.parquet(
        f"{target}/stand_in/predictions/_staging-stopped", partitionBy="batch_id"
    )
    command(f"build predictions_compaction {predictions_option}")
    command(f"stream stream_latest_prediction {predictions_option}")
    for table in ("typed_predictions", "latest_prediction"):
        assert spark.read.parquet(f"{target}/{table}/data").count() == 2 * 4


def test_query_writes_result_to_target(command, spark, target):
    with pytest.raises(SystemExit, match="takes no days"):
        command("query last_known_labs --days 2024-02-29 2024-02-29")
    assert command("query active_cohort --days 2024-02-29 2024-02-29") == (0, [])
    assert spark.read.parquet(target).count() == 3


@pytest.mark.parametrize(
    "line",
    [
        "stream stream_latest_readings",
        "train missing_height_model",
        "catch-up --stand-in",
        "poll --stand-in --first 2024-03-01T14:00 --last 2024-03-01T14:02",
        "replay --date 2024-03-01 --minutes 60",
        "resend score_once --stand-in",
    ],
)
def test_other_commands_exit_successfully(command, line):
    assert command(line)[0] == 0


@pytest.mark.parametrize(
    "job", cli.BUILDS + cli.STREAMS + cli.MODELS, ids=lambda job: job.__name__
)
def test_missing_column_fails_job_before_writing(spark, lacking_tables, target, job):
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        service_kwargs = (
            {"service": cli.STAND_INS["monitor"]} if "service" in parameters else {}
        )
        with pytest.raises(SchemaError, match="is missing"):
            job(spark, lacking_tables, target, **service_kwargs)
        assert not list(Path(target).rglob("part-*"))


def test_cli_supplies_all_required_arguments_of_registered_functions():
    supplied_args = {"spark", "source", "target", "inbox", "service"}
    for function in cli.QUERIES + cli.BUILDS + cli.STREAMS + cli.MODELS:
        parameters = inspect.signature(function).parameters.values()
        assert {p.name for p in parameters if p.default is p.empty} <= supplied_args
