"""Table storage behavior under interrupted writes, retries and reruns."""

import tempfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from renalflow.session import run_concurrently, get_scratch_path, get_shared_folder
from renalflow.sources import versioned_table
from renalflow.sources.append_table import AppendTable
from renalflow.sources.folder import Folder
from renalflow.sources.sequence import get_or_allocate_batch_number
from renalflow.sources.versioned_table import VersionedTable
from tests.comparison import assert_rows_equal
from tests.stops import stop_at

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
DAILY_SCHEMA = "key string, value int, day date"


def test_append_is_idempotent_and_writes_plain_parquet(spark, frame, target):
    table = AppendTable(spark, target, "value int")
    assert table.read().columns == ["value", "batch_id"] and table.read().isEmpty()
    table.append(frame("value int", (1,), (1,)), "a")
    table.append(frame("value int", (2,)), "a")
    table.append(frame("value int"), "empty")
    table.append_batches(frame("value int, batch_id string", (3, "a"), (4, "007")))
    assert_rows_equal(table.read(), [(1, "a"), (1, "a"), (4, "007")])
    assert_rows_equal(table.read("007"), [(4, "007")])
    assert_rows_equal(spark.read.parquet(target), table.read())


def test_task_failure_leaves_no_partial_batch(spark, target):
    table = AppendTable(spark, target, "id bigint")
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "a")
    assert not table.has("a")
    table.append(spark.range(8), "a")
    assert table.read().count() == 8


def test_retry_completes_partially_published_batch_without_duplicates(
    spark, frame, target
):
    batch_df = frame(DAILY_SCHEMA, ("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, None))
    with stop_at(target, write=2):
        AppendTable(spark, target, DAILY_SCHEMA, divided_by="day").append(batch_df, "a")
    table = AppendTable(spark, target, DAILY_SCHEMA, divided_by="day")
    assert table.read().count() == 1
    table.append(batch_df, "a")
    assert_rows_equal(table.read().drop("batch_id"), batch_df)


@pytest.mark.parametrize("batch_id", ["", "../up", "a b", "*"])
def test_rejects_invalid_batch_ids(spark, frame, target, batch_id):
    table = AppendTable(spark, target, "value int")
    with pytest.raises(ValueError):
        table.append(frame("value int", (1,)), batch_id)
    with pytest.raises(Exception, match="batch id"):
        table.append_batches(frame("value int, batch_id string", (1, batch_id)))


def test_concurrently_allocated_batch_numbers_are_unique_and_stable(spark, target):
    def allocate_number(batch_id: str) -> int:
        return get_or_allocate_batch_number(Folder(spark, target), batch_id)

    numbers = run_concurrently(spark, allocate_number, "abcdefghi")
    assert (
        sorted(numbers) == list(range(9))
        and list(map(allocate_number, "abcdefghi")) == numbers
    )


def test_replace_overwrites_or_clears_only_specified_days(spark, frame, target):
    table = VersionedTable(spark, target, DAILY_SCHEMA)
    table.replace(
        frame(DAILY_SCHEMA, ("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, None))
    )
    table.replace(frame(DAILY_SCHEMA, ("a", 9, MONDAY)), days=[MONDAY, TUESDAY])
    assert_rows_equal(table.read(), [("a", 9, MONDAY), ("c", 3, None)])
    assert_rows_equal(table.read([None, TUESDAY]), [("c", 3, None)])
    with pytest.raises(ValueError, match="outside the days"):
        table.replace(frame(DAILY_SCHEMA, ("b", 5, TUESDAY)), days=[MONDAY])
    assert table.read().count() == 2


def test_upsert_replaces_all_rows_for_key_once_per_micro_batch(spark, frame, target):
    table = VersionedTable(spark, target, DAILY_SCHEMA, key=["key"])
    table.upsert(
        frame(DAILY_SCHEMA, ("a", 1, MONDAY), ("a", 2, MONDAY), ("b", 3, MONDAY)),
        delivery=0,
    )
    table.upsert(frame(DAILY_SCHEMA, ("a", 4, MONDAY)), delivery=1)
    table.upsert(frame(DAILY_SCHEMA, ("a", 5, MONDAY)), delivery=1)
    assert_rows_equal(table.read(), [("a", 4, MONDAY), ("b", 3, MONDAY)])


def test_interrupted_merge_preserves_previous_state(spark, frame, target):
    def sum_values(df):
        return df.groupBy("key", "day").agg(F.sum("value").cast("int").alias("value"))

    def open_table():
        return VersionedTable(spark, target, DAILY_SCHEMA, key=["key"])

    open_table().merge(
        frame(DAILY_SCHEMA, ("a", 1, MONDAY), ("b", 1, MONDAY)), sum_values, delivery=0
    )
    with stop_at(target):
        open_table().merge(
            frame(DAILY_SCHEMA, ("a", 2, MONDAY)), sum_values, delivery=1
        )
    assert_rows_equal(open_table().read(), [("a", 1, MONDAY), ("b", 1, MONDAY)])
    for _ in range(2):
        open_table().merge(
            frame(DAILY_SCHEMA, ("a", 2, MONDAY)), sum_values, delivery=1
        )
    assert_rows_equal(open_table().read(), [("a", 3, MONDAY), ("b", 1, MONDAY)])


def test_table_compacts_upserts_and_deletes_only_its_own_files(
    spark, frame, target, monkeypatch
):
    monkeypatch.setattr(versioned_table, "MAX_UPSERTS", 2)
    VersionedTable(spark, target, DAILY_SCHEMA, key=["key"]).upsert(
        frame(DAILY_SCHEMA, ("old", 0, MONDAY))
    )
    existing_files = set(Path(target).rglob("*"))
    table = VersionedTable(spark, target, DAILY_SCHEMA, key=["key"])
    for value in range(7):
        table.upsert(frame(DAILY_SCHEMA, ("a", value, MONDAY)))
    assert_rows_equal(table.read(), [("old", 0, MONDAY), ("a", 6, MONDAY)])
    assert len(table.read().inputFiles()) <= 2
    assert len(list(Path(target, "data").iterdir())) <= 4
    assert existing_files <= set(Path(target).rglob("*"))
    assert f"file:{target}/data/write=000000001" in table.unused_paths()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = get_scratch_path(spark, "job")
    second = get_scratch_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).parent == tmp_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
