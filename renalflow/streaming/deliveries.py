"""Micro-batch execution, cross-batch deduplication and buffering of unmatched rows."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from renalflow.operators.joins import skew_join
from renalflow.session import checkpointed, persisted
from renalflow.sources.source import Days, SourceLike, open_validated_source
from renalflow.sources.versioned_table import VersionedTable
from renalflow.task_sizes import (
    limit_scan_partition_size,
    ensure_min_shuffle_partitions,
)


class Schedule(NamedTuple):
    """Trigger settings for a stream.

    interval: e.g. '3 minutes' to run until stopped, or None to process available data and exit.
    files_per_delivery: maximum files per micro-batch; the rest go into later batches.
    """

    interval: str | None = None
    files_per_delivery: int = 1000


AVAILABLE_NOW = Schedule()


def read_source_stream(
    spark: SparkSession, source: SourceLike, name: str, schedule: Schedule
) -> DataFrame:
    """Validate a source table's schema and read the table as a stream."""
    return open_validated_source(spark, source).stream(
        name, schedule.files_per_delivery
    )


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    schedule: Schedule,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its id to `batch_handler` until the stream finishes or is stopped.

    The checkpoint is stored in `folder`. On restart, an interrupted batch is replayed with the
    same id and rows, so every write in `batch_handler` must be idempotent per batch id.
    A large batch, such as a backlog, runs as more tasks rather than larger ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ensure_min_shuffle_partitions(batch_df):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    with limit_scan_partition_size(stream.sparkSession):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=f"{folder}/progress")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


class UnmatchedRowBuffer:
    """Buffers rows that arrive before their join match. Each needs a `day` and a unique `key`.

    `match_col` names a column that the join populates and that is null for unmatched rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        match_col: str,
    ):
        self._table = VersionedTable(spark, path, f"{schema}, released_by bigint", key)
        self._key, self._awaited = key, match_col

    def ready(
        self,
        joined: DataFrame,
        match_keys: DataFrame,
        join_fn: Callable[[DataFrame], DataFrame],
        days: Days,
        batch_id: int,
    ) -> DataFrame:
        """Return matched rows of the left join `joined`, plus buffered rows found in `match_keys`.

        Buffered rows are read from `days`, and `join_fn` adds the joined columns to them.
        Unmatched rows are stored first, so that a replayed batch produces the same result.
        """
        is_replay = self._table.has_applied(batch_id)
        is_matched = isnotnull(self._awaited)
        unmatched = joined.filter(~is_matched)
        matched = joined.filter(is_matched)
        to_release = self._table.read(days, among=match_keys).filter(
            "released_by IS NULL"
        )
        to_release = to_release.withColumn("released_by", expr(f"{batch_id}L"))
        self._table.upsert(
            to_release.unionByName(unmatched, allowMissingColumns=True), batch_id
        )
        buffered = self._table.read(days, among=match_keys)
        if is_replay:
            matched = matched.join(buffered, self._key, "left_anti")
        released = checkpointed(
            buffered.filter(f"released_by = {batch_id}").drop("released_by")
        )
        return (
            matched
            if released.isEmpty()
            else matched.unionByName(checkpointed(join_fn(released)))
        )


class SeenReadings:
    """Tracks processed reading ids, partitioned by day, to deduplicate across micro-batches.

    Duplicates can arrive arbitrarily late, so no watermark could expire ids from a state store.
    They are stored in files instead. Duplicates share a day, so a batch reads only its own days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ids = VersionedTable(
            spark, f"{folder}/seen_readings", "id bigint, day date"
        )

    @contextmanager
    def first_arrivals(self, readings: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield distinct, unseen readings. Requires `id` and `day`; null ids always count as new.

        Ids are recorded only when the block completes, so a retried batch gets the same readings.
        """
        with ExitStack() as stack:
            new_readings = stack.enter_context(persisted(readings.distinct()))
            if self._ids.exists():
                unseen = skew_join(
                    new_readings,
                    self._that_could_match(new_readings),
                    ["id"],
                    "left_anti",
                )
                new_readings = stack.enter_context(persisted(unseen))
            yield new_readings
            self._ids.upsert(new_readings.filter("id IS NOT NULL"), batch_id)

    def _that_could_match(self, readings: DataFrame) -> DataFrame:
        """Read seen ids in the batch's id range. Ids increase on arrival, so most files are skipped."""
        by_day = readings.filter("id IS NOT NULL").groupBy("day")
        id_ranges = by_day.agg(F.min("id"), F.max("id")).collect()
        days, min_ids, max_ids = zip(*id_ranges) if id_ranges else ((), (0,), (0,))
        return self._ids.read(days).filter(
            col("id").between(min(min_ids), max(max_ids))
        )
