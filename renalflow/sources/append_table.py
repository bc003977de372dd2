"""An append-only table with idempotent writes keyed by batch id."""

import re
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from renalflow.functions.times import day_of
from renalflow.session import create_empty_df
from renalflow.sources.folder import Folder

# Batch ids become folder names, so they are restricted to characters that need no escaping.
_BATCH_ID_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]*"


def get_next_sequential_name(prefix: str, existing_names: Iterable[str]) -> str:
    """Return `prefix` with a numeric suffix one above its highest in `existing_names`."""
    numbers = (
        int(name.removeprefix(prefix))
        for name in existing_names
        if name.startswith(prefix)
    )
    return f"{prefix}{max(numbers, default=0) + 1:06d}"


class AppendTable:
    """An append-only table with standard Hive-style partitions: `[<divided_by>=.../]batch_id=...`.

    Each batch is written to a hidden staging folder and renamed into place, so writes are atomic
    and idempotent. With an extra partition column, these guarantees apply per partition: retrying
    an interrupted batch adds only the missing partitions.
    This requires a file system with atomic folder renames, and a single writer per batch.

    `dated_by` partitions by a timestamp column's date, as `day`, without adding it to the schema.
    `rows_per_file` limits records per file, to bound reader memory when rows are very large.
    `compression` overrides the session's compression codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        divided_by: str | None = None,
        file_format: str = "parquet",
        rows_per_file: int = 0,
        dated_by: str | None = None,
        compression: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, batch_id string"
        self._dated_by = dated_by
        self._divided_by = ["day"] if dated_by else [divided_by] if divided_by else []
        self._format = file_format
        self._options = {"maxRecordsPerFile": rows_per_file}
        if compression:
            self._options["compression"] = compression

    def batch_ids(self, prefix: str = "") -> set[str]:
        """Return the ids of non-empty batches that start with the glob pattern `prefix`."""
        return {
            leaf_dir.rpartition("=")[2]
            for leaf_dir in self._folder.glob(self._leaves(f"{prefix}*"))
        }

    def next_batch_id(self, prefix: str) -> str:
        return get_next_sequential_name(prefix, self.batch_ids(prefix))

    def has(self, batch_id: str) -> bool:
        return bool(self._folder.glob(self._leaves(batch_id)))

    def read(self, batch_id: str = "*") -> DataFrame:
        """Read the batches matching an id or glob pattern, including the `batch_id` column."""
        if batch_id == "*":
            entries = [""] if self._folder.exists("") else []
        else:
            entries = self._folder.glob(self._leaves(batch_id))
        return self._read(entries)

    def read_days(self, days: Iterable[date] | None) -> DataFrame:
        """Read the given days from a table partitioned by day, or all rows if `days` is None."""
        if days is None:
            return self.read()
        return self._read(
            [f"day={day}" for day in days if self._folder.exists(f"day={day}")]
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Write `df` as one batch, unless that batch already exists."""
        if not re.fullmatch(_BATCH_ID_PATTERN, batch_id):
            raise ValueError(
                f"batch id {batch_id!r} does not match {_BATCH_ID_PATTERN}"
            )
        if self._divided_by or not self.has(batch_id):
            self._write(self._dated(df).withColumn("batch_id", lit(batch_id)))

    def append_batches(self, df: DataFrame) -> None:
        """Write multiple batches in one pass, assigning rows by their `batch_id` column."""
        is_valid = col("batch_id").rlike(rf"\A{_BATCH_ID_PATTERN}\z")
        invalid_id_error = raise_error(f"a batch id does not match {_BATCH_ID_PATTERN}")
        df = df.withColumn(
            "batch_id", when(is_valid, col("batch_id")).otherwise(invalid_id_error)
        )
        # Rebalance to write fewer files for small batches and split large ones across tasks.
        self._write(self._dated(df).hint("rebalance", *self._divided_by, "batch_id"))

    def _read(self, entries: list[str]) -> DataFrame:
        empty_df = create_empty_df(self._spark, self._schema)
        if not entries:
            return empty_df
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.root
        )
        df = reader.load([self._folder.path(entry) for entry in entries], self._format)
        return df.select(*empty_df.columns) if self._divided_by else df

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", day_of(self._dated_by)) if self._dated_by else df

    def _write(self, df: DataFrame) -> None:
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        path = self._folder.claim(staging_dir)
        try:
            writer = df.write.partitionBy(*self._divided_by, "batch_id")
            writer.options(**self._options).save(path, self._format)
            for leaf_dir in self._folder.glob(f"{staging_dir}/{self._leaves('*')}"):
                destination = leaf_dir.partition("/")[2]
                if not self._folder.exists(destination):
                    self._folder.publish(leaf_dir, destination)
        finally:
            self._folder.discard(staging_dir)

    def _leaves(self, batch_id: str) -> str:
        return "/".join(
            [*(f"{column}=*" for column in self._divided_by), f"batch_id={batch_id}"]
        )
