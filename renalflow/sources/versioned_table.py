"""A versioned Parquet table with atomic partition overwrites and upserts."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank

from renalflow.operators.joins import skew_join
from renalflow.session import create_empty_df, persisted
from renalflow.sources.folder import Folder

# After this many upserts, a partition (or an unpartitioned table) is compacted into one directory.
MAX_UPSERTS = 16

MergeFn = Callable[[DataFrame], DataFrame]
PartitionValues = Iterable[date | str | int | None] | None


def collect_distinct_days(df: DataFrame) -> list[date | None]:
    """Collect the distinct `day` values. The result is bounded by date range, not row count."""
    return [row.day for row in df.select("day").distinct().collect()]


class VersionedTable:
    """Each write creates a new directory, `data/write=N[/day=...]`, then commits a small version
    file listing the active directories. A failure before the commit leaves the table unchanged.

    A table with a `day` column is partitioned by it, and reads and writes touch only the relevant
    partitions; `divided_by` can name another low-cardinality partition column with simple values.
    `key` lists the upsert key columns; a key must never move between partitions.
    Writes may pass an increasing batch id as `delivery`; batches already applied are skipped.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        divided_by: str = "day",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._key = list(key)
        self._empty = create_empty_df(spark, schema)
        self._divided_by = divided_by if divided_by in self._empty.columns else None

    @classmethod
    def like(cls, df: DataFrame, path: str) -> "VersionedTable":
        """Open the table at `path` using the schema of `df`."""
        return cls(df.sparkSession, path, ", ".join(map(" ".join, df.dtypes)))

    def exists(self) -> bool:
        return self._version()["number"] > 0

    def has_applied(self, delivery: int) -> bool:
        return _is_batch_applied(self._version(), delivery)

    def read(
        self, days: PartitionValues = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only for `days` (a `None` entry is the null partition).

        `among` is a semi-join filter on all its columns, which must be constant within each key.
        It is applied first, so only matching rows are ranked to find their latest write.
        """
        parts = self._version()["parts"]
        if days is not None:
            parts = {
                part: parts[part] for part in map(self._part_of, days) if part in parts
            }
        return self._read(parts, among)

    def replace(
        self,
        df: DataFrame,
        days: PartitionValues = None,
        delivery: int | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the table, or only the `days` partitions; those absent from `df` are emptied.

        If each Spark partition of `df` spans only a few days, `gather=False` avoids a shuffle.
        """
        version = self._version()
        if _is_batch_applied(version, delivery):
            return
        number, new_parts = self._write(df, version, gather)
        if days is not None:
            replaced = set(map(self._part_of, days))
            if unexpected_parts := new_parts.keys() - replaced:
                raise ValueError(
                    f"rows outside the days to replace: {sorted(unexpected_parts)}"
                )
            new_parts |= {
                p: writes for p, writes in version["parts"].items() if p not in replaced
            }
        self._commit(version, number, new_parts, delivery)

    def upsert(self, df: DataFrame, delivery: int | None = None) -> None:
        """Insert the rows of `df`, replacing all existing rows with a matching key.

        This is merge-on-read: only `df` is written, and readers take the latest write per key.
        """
        version = self._version()
        if _is_batch_applied(version, delivery):
            return
        number, new_parts = self._write(df, version)
        parts = version["parts"] | {
            p: [*version["parts"].get(p, []), number] for p in new_parts
        }
        if to_compact := {
            p: writes for p, writes in parts.items() if len(writes) > MAX_UPSERTS
        }:
            number, compacted = self._write(self._read(to_compact), version)
            parts |= compacted
        self._commit(version, number, parts, delivery)

    def merge(
        self, df: DataFrame, merge_fn: MergeFn, delivery: int | None = None
    ) -> None:
        """Apply `merge_fn` to `df` plus existing rows with matching keys, and upsert the result."""
        if not self.exists():
            self.upsert(merge_fn(df), delivery)
            return
        with persisted(df):
            days = collect_distinct_days(df) if self._divided_by == "day" else None
            existing = self.read(days, among=df.select(*self._key)).select(*df.columns)
            self.upsert(merge_fn(existing.unionByName(df)), delivery)

    def unused_paths(self) -> list[str]:
        """List paths from earlier runs that are no longer referenced, for external cleanup."""
        entries = self._folder.glob("data/write=*") + self._folder.glob(
            "versions/*.json"
        )
        referenced = _get_referenced_paths(self._version())
        return [
            self._folder.path(entry) for entry in entries if entry not in referenced
        ]

    def _part_of(self, day: date | str | int | None) -> str:
        return (
            f"{self._divided_by}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
        )

    def _version(self) -> dict:
        latest_file = self._folder.last("versions/*.json")
        if latest_file is None:
            return {"number": 0, "delivery": None, "parts": {}}
        return json.loads(self._folder.read_text(latest_file))

    def _read(
        self, parts: dict[str, list[int]], among: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return self._empty
        base_path = self._folder.path("data")
        reader = self._spark.read.schema(f"{self._schema}, write int").option(
            "basePath", base_path
        )
        entries = [
            f"{_get_data_path(n)}/{part}"
            for part, writes in parts.items()
            for n in writes
        ]
        df = reader.parquet(*map(self._folder.path, entries))
        if among is not None:
            df = skew_join(df, among.distinct(), among.columns, "left_semi")
        if self._key and any(len(writes) > 1 for writes in parts.values()):
            latest_first = Window.partitionBy(*self._key).orderBy(desc("write"))
            df = df.withColumn("_age", rank().over(latest_first)).filter("_age = 1")
        return df.selectExpr(*self._empty.columns)

    def _write(
        self, df: DataFrame, version: dict, gather: bool = True
    ) -> tuple[int, dict]:
        # An interrupted write still uses up its number, even though no version references it.
        last_write = self._folder.last("data/write=*") or _get_data_path(0)
        number = max(version["number"], int(last_write.rpartition("=")[2])) + 1
        entry = _get_data_path(number)
        df = df.selectExpr(*self._empty.columns)
        if not self._divided_by:
            df.write.parquet(self._folder.claim(entry))
            return number, {"": [number]}
        # Rebalancing writes small partitions as few files and splits large ones across tasks.
        df = df.hint("rebalance", self._divided_by) if gather else df
        df.write.partitionBy(self._divided_by).parquet(self._folder.claim(entry))
        partition_paths = self._folder.glob(f"{entry}/{self._divided_by}=*")
        return number, {path.rpartition("/")[2]: [number] for path in partition_paths}

    def _commit(
        self, previous: dict, number: int, parts: dict, delivery: int | None
    ) -> None:
        delivery = previous["delivery"] if delivery is None else delivery
        version = {"number": number, "delivery": delivery, "parts": parts}
        self._folder.claim(_get_version_path(number))
        self._folder.write_text(_get_version_path(number), json.dumps(version))
        # Retain the previous version for readers that are still using it.
        referenced = _get_referenced_paths(version) | _get_referenced_paths(previous)
        for entry in self._folder.claimed():
            if entry not in referenced:
                self._folder.discard(entry)


def list_unused_paths(spark: SparkSession, target: str) -> list[str]:
    """List the `unused_paths` of every table that the jobs store under `target`."""
    folder = Folder(spark, target)
    version_dirs = [
        entry for depth in (1, 2) for entry in folder.glob("*/" * depth + "versions")
    ]
    tables = (folder.path(entry.removesuffix("/versions")) for entry in version_dirs)
    return [
        path
        for t in tables
        for path in VersionedTable(spark, t, "day date").unused_paths()
    ]


def _get_data_path(number: int) -> str:
    return f"data/write={number:09d}"


def _get_version_path(number: int) -> str:
    return f"versions/{number:09d}.json"


def _get_referenced_paths(version: dict) -> set[str]:
    data_paths = {
        _get_data_path(n) for writes in version["parts"].values() for n in writes
    }
    return data_paths | {_get_version_path(version["number"])}


def _is_batch_applied(version: dict, delivery: int | None) -> bool:
    return (
        None not in (delivery, version["delivery"]) and delivery <= version["delivery"]
    )
