"""A common interface for reading the input tables, regardless of storage backend."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.types import StructField, StructType

from renalflow.functions.times import is_on_days
from renalflow.session import run_concurrently
from renalflow.sources.schemas import SCHEMAS, get_column_names, get_time_column

Days = Sequence[date] | None

# Per-type sentinels that a stream reads when a file lacks a column. No ward system writes them.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "date": "DATE '0001-02-03'",
    "double": "-1.234567E300D",
    "float": "CAST(-1.234567E38 AS float)",
    "int": "-2147483629",
    "string": "'(renalflow: no such column in this file)'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.789012'",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


class Source(ABC):
    """Provides input tables by name, with their declared schemas."""

    def read(self, name: str, days: Days = None) -> DataFrame:
        """Read a table, optionally filtered to `days` if it has a time column."""
        df = self._table(name)
        return (
            df if days is None else df.filter(is_on_days(get_time_column(name), days))
        )

    def check(self, name: str) -> None:
        """Validate the schema, raising a `SchemaError` that lists missing or mistyped columns."""
        actual_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in self._schema(name)
        }
        errors = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
            for field in StructType.fromDDL(SCHEMAS[name])
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if errors:
            raise SchemaError(f"table {name}: {'; '.join(errors)}")

    def can_stream(self, name: str) -> bool:
        return False

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return the table as a streaming DataFrame."""
        raise TypeError(
            f"{type(self).__name__} cannot be streamed; the monitor can poll it"
        )

    @abstractmethod
    def _table(self, name: str) -> DataFrame: ...

    def _schema(self, name: str) -> StructType:
        return self._table(name).schema


class ParquetSource(Source):
    """Reads each table from a `<table>.parquet` file or directory under `folder`.

    A table with a time column may be partitioned into `day=` directories by the date of `hddate`,
    which enables partition pruning when a job reads specific days.
    """

    def __init__(
        self, spark: SparkSession, folder: str | PathLike, suffix: str = ".parquet"
    ):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._suffix = suffix

    def read(self, name: str, days: Days = None) -> DataFrame:
        df = super().read(name, days)
        if days and "day" in df.columns:
            df = df.filter(col("day").isin(*days))
        elif days and name == "machine_readings":
            df = _add_id_range_filter(df)
        return _drop_partition_columns(df, name)

    def can_stream(self, name: str) -> bool:
        return True

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the table. A micro-batch fails if a file lacks a column that the query uses.

        Once the file is fixed, restarting the stream resumes from the failed micro-batch.
        """
        fields = StructType.fromDDL(SCHEMAS[name]).fields
        reader = self._spark.readStream.schema(
            StructType([*map(_with_sentinel_default, fields)])
        )
        reader = reader.option("recursiveFileLookup", True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # File streams require a directory or a glob; the braces turn a single file into a glob.
        df = reader.parquet(f"{self._folder}/{{{name}{self._suffix}}}")
        return df.select(*(_require_column(name, field) for field in fields))

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _schema(self, name: str) -> StructType:
        try:
            return self._spark.read.parquet(self._path(name)).schema
        except AnalysisException as exc:
            # A directory with no files yet has no schema to infer, so treat it as valid.
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType.fromDDL(SCHEMAS[name])

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}{self._suffix}"


class DataFrameSource(Source):
    """A source backed by caller-supplied DataFrames."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = frames

    def can_stream(self, name: str) -> bool:
        return self._frames[name].isStreaming

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return the DataFrame unchanged if it is streaming, e.g. from a message queue."""
        df = self._frames[name]
        return df if df.isStreaming else super().stream(name)

    def _table(self, name: str) -> DataFrame:
        return self._frames[name]


class MixedSource(Source):
    """Reads tables from `default`, with per-table overrides passed as keyword arguments."""

    def __init__(self, default: Source, **overrides: Source):
        self._sources = dict.fromkeys(SCHEMAS, default) | overrides

    def read(self, name: str, days: Days = None) -> DataFrame:
        return self._sources[name].read(name, days)

    def check(self, name: str) -> None:
        self._sources[name].check(name)

    def can_stream(self, name: str) -> bool:
        return self._sources[name].can_stream(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return self._sources[name].stream(name, max_files_per_trigger)

    def _table(self, name: str) -> DataFrame:
        return self.read(name)


class ValidatedSource(MixedSource):
    """Validates each table's schema on first use, since a missing column would be read as nulls."""

    def __init__(self, source: Source):
        super().__init__(source)
        self._sound: set[str] = set()

    def check(self, name: str) -> None:
        if name not in self._sound:
            super().check(name)
            self._sound.add(name)

    def read(self, name: str, days: Days = None) -> DataFrame:
        self.check(name)
        return super().read(name, days)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        self.check(name)
        return super().stream(name, max_files_per_trigger)


def _with_sentinel_default(field: StructField) -> StructField:
    """Add a sentinel default to the field, to distinguish a missing column from null values."""
    metadata = {
        "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
    }
    return StructField(field.name, field.dataType, metadata=metadata)


def _require_column(table: str, field: StructField) -> Column:
    value = col(field.name)
    sentinel = expr(_MISSING_COLUMN_SENTINELS[field.dataType.simpleString()])
    error = raise_error(f"table {table}: {field.name} is missing from a delivered file")
    return when(value == sentinel, error).otherwise(value).alias(field.name)


def _drop_partition_columns(df: DataFrame, name: str) -> DataFrame:
    """Drop the columns added by Spark's partition discovery."""
    partition_columns = set(df.columns) - set(get_column_names(SCHEMAS[name]))
    return df.drop(*partition_columns) if partition_columns else df


def _add_id_range_filter(df: DataFrame) -> DataFrame:
    """Add a redundant id range filter so that Parquet can skip other days' row groups.

    Spark pushes down numeric predicates, but not `timestamp_ntz` ones. Ids increase with arrival
    time, so scanning two columns for the id range avoids reading all columns of most of the table.
    """
    min_id, max_id = df.select(F.min("id"), F.max("id")).first()
    return df.filter(col("id").between(min_id, max_id) | col("id").isNull())


SourceLike = Source | Mapping[str, DataFrame] | str | PathLike


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Return a `Source` given an existing one, DataFrames by table name, or a Parquet directory."""
    if isinstance(source, Source):
        return source
    return (
        DataFrameSource(source)
        if isinstance(source, Mapping)
        else ParquetSource(spark, source)
    )


def open_validated_source(
    spark: SparkSession, source: SourceLike, *names: str
) -> Source:
    """Open a validated source for a job that writes or sends data. Validate `names` eagerly."""
    tables = open_source(spark, source)
    tables = tables if isinstance(tables, ValidatedSource) else ValidatedSource(tables)
    run_concurrently(spark, tables.check, names)
    return tables


def read_table(
    spark: SparkSession, source: SourceLike, name: str, days: Days = None
) -> DataFrame:
    return open_source(spark, source).read(name, days)
