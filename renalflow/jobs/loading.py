"""Ingest the ward tables into a day-partitioned copy and validate their rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, when

from renalflow.functions.clinical import is_whole_number
from renalflow.functions.numbers import keep_digits_and_dots
from renalflow.functions.times import day_of
from renalflow.operators.joins import hot_key_join, skew_join
from renalflow.session import run_concurrently, get_scratch_path
from renalflow.sources.schemas import DATED_TABLES, WARD_SCHEMAS
from renalflow.sources.source import Days, Source, SourceLike, open_validated_source
from renalflow.sources.versioned_table import VersionedTable


class LoadedSource(Source):
    """The copy that `source_tables_load` keeps. A job for one day opens only that day's files."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._folder = spark, base_path

    def stored(self, name: str) -> VersionedTable:
        schema = WARD_SCHEMAS[name] + (", day date" if name in DATED_TABLES else "")
        return VersionedTable(self._spark, f"{self._folder}/{name}", schema)

    def read(self, name: str, days: Days = None) -> DataFrame:
        table = self.stored(name)
        if not table.exists():
            raise FileNotFoundError(
                f"table {name} was never loaded into {self._folder}"
            )
        return table.read(days).drop("day")

    def _table(self, name: str) -> DataFrame:
        return self.read(name)


def source_tables_load(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Copy the ten ward tables as is, overwriting any previous load, and return a data profile.

    All schemas are validated before anything is written. The profile counts rows, nulls and empty
    strings per table and day. Undated rows are reported under the day 'none'.
    """
    tables = open_validated_source(spark, source, *WARD_SCHEMAS)
    destination = LoadedSource(spark, target or get_scratch_path(spark, "tables"))

    def load_table(name: str) -> DataFrame:
        df = tables.read(name)
        table = destination.stored(name)
        table.replace(
            df.withColumn("day", day_of("hddate")) if name in DATED_TABLES else df
        )
        null_flags = [f"int({column} IS NULL)" for column in df.columns]
        empty_flags = [
            f"int({column} <=> '')" for column, dtype in df.dtypes if dtype == "string"
        ]
        return table.read().selectExpr(
            f"'{name}' AS table_name",
            "day" if name in DATED_TABLES else "date(NULL) AS day",
            f"{' + '.join(null_flags)} AS nulls",
            f"{' + '.join(empty_flags) or 0} AS empties",
        )

    return (
        reduce(DataFrame.union, run_concurrently(spark, load_table, WARD_SCHEMAS))
        .groupBy("table_name", "day")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(nulls) AS null_cells"),
            expr("sum(empties) AS empty_texts"),
        )
        .withColumn("day", expr("coalesce(string(day), 'none')"))
    )


def validation_rules(name: str) -> dict[str, Column]:
    """Map the table's rule names to failure conditions, evaluated on `_with_lookups` output."""
    rules = {"no_time": expr("hddate IS NULL")}
    if name == "hd_sessions":
        rules["no_patient"] = expr("patientid IS NULL")
        rules["bad_sex"] = ~is_whole_number("sex")
    elif name == "machine_readings":
        rules["no_patient"] = expr("_found IS NULL")
    else:
        rules["no_session"] = expr("_found IS NULL")
        rules["other_day"] = day_of("hddate") != col("_day")
    if name == "hd_plans":
        rules["bad_sodium"] = keep_digits_and_dots("hdliqna").rlike(
            r"\A\.\z|\.[0-9]*\."
        )
    return rules


def validated_table(spark: SparkSession, target: str, name: str) -> VersionedTable:
    """Return the table of rows with `broken_rules`, partitioned into 'passed' and 'quarantine'."""
    schema = f"{WARD_SCHEMAS[name]}, broken_rules array<string>, verdict string"
    return VersionedTable(
        spark, f"{target}/checked/{name}", schema, divided_by="verdict"
    )


def source_validation(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Quarantine rows that would fail a run or be dropped from it, and count failures per rule.

    A single pass over each table writes both partitions of its `validated_table`. The counts are
    computed from that output.
    """
    tables = open_validated_source(spark, source, *DATED_TABLES, "device_tags")
    target = target or get_scratch_path(spark, "validation")

    def validate(name: str) -> DataFrame:
        rules = validation_rules(name)
        output_table = validated_table(spark, target, name)
        violations = array_compact(
            array(*(when(cond, rule) for rule, cond in rules.items()))
        )
        verdict = expr("IF(size(broken_rules) = 0, 'passed', 'quarantine')")
        df = _with_lookups(tables, name).withColumn("broken_rules", violations)
        output_table.replace(df.withColumn("verdict", verdict), gather=False)
        failure_counts = [
            f"count_if(array_contains(broken_rules, '{rule}')) AS {rule}"
            for rule in rules
        ]
        return (
            output_table.read()
            .selectExpr(
                f"'{name}' AS table_name", "count(*) AS checked", *failure_counts
            )
            .unpivot(["table_name", "checked"], list(rules), "rule", "failed")
        )

    schema = "table_name string, rule string, checked bigint, failed bigint"
    report = VersionedTable(spark, f"{target}/validation_report", schema)
    report.replace(
        reduce(DataFrame.union, run_concurrently(spark, validate, DATED_TABLES))
    )
    return report.read()


def _with_lookups(tables: Source, name: str) -> DataFrame:
    """Read a table, adding `_found` where its tag or session exists and the session's `_day`."""
    df = tables.read(name)
    if name == "hd_sessions":
        return df
    if name == "machine_readings":
        assigned_tags = (
            tables.read("device_tags").dropna().selectExpr("nfcno", "true AS _found")
        )
        return hot_key_join(df, assigned_tags.distinct(), ["nfcno"], "left")
    sessions = tables.read("hd_sessions")
    sessions = sessions.selectExpr(
        "id AS hdid", "date(hddate) AS _day", "true AS _found"
    )
    return skew_join(df, sessions, ["hdid"], "left")
