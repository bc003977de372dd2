"""Row arrival times and point-in-time replay of monitor runs."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    make_dt_interval,
)

from renalflow.functions.times import ONE_DAY, exact_seconds, timestamp_literal
from renalflow.operators.joins import skew_join
from renalflow.operators.latest import top_n_per_key
from renalflow.plans.monitor import (
    MONITOR_COLUMNS,
    SESSION_DETAILS,
    plan_targets,
    reading_features,
)
from renalflow.plans.readings import tagged_readings
from renalflow.plans.sessions import active_sessions
from renalflow.plans.vitals import RECORD_STRUCT_EXPR, complete_records, fill_vitals
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import Source, SourceLike, open_source

# Maps a source table to its arrival log table and that log's id column.
ARRIVAL_LOGS = {
    "machine_readings": ("reading_arrivals", "reading_id"),
    "manual_vitals": ("record_arrivals", "record_id"),
}


def with_arrival(
    df: DataFrame, tables: Source, table_name: str, few: bool = False
) -> DataFrame:
    """Add the earliest logged `arrived_at` to rows from `table_name`, or null if none is logged.

    Set `few` when `df` is a small subset of the table. Its id range is then computed first so
    that most of the log can be skipped.
    """
    log_table, id_column = ARRIVAL_LOGS[table_name]
    entries = tables.read(log_table).withColumnRenamed(id_column, "id")
    if few:
        entries = entries.filter(
            col("id").between(*df.select(F.min("id"), F.max("id")).first())
        )
    arrivals = entries.groupBy("id").agg(F.min("arrived_at").alias("arrived_at"))
    return skew_join(df, arrivals, ["id"], "left")


def replayed_runs(
    spark: SparkSession,
    source: SourceLike,
    day: date,
    interval: timedelta,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay a monitor run every `interval` on `day`, using the data available at each `run_time`.

    Runs are not computed individually. Each reading, session, record and plan gets a validity
    interval [`since`, `until`) of the runs that select it. Joins intersect these intervals, and
    only the final rows are exploded per run. Rows with no logged arrival use their event time.
    """
    tables = open_source(spark, source)
    n = settings.readings_per_tag
    num_runs = -(-ONE_DAY // interval)
    step_seconds = interval // timedelta(seconds=1)
    midnight = timestamp_literal(datetime.combine(day, time()))

    def with_first_visible_run(
        df: DataFrame, arrival_expr: str = "hddate"
    ) -> DataFrame:
        since = greatest(
            ceil(exact_seconds(midnight, expr(arrival_expr)) / step_seconds), lit(0)
        )
        return df.withColumn("since", since.cast("bigint")).filter(
            f"since < {num_runs}"
        )

    def read_with_arrivals(
        table_name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = with_arrival(
            filter_fn(tables.read(table_name, [day])), tables, table_name, few=True
        )
        return with_first_visible_run(df, "coalesce(arrived_at, hddate)")

    readings = read_with_arrivals("machine_readings", tagged_readings)
    readings = top_n_per_key(readings, ["nfcno", "since"], ["hddate", "id"], n).drop(
        "rn"
    )
    tag_patients = top_n_per_key(
        tables.read("device_tags"), ["nfcno"], ["patientid"], n
    ).drop("rn")
    patient_readings = readings.join(tag_patients, "nfcno")
    patient_readings = _with_validity_intervals(
        patient_readings, "nfcno", ["hddate", "id", "patientid"], n, num_runs
    )

    sessions = with_first_visible_run(
        active_sessions(tables.read("hd_sessions", [day]))
    )
    sessions = _with_validity_intervals(
        sessions, "patientid", ["hddate", "hdid"], 1, num_runs
    )
    sessions = sessions.selectExpr("patientid", *SESSION_DETAILS, "since", "until")
    # Each session gets a null placeholder record until its first record arrives.
    records = read_with_arrivals("manual_vitals", complete_records).selectExpr(
        "hdid", RECORD_STRUCT_EXPR, "since"
    )
    records = records.unionByName(
        sessions.select("hdid", "since"), allowMissingColumns=True
    )
    plans = with_first_visible_run(
        plan_targets(tables, [day]), "planned_at"
    ).withColumn("until", lit(num_runs))

    treatments = _join_overlapping_intervals(
        sessions,
        _with_validity_intervals(records, "hdid", ["record"], 1, num_runs),
        "hdid",
    )
    joined = _join_overlapping_intervals(
        patient_readings,
        _join_overlapping_intervals(treatments, plans.drop("day"), "hdid"),
        "patientid",
    )
    return (
        reading_features(fill_vitals(joined), settings)
        .withColumn("run", expr("explode(sequence(since, until - 1))"))
        .withColumn(
            "run_time", midnight + make_dt_interval(secs=col("run") * step_seconds)
        )
        .select("day", "run_time", "reading_id", *MONITOR_COLUMNS)
    )


def _with_validity_intervals(
    df: DataFrame, key: str, order_by: Sequence[str], n: int, num_runs: int
) -> DataFrame:
    """Add `until`, the first run in which a row drops out of its key's top `n` by `order_by`.

    At most `n` of a key's rows that arrive in the same run can be selected, which bounds the window.
    """
    df = (
        top_n_per_key(df, [key, "since"], order_by, n)
        .drop("rn")
        .withColumn("until", lit(0))
    )
    descending_window = Window.partitionBy(key).orderBy(*map(desc, order_by))
    preceding_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    # k higher-ranked rows have arrived once one of them and k - 1 rows ranked above it have arrived.
    next_until = coalesce(
        F.min(greatest("since", "until")).over(preceding_window), lit(num_runs)
    )
    for _ in range(n):
        df = df.withColumn("until", next_until)
    return df.filter("since < until")


def _join_overlapping_intervals(
    left: DataFrame, right: DataFrame, join_key: str
) -> DataFrame:
    right = right.withColumnsRenamed({"since": "also_since", "until": "also_until"})
    overlap_bounds = {
        "since": greatest("since", "also_since"),
        "until": least("until", "also_until"),
    }
    joined = skew_join(left, right, [join_key]).withColumns(overlap_bounds)
    return joined.filter("since < until").drop("also_since", "also_until")
