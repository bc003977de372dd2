"""Streaming jobs that score machine readings as they arrive."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from renalflow.functions.times import timestamp_literal, utc_now
from renalflow.jobs.daily import JOB_TABLES, to_payload_items
from renalflow.jobs.outbox import Outbox
from renalflow.operators.joins import hot_key_join, skew_join
from renalflow.operators.latest import latest_per_key
from renalflow.plans.monitor import (
    MONITOR_SCHEMA,
    SESSION_DETAILS,
    monitor_rows,
    plan_targets,
    reading_features,
)
from renalflow.plans.readings import (
    newest_readings,
    get_tag_patient_pairs,
    tagged_readings,
)
from renalflow.plans.sessions import active_sessions, get_current_sessions
from renalflow.plans.vitals import VITAL_COLUMNS
from renalflow.service.calls import Service
from renalflow.service.formats import MONITOR_FORMAT
from renalflow.service.payloads import build_payload_json
from renalflow.service.replies import SCORE_COLUMNS
from renalflow.service.stand_ins import hypotension_scorer, monitor_scorer
from renalflow.session import checkpointed, measured, persisted, get_scratch_path
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.schemas import SCHEMAS, get_column_names
from renalflow.sources.source import (
    Days,
    DataFrameSource,
    Source,
    SourceLike,
    open_validated_source,
)
from renalflow.sources.versioned_table import VersionedTable, collect_distinct_days
from renalflow.streaming.deliveries import (
    AVAILABLE_NOW,
    Schedule,
    SeenReadings,
    UnmatchedRowBuffer,
    read_source_stream,
    run_stream,
)

_READING_SCHEMA = f"{SCHEMAS['machine_readings']}, day date"
_TAG_DAY = ["nfcno", "day"]
_PATIENT_DAY = ["patientid", "day"]
_PAIR = ["id", "patientid"]


def run_monitor_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    service: Service,
    schedule: Schedule = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the monitor job as a stream and return the monitor rows for all days when it ends.

    Each micro-batch is merged into the stored latest readings per tag and day, so history is never
    rescanned. Snapshot rows are rebuilt only for the batch's tags and days, and scored only for
    tags that received a newer reading. Late-arriving readings are included.
    """
    tables = open_validated_source(spark, source, *JOB_TABLES["monitor"])
    folder = f"{target}/monitor_stream"
    schema = f"{_READING_SCHEMA}, delivery bigint"
    latest_table = VersionedTable(spark, f"{folder}/newest_readings", schema, _TAG_DAY)
    schema = f"nfcno string, day date, reading_id bigint, {MONITOR_SCHEMA}, refreshed_by bigint"
    snapshot = VersionedTable(spark, f"{folder}/snapshot", schema, _TAG_DAY)
    outbox = Outbox(spark, target, "monitor", settings)

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        return newest_readings(readings, settings.readings_per_tag).drop("rn")

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        candidates = get_latest_readings(readings).withColumn(
            "delivery", expr(f"{batch_id}L")
        )
        with persisted(candidates):
            days = collect_distinct_days(candidates)
            batch_keys = candidates.select(*_TAG_DAY)
            if not days:
                return
            latest_table.merge(candidates, get_latest_readings, batch_id)
            refreshed_by_expr = (
                "max(delivery) OVER (PARTITION BY nfcno, day) AS refreshed_by"
            )
            current = latest_table.read(days, among=batch_keys).selectExpr(
                "*", refreshed_by_expr
            )
            with _filter_tables_by_tags(tables, batch_keys, days) as filtered_tables:
                updates = monitor_rows(current, filtered_tables, None, settings)
                # Add a tombstone per key so its old rows are replaced even if it has no new ones.
                updates = updates.unionByName(
                    batch_keys.distinct(), allowMissingColumns=True
                )
                snapshot.upsert(updates, batch_id)
            refreshed = snapshot.read(days, among=batch_keys).filter(
                f"refreshed_by = {batch_id}"
            )
            with persisted(to_payload_items(refreshed, "monitor", settings)) as items:
                outbox.submit(
                    f"monitor_stream_{batch_id:09d}", items, service, _utc_now_literal()
                )

    readings = tagged_readings(
        read_source_stream(spark, tables, "machine_readings", schedule)
    )
    run_stream(readings, process_batch, folder, schedule)
    return snapshot.read().filter("hdid IS NOT NULL").drop("nfcno", "refreshed_by")


def run_score_once_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    service: Service,
    schedule: Schedule = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every reading with a systolic pressure once, and return all resulting predictions.

    A reading is sent in the full monitor format for each patient assigned to its tag who has an
    active session that day, along with the session's latest plan. For patients without one, it is
    buffered until a micro-batch with that day's sessions or readings finds the session. Readings
    with an unassigned tag are likewise buffered until the tag is first assigned.
    Predictions include `reading_id` and `hdid`, and are timestamped at write time.
    """
    tables = open_validated_source(
        spark, source, "hd_sessions", "hd_plans", "device_tags"
    )
    folder = f"{target}/score_once"
    seen = SeenReadings(spark, folder)
    no_patient_buffer = UnmatchedRowBuffer(
        spark, f"{folder}/unlisted", _READING_SCHEMA, ["id"], "patientid"
    )
    schema = f"{_READING_SCHEMA}, patientid string"
    no_session_buffer = UnmatchedRowBuffer(
        spark, f"{folder}/waiting", schema, _PAIR, "checked_in"
    )
    outbox = get_score_once_outbox(spark, target, settings)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df)
        with (
            seen.first_arrivals(
                batch_df.filter("nfcno IS NOT NULL"), batch_id
            ) as new_readings,
            persisted(
                get_tag_patient_pairs(tables.read("device_tags"))
            ) as tag_patients,
            persisted(_get_treatments(tables, days)) as treatments,
        ):
            join_by_tag = partial(
                _join_patient_treatments, holders=tag_patients, treatments=treatments
            )
            join_by_patient = partial(skew_join, right=treatments, keys=_PATIENT_DAY)
            joined = checkpointed(join_by_tag(new_readings))
            joined = no_patient_buffer.ready(
                joined, tag_patients.select("nfcno"), join_by_tag, days, batch_id
            )
            treatment_keys = treatments.select(*_PATIENT_DAY)
            matched = no_session_buffer.ready(
                joined, treatment_keys, join_by_patient, days, batch_id
            )
            matched = matched.withColumnsRenamed(
                {column: vital for vital, column in VITAL_COLUMNS.items()}
            )
            items = reading_features(matched, settings).select(
                "day",
                col("transfer_time").alias("moment"),
                build_payload_json(MONITOR_FORMAT, settings.zone).alias("element"),
                expr(
                    "struct(nvl(patient_uuid, '') AS subject, reading_id, hdid) AS origin"
                ),
            )
            outbox.submit(
                f"score_once_{batch_id:09d}", items, service, _utc_now_literal()
            )

    readings = tagged_readings(
        read_source_stream(spark, tables, "machine_readings", schedule)
    )
    stream = readings.filter("systolic IS NOT NULL").select(
        *get_column_names(_READING_SCHEMA)
    )
    if tables.can_stream("hd_sessions"):
        sessions = active_sessions(
            read_source_stream(spark, tables, "hd_sessions", schedule)
        )
        stream = stream.unionByName(sessions.select("day"), allowMissingColumns=True)
    run_stream(stream, score_batch, folder, schedule)
    return outbox.predictions.read()


def get_score_once_outbox(
    spark: SparkSession, target: str, settings: Settings = DEFAULTS
) -> Outbox:
    """Return the outbox of `run_score_once_stream`, which can be used to retry failed requests."""
    origin_schema = "reading_id bigint, hdid bigint"
    return Outbox(spark, f"{target}/score_once", "monitor", settings, origin_schema)


def monitor_stream(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Run the monitor stream on all available readings with a stub scorer; return the vitals."""
    snapshot = run_monitor_stream(
        spark, source, get_scratch_path(spark, "stream"), monitor_scorer
    )
    reading_columns = (
        "reading_id",
        "transfer_time",
        *VITAL_COLUMNS,
        "total_uf",
        "uf_rate",
    )
    return snapshot.select("day", "hdid", "patient_uuid", *reading_columns)


def stream_score_once(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score each available reading once with a stub scorer, and return the predictions."""
    target = get_scratch_path(spark, "stream")
    predictions = run_score_once_stream(spark, source, target, hypotension_scorer)
    return predictions.select(
        "reading_id", "hdid", "patientuuid", "category", *SCORE_COLUMNS
    )


@contextmanager
def _filter_tables_by_tags(
    tables: Source, tags: DataFrame, days: Days
) -> Iterator[Source]:
    """Yield a source filtered to `tags` and their patients' sessions, plans and vitals on `days`."""

    def read_matching(name: str, keys: DataFrame, days: Days = days) -> DataFrame:
        return skew_join(tables.read(name, days), keys, keys.columns, "left_semi")

    with (
        measured(
            read_matching("device_tags", tags.select("nfcno"), days=None)
        ) as device_tags,
        measured(
            read_matching("hd_sessions", device_tags.select("patientid"))
        ) as sessions,
    ):
        session_ids = sessions.selectExpr("id AS hdid")
        child_tables = {
            name: read_matching(name, session_ids)
            for name in ("hd_plans", "manual_vitals")
        }
        yield DataFrameSource(
            {"device_tags": device_tags, "hd_sessions": sessions, **child_tables}
        )


def _get_treatments(tables: Source, days: Days) -> DataFrame:
    """Return each patient's current session on each of `days`, with its latest plan if any."""
    sessions = get_current_sessions(tables.read("hd_sessions", days))
    order_by = ["planned_at", "dry_weight", "target_sodium"]
    plans = latest_per_key(plan_targets(tables, days), ["hdid", "day"], order_by)
    return sessions.selectExpr(*_PATIENT_DAY, *SESSION_DETAILS).join(
        plans, ["hdid", "day"], "left"
    )


def _join_patient_treatments(
    readings: DataFrame, holders: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Left join each reading to the patients assigned to its tag and to their treatments.

    The small tables are joined per tag and day first, so the readings are joined only once.
    """
    assignments = skew_join(holders, readings.select(*_TAG_DAY).distinct(), ["nfcno"])
    tag_treatments = skew_join(assignments, treatments, _PATIENT_DAY, "left")
    return hot_key_join(readings, tag_treatments, _TAG_DAY, "left")


def _utc_now_literal() -> Column:
    return timestamp_literal(utc_now())
