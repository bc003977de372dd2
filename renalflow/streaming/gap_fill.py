"""Fill missing vitals in one stream from another, allowing for late data in both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from renalflow.operators.joins import hot_key_join, skew_join
from renalflow.operators.ordered import as_of_join
from renalflow.plans.readings import get_tag_patient_pairs, tagged_readings
from renalflow.plans.vitals import (
    RECORD_STRUCT_EXPR,
    VITAL_COLUMNS,
    complete_records,
    fill_vitals,
)
from renalflow.session import measured, get_scratch_path
from renalflow.sources.source import Days, SourceLike, open_validated_source
from renalflow.sources.versioned_table import VersionedTable, collect_distinct_days
from renalflow.streaming.deliveries import (
    AVAILABLE_NOW,
    Schedule,
    read_source_stream,
    run_stream,
)

_VITALS_SCHEMA = (
    "hddate timestamp_ntz, id bigint, systolic int, diastolic int, pulse int"
)
_RECORDS_SCHEMA = (
    f"patientid string, record struct<{_VITALS_SCHEMA}>, delivery bigint, day date"
)
_FILLED_SCHEMA = (
    f"patientid string, {_VITALS_SCHEMA}, record struct<{_VITALS_SCHEMA}>, day date"
)


def stream_vitals_gap_fill(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Fill each incoming reading's missing vitals from the patient's latest prior manual record.

    Readings and records are two streams in one query, each stored by day. When a record arrives,
    the stored readings it could affect for that patient and day are joined again. A stream-stream
    join could not retract rows in this way. Returns the filled table when the stream ends.
    """
    tables = open_validated_source(spark, source, "hd_sessions", "device_tags")
    folder = f"{target or get_scratch_path(spark, 'stream')}/vitals_gap_fill"
    records_table = VersionedTable(spark, f"{folder}/records", _RECORDS_SCHEMA)
    filled_table = VersionedTable(
        spark, f"{folder}/readings", _FILLED_SCHEMA, key=["id", "patientid"]
    )
    join_keys = ["patientid", "day"]

    def get_readings_to_fill(
        new_readings: DataFrame, updates: DataFrame, days: Days
    ) -> DataFrame:
        """Return the new readings plus stored readings that a new record could affect."""
        stale = skew_join(
            filled_table.read(days, among=updates.select(*join_keys)),
            updates,
            join_keys,
        )
        columns = *join_keys, "hddate", "id", *VITAL_COLUMNS.values()
        stale = stale.filter("hddate >= since").select(*columns)
        return new_readings.select(*columns).union(stale).distinct()

    def fill_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df)
        new_records = _with_patient(
            batch_df.filter("record IS NOT NULL"), tables.read("hd_sessions")
        )
        records_table.upsert(
            new_records.selectExpr("*", f"{batch_id}L AS delivery"), batch_id
        )

        tag_patients = get_tag_patient_pairs(tables.read("device_tags"))
        new_readings = hot_key_join(
            batch_df.filter("record IS NULL"), tag_patients, ["nfcno"]
        )
        updates = (
            records_table.read(days)
            .filter(f"delivery = {batch_id}")
            .groupBy(*join_keys)
        )
        with (
            measured(updates.agg(expr("min(record.hddate) AS since"))) as updates,
            measured(get_readings_to_fill(new_readings, updates, days)) as readings,
        ):
            records = records_table.read(
                days, among=readings.select(*join_keys)
            ).selectExpr("*", "record.hddate")
            filled_table.upsert(
                as_of_join(readings, records, join_keys, "hddate", "record"), batch_id
            )

    incomplete_readings = (
        tagged_readings(read_source_stream(spark, tables, "machine_readings", schedule))
        .filter("systolic IS NULL OR diastolic IS NULL OR pulse IS NULL")
        .select("day", "nfcno", "hddate", "id", *VITAL_COLUMNS.values())
    )
    manual_records = complete_records(
        read_source_stream(spark, tables, "manual_vitals", schedule)
    )
    stream = incomplete_readings.unionByName(
        manual_records.selectExpr("day", "hdid", RECORD_STRUCT_EXPR),
        allowMissingColumns=True,
    )
    run_stream(stream, fill_batch, folder, schedule)
    return fill_vitals(filled_table.read()).selectExpr(
        "id AS reading_id", "patientid", "record.id AS record_id", *VITAL_COLUMNS
    )


def _with_patient(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `patientid` from each record's session, pruning by id range as it may be on any day."""
    min_id, max_id = records.select(F.min("hdid"), F.max("hdid")).first()
    patients = sessions.filter(col("id").between(min_id, max_id)).selectExpr(
        "id AS hdid", "patientid"
    )
    return skew_join(records, patients.dropna(), ["hdid"])
