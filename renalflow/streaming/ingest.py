"""Streaming ingestion of machine messages and service replies."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from renalflow.functions.times import day_of
from renalflow.jobs.outbox import DIALECTS, FAILED_CONDITION
from renalflow.jobs.predictions import SUBJECT_COLUMNS
from renalflow.service.replies import (
    STRICT,
    SCORE_COLUMNS,
    unpivot_predictions,
    with_predictions,
)
from renalflow.session import (
    persisted,
    avg_group_rows_per_partition,
    get_scratch_path,
    ensure_min_partitions,
)
from renalflow.sources.append_table import AppendTable
from renalflow.sources.schemas import SCHEMAS
from renalflow.sources.source import SourceLike
from renalflow.streaming.deliveries import (
    AVAILABLE_NOW,
    Schedule,
    SeenReadings,
    read_source_stream,
    run_stream,
)

# A batch is rebalanced by day only if its output files would otherwise have fewer rows than this.
MIN_FILE_ROWS = 10_000

_MESSAGE_SCHEMA = SCHEMAS["machine_readings"]
_PREDICTION_SCHEMA = (
    "reply_id bigint, patientid string, patientuuid string, category string, result double, "
    "probability double, threshold double, predictiondate timestamp_ntz"
)
_FAILURE_SCHEMA = "reply_id bigint, job string, received_at timestamp_ntz, http_status int, outcome string"


class IngestResult(NamedTuple):
    """The tables of accepted and rejected rows written by an ingestion stream."""

    stored: AppendTable
    set_aside: AppendTable


def ingest_readings(
    spark: SparkSession, inbox: str, target: str, schedule: Schedule = AVAILABLE_NOW
) -> IngestResult:
    """Deduplicate machine messages from JSON Lines files in `inbox` and store them by day.

    Messages missing an id, tag or timestamp, and lines that do not match the schema, are
    quarantined with a `reason`. The `line` column holds the raw text of unparsable lines.
    Identical lines without a valid id are quarantined once per micro-batch.
    """
    folder = f"{target}/readings_ingest"
    readings_table = AppendTable(
        spark,
        f"{folder}/readings",
        f"{_MESSAGE_SCHEMA}, day date",
        divided_by="day",
        compression="zstd",
    )
    quarantine = AppendTable(
        spark, f"{folder}/quarantine", f"{_MESSAGE_SCHEMA}, line string, reason string"
    )
    seen = SeenReadings(spark, folder)
    reason = """CASE WHEN line IS NOT NULL THEN 'unparsable' WHEN id IS NULL THEN 'no_id'
                     WHEN nfcno IS NULL THEN 'no_tag' WHEN hddate IS NULL THEN 'no_time' END"""

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        with seen.first_arrivals(messages, batch_id) as new_messages:
            padded_batch_id = f"{batch_id:09d}"
            valid_df = new_messages.filter("reason IS NULL").drop("line", "reason")
            if avg_group_rows_per_partition(valid_df, "day") < MIN_FILE_ROWS:
                valid_df = valid_df.hint("rebalance", "day")
            readings_table.append(valid_df, padded_batch_id)
            quarantine.append(
                new_messages.filter("reason IS NOT NULL").drop("day"), padded_batch_id
            )

    reader = spark.readStream.schema(f"{_MESSAGE_SCHEMA}, line string")
    reader = reader.option("maxFilesPerTrigger", schedule.files_per_delivery)
    # Null out the id of a corrupt record, or a later valid copy would be dropped as a duplicate.
    messages = reader.json(inbox, columnNameOfCorruptRecord="line").withColumns(
        {
            "id": expr("IF(line IS NULL, id, NULL)"),
            "reason": expr(reason),
            "day": day_of("hddate"),
        }
    )
    run_stream(messages, write_batch, folder, schedule)
    return IngestResult(readings_table, quarantine)


def ingest_replies(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> IngestResult:
    """Append the predictions that can be parsed from each incoming reply, with numeric scores.

    Failed calls and unparsable bodies are recorded and do not stop the stream.
    """
    folder = f"{target}/reply_ingest"
    predictions = AppendTable(spark, f"{folder}/predictions", _PREDICTION_SCHEMA)
    failures = AppendTable(spark, f"{folder}/failures", _FAILURE_SCHEMA)

    def write_batch(replies: DataFrame, batch_id: int) -> None:
        parsed = with_predictions(ensure_min_partitions(replies), STRICT).drop(
            "body", "fault"
        )
        with persisted(parsed):
            padded_batch_id = f"{batch_id:09d}"
            new_predictions = unpivot_predictions(
                parsed, "reply_id", "job", "received_at"
            ).selectExpr(
                "reply_id",
                *SUBJECT_COLUMNS,
                "category",
                *SCORE_COLUMNS,
                "received_at AS predictiondate",
            )
            predictions.append(new_predictions, padded_batch_id)
            failures.append(
                parsed.filter(FAILED_CONDITION).drop("predictions"), padded_batch_id
            )

    replies = read_source_stream(spark, source, "service_replies", schedule)
    replies = replies.filter(col("job").isin(*DIALECTS)).withColumnRenamed(
        "id", "reply_id"
    )
    run_stream(replies, write_batch, folder, schedule)
    return IngestResult(predictions, failures)


def stream_reply_import(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Run `ingest_replies` and return all the predictions that it has stored."""
    result = ingest_replies(
        spark, source, target or get_scratch_path(spark, "stream"), schedule
    )
    return result.stored.read().drop("batch_id")
