"""Parse logged service replies into predictions and outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from renalflow.jobs.outbox import DIALECTS
from renalflow.jobs.predictions import (
    to_storage_schema,
    first_prediction_id,
    predictions_table,
)
from renalflow.service.replies import (
    LENIENT,
    SCORE_COLUMNS,
    reject_invalid_replies,
    unpivot_predictions,
    with_outcome,
    with_predictions,
)
from renalflow.session import persisted, get_scratch_path, ensure_min_partitions
from renalflow.sources.append_table import AppendTable, get_next_sequential_name
from renalflow.sources.schemas import SCHEMAS
from renalflow.sources.source import SourceLike, open_validated_source
from renalflow.sources.versioned_table import VersionedTable

_OUTCOME_SCHEMA = (
    "reply_id bigint, job string, received_at timestamp_ntz, outcome string"
)
_RECOVERED_SCHEMA = (
    "reply_id bigint, element_no int, subject string, model_index string, job string, "
    "category string, result double, probability double, threshold double, problem string"
)


def import_log(spark: SparkSession, target: str, job: str) -> AppendTable:
    """Return the table of reply import outcomes for `job`, with a `reason` for each rejection."""
    return AppendTable(
        spark, f"{target}/{job}/imported_replies", f"{_OUTCOME_SCHEMA}, reason string"
    )


def import_replies(
    spark: SparkSession, source: SourceLike, target: str, job: str
) -> DataFrame:
    """Incrementally import the job's replies and return the appended predictions.

    A reply that fails any of the job's validation rules is rejected in full.
    """
    predictions = predictions_table(spark, target, "reply_id bigint")
    log = import_log(spark, target, job)
    prefix = f"{job}_import_"
    existing_batch_ids = predictions.batch_ids(prefix) | log.batch_ids(prefix)
    batch_id = get_next_sequential_name(prefix, existing_batch_ids)

    replies = ensure_min_partitions(
        _read_service_replies(spark, source).filter(col("job") == job)
    )
    replies = replies.withColumnRenamed("id", "reply_id").join(
        log.read(), "reply_id", "left_anti"
    )
    validated = reject_invalid_replies(with_predictions(replies, DIALECTS[job])).drop(
        "body"
    )
    with persisted(validated):
        pending = validated
        # Skip replies already stored by an import that failed before writing its log entry.
        for unlogged_batch_id in existing_batch_ids - log.batch_ids():
            pending = pending.join(
                predictions.read(unlogged_batch_id), "reply_id", "left_anti"
            )
        timestamp_exprs = "received_at AS predictiondate", "received_at AS moment"
        new_predictions = unpivot_predictions(
            pending, "job", "reply_id", *timestamp_exprs
        )
        first_id = first_prediction_id(spark, target, batch_id)
        predictions.append(
            to_storage_schema(new_predictions, first_id, "reply_id"), batch_id
        )
        outcomes = validated.selectExpr(
            "reply_id", "job", "received_at", "outcome", "fault AS reason"
        )
        log.append(outcomes, batch_id)
    subject_column = "patientid" if job == "cohort" else "patientuuid"
    return predictions.read(batch_id).select(
        "reply_id", subject_column, "category", *SCORE_COLUMNS, "predictiondate"
    )


def cohort_reply_import(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Import nightly cohort replies, accepting capitalised field names and quoted numbers."""
    return import_replies(
        spark, source, target or get_scratch_path(spark, "import"), "cohort"
    )


def monitor_reply_import(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Import monitor replies, requiring lower-case field names and unquoted numbers."""
    return import_replies(
        spark, source, target or get_scratch_path(spark, "import"), "monitor"
    )


def reply_salvage(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Recover predictions with lenient parsing, recording any error per prediction in `problem`.

    Replies whose body is not a JSON array are written to a quarantine table.
    """
    target = target or get_scratch_path(spark, "salvage")
    recovered_table = VersionedTable(
        spark, f"{target}/salvaged_predictions", _RECOVERED_SCHEMA
    )
    quarantine = VersionedTable(
        spark, f"{target}/unreadable_replies", SCHEMAS["service_replies"]
    )
    replies = _read_service_replies(spark, source).filter(col("job").isin(*DIALECTS))
    with persisted(
        with_predictions(ensure_min_partitions(replies), LENIENT).drop("fault")
    ) as parsed:
        recovered_table.replace(unpivot_predictions(parsed, "id AS reply_id", "job"))
        quarantine.replace(parsed.filter("outcome = 'unreadable'"))
    return recovered_table.read()


def reply_outcome_log(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Write and return the outcome of every service call, excluding bodies and patient ids."""
    target = target or get_scratch_path(spark, "outcomes")
    log = VersionedTable(
        spark, f"{target}/reply_outcomes", f"{_OUTCOME_SCHEMA}, elements int"
    )
    replies = _read_service_replies(spark, source).withColumnRenamed("id", "reply_id")
    outcomes = with_outcome(replies, is_receipt=col("job") == "static")
    log.replace(
        outcomes.withColumn("elements", expr("coalesce(array_size(elements), 0)"))
    )
    return log.read()


def _read_service_replies(spark: SparkSession, source: SourceLike) -> DataFrame:
    return open_validated_source(spark, source).read("service_replies")
