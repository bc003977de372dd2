"""Build, backfill, append to and compact the predictions table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, isnotnull, translate

from renalflow.functions.numbers import stored_number
from renalflow.functions.times import day_of
from renalflow.operators.ordered import with_global_row_number
from renalflow.service.replies import SCORE_COLUMNS, cast_scores_to_string
from renalflow.session import get_scratch_path
from renalflow.sources.append_table import AppendTable
from renalflow.sources.folder import Folder
from renalflow.sources.schemas import SCHEMAS
from renalflow.sources.sequence import get_or_allocate_batch_number
from renalflow.sources.source import SourceLike, open_validated_source
from renalflow.sources.versioned_table import VersionedTable

# `subject` is a patient id for the nightly cohort job and a chart id for the monitor job.
SUBJECT_COLUMNS = (
    "IF(job = 'cohort', subject, NULL) AS patientid",
    "IF(job = 'monitor', subject, NULL) AS patientuuid",
)

# Generated ids start above the database sequence ids of backfilled predictions to avoid collisions.
FIRST_ID = 2**62
IDS_PER_BATCH = 2**38

_TYPED_SCHEMA = (
    "id bigint, patientid string, patientuuid string, category string, result double, "
    "probability double, threshold double, predictiondate timestamp_ntz, copies bigint, "
    "unreadable boolean, day date"
)


def predictions_table(
    spark: SparkSession, target: str, extra_schema: str | None = None
) -> AppendTable:
    """Return the shared predictions table under `target`, with any `extra_schema` columns added."""
    schema = ", ".join(filter(None, [SCHEMAS["predictions"], extra_schema]))
    return AppendTable(
        spark, f"{target}/predictions", schema, dated_by="predictiondate"
    )


def copy_predictions(spark: SparkSession, source: SourceLike, target: str) -> None:
    """Backfill the table under `target` once from the source's predictions, as batch 'history'."""
    metadata_folder = _batch_metadata_folder(spark, target)
    if not metadata_folder.exists("history_copied"):
        history = open_validated_source(spark, source).read("predictions")
        predictions_table(spark, target).append(history, "history")
        metadata_folder.write_text("history_copied", "")


def first_prediction_id(spark: SparkSession, target: str, batch_id: str) -> int:
    """Return the start of a batch's reserved id range, which is above all earlier batches' ids."""
    return FIRST_ID + IDS_PER_BATCH * get_or_allocate_batch_number(
        _batch_metadata_folder(spark, target), batch_id
    )


def append_predictions(
    spark: SparkSession, target: str, batches: DataFrame
) -> DataFrame:
    """Append predictions idempotently by `batch_id` and return the run summary.

    The summary is also written to `<target>/append_runs`. It covers the submitted batches missing
    from earlier summaries, so batches from a partially completed run are counted on retry.
    """
    table = predictions_table(spark, target)
    run_log = AppendTable(
        spark, f"{target}/append_runs", "batches array<string>, rows_appended bigint"
    )
    table.append_batches(batches)
    logged_batches = run_log.read().selectExpr("explode(batches) AS batch_id")
    new_batches = (
        batches.groupBy("batch_id")
        .count()
        .join(logged_batches, "batch_id", "left_anti")
    )
    summary_exprs = (
        "sort_array(collect_list(batch_id)) AS batches",
        "nvl(sum(count), 0) AS rows_appended",
    )
    run_id = f"append_{uuid.uuid4().hex}"
    run_log.append(new_batches.selectExpr(*summary_exprs), run_id)
    return run_log.read(run_id)


def to_storage_schema(
    predictions: DataFrame, first_id: int, *extra_columns: str
) -> DataFrame:
    """Convert unpivoted predictions to the storage schema and assign ids.

    The input must include `job`, `reply_id`, `predictiondate` and `moment` (the event time of the
    scored record). Ids increase from `first_id`, ordered by `moment` and then by position in the
    reply. Among predictions with the same date, the latest reading therefore has the highest id,
    and ids are deterministic across retries.
    """
    sort_keys = ["moment", "reply_id", "element_no", "subject", "model_index"]
    return cast_scores_to_string(
        with_global_row_number(predictions, sort_keys, "id", first_id)
    ).selectExpr(
        "id",
        *SUBJECT_COLUMNS,
        "category",
        *SCORE_COLUMNS,
        "predictiondate",
        *extra_columns,
    )


def predictions_compaction(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Deduplicate predictions, parse scores as numbers, write the result by day and return it.

    Decimal commas are accepted. Rows with any other non-numeric score are flagged `unreadable`,
    and the original rows are written to a quarantine table.
    """
    target = target or get_scratch_path(spark, "compaction")
    predictions = open_validated_source(spark, source).read("predictions")
    parsed_scores = {
        score: stored_number(translate(score, ",", ".")) for score in SCORE_COLUMNS
    }
    is_unreadable = greatest(
        *(isnotnull(name) & parsed.isNull() for name, parsed in parsed_scores.items())
    )
    deduplicated = (
        predictions.groupBy(*predictions.drop("id").columns)
        .agg(expr("min(id) AS id"), expr("count(*) AS copies"))
        .withColumns(
            parsed_scores
            | {"unreadable": is_unreadable, "day": day_of("predictiondate")}
        )
    )
    quarantine = VersionedTable(
        spark, f"{target}/unreadable_predictions", SCHEMAS["predictions"]
    )
    quarantine.replace(predictions.filter(is_unreadable))
    typed_table = VersionedTable(spark, f"{target}/typed_predictions", _TYPED_SCHEMA)
    typed_table.replace(deduplicated)
    return typed_table.read().drop("day")


def _batch_metadata_folder(spark: SparkSession, target: str) -> Folder:
    return Folder(spark, f"{target}/prediction_batches")
