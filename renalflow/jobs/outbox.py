"""An outbox that persists each step of a job's exchange with the scoring service."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, transform

from renalflow.jobs.predictions import (
    to_storage_schema,
    first_prediction_id,
    predictions_table,
)
from renalflow.service.calls import Service, call_service
from renalflow.service.payloads import pack_requests
from renalflow.service.replies import (
    STRICT,
    LENIENT,
    PREDICTIONS_TYPE,
    reject_invalid_replies,
    unpivot_predictions,
    with_outcome,
    with_predictions,
)
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.append_table import AppendTable
from renalflow.task_sizes import disable_file_packing

JOBS = ("static", "monitor", "cohort")
# Reply parsing dialect for each job. The static job only receives an acknowledgement.
DIALECTS = {"cohort": LENIENT, "monitor": STRICT}
# Limits per-task memory and the number of calls repeated when an executor is lost.
REQUESTS_PER_TASK = 128

FAILED_CONDITION = "outcome IN ('no_answer', 'http_error', 'unreadable', 'refused')"
_REQUEST_SCHEMA = "request_id string, day date, items int"
_STATUS_SCHEMA = f"{_REQUEST_SCHEMA}, http_status int, outcome string, error string"
_RUN_SCHEMA = (
    "job string, outcome string, rows_selected bigint, rows_sent bigint, rows_appended bigint, "
    "requests bigint, failed_requests bigint"
)


class Outbox:
    """Sends a run's items to the service and persists the requests, replies and predictions.

    Each step writes one batch, keyed by run ID, to a table under `<target>/<job>`. Steps whose
    batch already exists are skipped, so a restarted run resumes where it stopped: stored replies
    are not requested again and no prediction is appended twice.

    requests, replies: what was sent and received. These contain patient data.
    payloads: request bodies as JSON text, one array per line, for runs without a service.
    statuses, runs: one row per request and one per run, with counts and no patient data.
    predictions: `<target>/predictions`, shared by all jobs.

    `origin` is an optional DDL schema of lineage columns to store with the predictions. If set,
    each item must have an `origin` struct with a leading `subject` field followed by those columns.
    The service must then answer every item in request order; otherwise the reply is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        job: str,
        settings: Settings = DEFAULTS,
        origin: str | None = None,
    ):
        if job not in JOBS:
            raise ValueError(f"unknown job {job!r}; the jobs are {', '.join(JOBS)}")
        self._spark = spark
        self._target = target
        self._job = job
        self._settings = settings
        self._traced = origin is not None

        def open_table(name: str, schema: str, **options) -> AppendTable:
            return AppendTable(spark, f"{target}/{job}/{name}", schema, **options)

        content_schema = (
            "predictiondate timestamp_ntz, body string, moments array<timestamp_ntz>"
        )
        if origin:
            content_schema += f", origins array<struct<subject string, {origin}>>"
        reply_schema = (
            f"{_STATUS_SCHEMA}, {content_schema}, predictions {PREDICTIONS_TYPE}"
        )
        write_options = {"rows_per_file": REQUESTS_PER_TASK, "compression": "zstd"}
        self.requests = open_table(
            "requests", f"{_REQUEST_SCHEMA}, {content_schema}", **write_options
        )
        self.replies = open_table("replies", reply_schema, **write_options)
        self.payloads = open_table(
            "payloads", "body string, day date", divided_by="day", file_format="text"
        )
        self.statuses = open_table("statuses", f"{_STATUS_SCHEMA}, rows_appended int")
        self.runs = open_table("runs", _RUN_SCHEMA)
        self.predictions = predictions_table(spark, target, origin)

    def submit(
        self, run_id: str, items: DataFrame, service: Service | None, timestamp: Column
    ) -> None:
        """Batch `items` into requests and send them, or publish them as files if `service` is None.

        `timestamp` sets `predictiondate` and may reference the items' `day` column. It is stored
        with each request, so it does not depend on when the reply arrives. If there are no items,
        nothing is sent and only the run record is written.
        """
        if not self.runs.has(run_id):
            requests = pack_requests(items, self._settings.request_size, run_id)
            self.requests.append(
                requests.withColumn("predictiondate", timestamp), run_id
            )
            self._finish(run_id, service)

    def finish_open_runs(self, service: Service | None, prefix: str = "") -> None:
        """Resume runs matching `prefix` that stored their requests but did not complete."""
        for run_id in sorted(
            self.requests.batch_ids(prefix) - self.runs.batch_ids(prefix)
        ):
            self._finish(run_id, service)

    def standing(self, prefix: str = "") -> DataFrame:
        """Return each request of runs matching `prefix`, marked `failed` if all attempts failed."""
        return (
            self.statuses.read()
            .filter(col("request_id").startswith(prefix))
            .groupBy("request_id", "day", "items")
            .agg(
                expr(f"bool_and({FAILED_CONDITION}) AS failed"),
                expr("max(batch_id) AS batch_id"),
            )
        )

    def resend_failed(self, run_id: str, service: Service, prefix: str = "") -> None:
        """Start a new run that retries the stored requests that failed on every attempt."""
        self.finish_open_runs(service, prefix)
        if self.runs.has(run_id):
            return
        failed_df = self.standing(prefix).filter("failed")
        retry_df = self.requests.read().join(
            failed_df, ["request_id", "batch_id"], "left_semi"
        )
        self.requests.append(retry_df, run_id)
        self._finish(run_id, service)

    def _finish(self, run_id: str, service: Service | None) -> None:
        if self.requests.has(run_id):
            if service is None:
                self._publish(run_id)
            else:
                self._exchange(run_id, service)
        self.runs.append(self._summary(run_id), run_id)

    def _publish(self, run_id: str) -> None:
        requests = self.requests.read(run_id)
        self.payloads.append(requests.select("body", "day"), run_id)
        status_exprs = (
            "int(NULL) AS http_status",
            "'written' AS outcome",
            "string(NULL) AS error",
        )
        statuses = requests.selectExpr(
            "request_id", "day", "items", *status_exprs, "0 AS rows_appended"
        )
        self.statuses.append(statuses, run_id)

    def _exchange(self, run_id: str, service: Service) -> None:
        if not self.replies.has(run_id):
            with self._spread(self.requests.read(run_id)) as requests:
                self.replies.append(
                    self._judge(call_service(requests, service)), run_id
                )
        replies = self.replies.read(run_id)
        if self._job in DIALECTS:
            self.predictions.append(self._prediction_rows(replies, run_id), run_id)
        rows_appended_expr = "coalesce(array_size(predictions), 0) AS rows_appended"
        status_cols = "request_id", "day", "items", "http_status", "outcome", "error"
        self.statuses.append(
            replies.selectExpr(*status_cols, rows_appended_expr), run_id
        )

    @contextmanager
    def _spread(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Partition stored requests by count rather than size, since service latency dominates.

        Each file is sized for one task, so a run with enough files for all cores needs no shuffle.
        """
        num_requests = requests.count()
        max_parallel = self._settings.parallel_requests
        num_cores = self._spark.sparkContext.defaultParallelism
        if max_parallel or num_requests <= num_cores * REQUESTS_PER_TASK:
            yield requests.repartition(
                min(max_parallel or num_cores, num_requests), "request_id"
            )
        else:
            with disable_file_packing(self._spark):
                yield requests

    def _judge(self, replies: DataFrame) -> DataFrame:
        if self._job in DIALECTS:
            parsed_df = with_predictions(replies, DIALECTS[self._job])
        else:
            parsed_df = with_outcome(replies, is_receipt=lit(True)).drop("elements")
            null_exprs = (
                f"CAST(NULL AS {PREDICTIONS_TYPE}) AS predictions",
                "string(NULL) AS fault",
            )
            parsed_df = parsed_df.selectExpr("*", *null_exprs)
        if self._traced:
            is_misaligned = """outcome IN ('answered', 'empty') AND (
                size(array_distinct(predictions.element_no)) != items
                OR exists(predictions,
                          p -> NOT get(origins, p.element_no).subject <=> p.subject))"""
            fault_expr = f"coalesce(fault, IF({is_misaligned}, 'out_of_turn', NULL))"
            parsed_df = parsed_df.withColumn("fault", expr(fault_expr))
        error_expr = "coalesce(error, fault, IF(outcome = 'http_error', 'HTTP ' || http_status, NULL))"
        return (
            reject_invalid_replies(parsed_df)
            .withColumn("error", expr(error_expr))
            .drop("fault")
        )

    def _prediction_rows(self, replies: DataFrame, run_id: str) -> DataFrame:
        def add_item_metadata(prediction: Column) -> Column:
            item_index = prediction["element_no"]
            if self._traced:
                origin = get("origins", item_index).dropFields("subject")
                prediction = prediction.withField("origin", origin)
            return prediction.withField("moment", get("moments", item_index))

        replies = replies.withColumn(
            "predictions", transform("predictions", add_item_metadata)
        )
        reply_cols = f"'{self._job}' AS job", "request_id AS reply_id", "predictiondate"
        first_id = first_prediction_id(self._spark, self._target, run_id)
        origin_cols = ["origin.*"] if self._traced else []
        return to_storage_schema(
            unpivot_predictions(replies, *reply_cols), first_id, *origin_cols
        )

    def _summary(self, run_id: str) -> DataFrame:
        return self.statuses.read(run_id).selectExpr(
            f"'{self._job}' AS job",
            f"""CASE WHEN count(*) = 0 THEN 'empty'
                     WHEN bool_and(outcome = 'written') THEN 'written'
                     WHEN bool_and({FAILED_CONDITION}) THEN 'failed'
                     WHEN bool_or({FAILED_CONDITION}) THEN 'partly_failed'
                     ELSE 'sent' END AS outcome""",
            "coalesce(sum(items), 0) AS rows_selected",
            "coalesce(sum(items) FILTER (WHERE outcome != 'written'), 0) AS rows_sent",
            "coalesce(sum(rows_appended), 0) AS rows_appended",
            "count(*) AS requests",
            f"count_if({FAILED_CONDITION}) AS failed_requests",
        )
