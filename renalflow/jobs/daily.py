"""The ward's three daily jobs.

static: upload features for every patient treated on the run date.
monitor: score the latest readings for each tag; runs every few minutes.
cohort: score the previous day's patients by ID; runs nightly.

A run is identified by its job, date and time. Rerunning with the same values resumes it.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from renalflow.functions.times import ONE_DAY, as_utc, timestamp_literal
from renalflow.jobs.outbox import JOBS, Outbox
from renalflow.plans.monitor import monitor_features
from renalflow.plans.sessions import active_cohort
from renalflow.plans.static import static_features
from renalflow.service.calls import HttpService, Service
from renalflow.service.formats import MONITOR_FORMAT, STATIC_FORMAT
from renalflow.service.payloads import to_json_scalar, build_payload_json
from renalflow.session import checkpointed, run_concurrently
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import SourceLike, open_validated_source

# Source tables read by each job.
JOB_TABLES = {
    "static": (
        "hd_sessions",
        "hd_weights",
        "hd_plans",
        "patient_baselines",
        "lab_results",
        "drug_orders",
        "price_codes",
    ),
    "monitor": (
        "hd_sessions",
        "hd_plans",
        "machine_readings",
        "device_tags",
        "manual_vitals",
    ),
    "cohort": ("hd_sessions",),
}


class RunResult(NamedTuple):
    """The result of a completed run: its selected rows and accessors for its output."""

    run_id: str
    selected: DataFrame
    outbox: Outbox

    def record(self) -> DataFrame:
        return self.outbox.runs.read(self.run_id)

    def payloads(self) -> DataFrame:
        return self.outbox.payloads.read(self.run_id)

    def predictions(self) -> DataFrame:
        return self.outbox.predictions.read(self.run_id)


def select_rows(
    spark: SparkSession,
    source: SourceLike,
    job: str,
    run_dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Select and checkpoint the rows `job` sends for `run_dates`, with the run date in `day`.

    Schemas are validated first; otherwise a missing column would be sent as zeros.
    """
    source = open_validated_source(spark, source, *JOB_TABLES[job])
    if job == "static":
        df = static_features(spark, source, run_dates)
    elif job == "monitor":
        df = monitor_features(spark, source, run_dates, settings)
    else:
        cohort = active_cohort(
            spark, source, [run_date - ONE_DAY for run_date in run_dates]
        )
        df = cohort.withColumn("day", date_add("day", 1))
    return checkpointed(df)


def to_payload_items(
    df: DataFrame, job: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Serialize each row to a JSON payload `element`. Static rows require a `run_time` column."""
    if job == "cohort":
        return df.select("day", to_json_scalar("patientid").alias("element"))
    element = build_payload_json(
        STATIC_FORMAT if job == "static" else MONITOR_FORMAT, settings.zone
    )
    timestamp_cols = [col("transfer_time").alias("moment")] if job == "monitor" else []
    return df.select("day", "hdid", *timestamp_cols, element.alias("element"))


def run_job(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    job: str,
    run_date: date,
    run_time: datetime,
    service: Service | None = None,
    settings: Settings = DEFAULTS,
) -> RunResult:
    """Run one job: select its rows, send them to `service` and append the predictions.

    Without a service, requests are published as JSON files instead. `run_time` is included in the
    static payload and used as the prediction timestamp. See `Outbox` for the output under `target`.
    """
    outbox = Outbox(spark, target, job, settings)
    run_id = f"{job}_{run_date}_{as_utc(run_time):%Y%m%dT%H%M%S}"
    selected_df = select_rows(spark, source, job, [run_date], settings)
    run_timestamp = timestamp_literal(run_time)
    items = to_payload_items(
        selected_df.withColumn("run_time", run_timestamp), job, settings
    )
    outbox.submit(run_id, items, service, run_timestamp)
    return RunResult(run_id, selected_df.drop("day"), outbox)


def build_http_services(settings: Settings) -> dict[str, Service]:
    """Build an HTTP client for each job with a configured service URL."""
    return {
        job: HttpService(url, settings.timeout_seconds, settings.token_variable)
        for job, url in settings.service_urls.items()
    }


def run_cycle(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    run_date: date,
    run_time: datetime,
    services: dict[str, Service],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all three jobs against the service and return their run records.

    The static upload runs first because the service needs those features to score patients.
    """
    if missing := [job for job in JOBS if job not in services]:
        raise ValueError(f"no service for: {', '.join(missing)}")

    def execute_job(job: str) -> DataFrame:
        run = run_job(
            spark, source, target, job, run_date, run_time, services[job], settings
        )
        return run.record()

    static_record = execute_job("static")
    monitor_record, cohort_record = run_concurrently(
        spark, execute_job, ["monitor", "cohort"]
    )
    return static_record.union(monitor_record).union(cohort_record)
