"""Examples that run each job on a fixed date and return its output.

Only the source tables are required. Services are stubbed, and each run writes to a new path in the
shared scratch directory. In production, call the underlying functions or use the CLI.
"""

from datetime import date, datetime, time
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from renalflow.jobs.cohort import (
    following_night,
    identified_cohort,
    score_missed_sessions,
)
from renalflow.jobs.daily import RunResult, to_payload_items, run_job
from renalflow.jobs.feature_tables import replay_monitor_runs
from renalflow.jobs.ledger import run_date_range
from renalflow.jobs.outbox import Outbox
from renalflow.jobs.predictions import copy_predictions
from renalflow.plans.monitor import combined_features
from renalflow.plans.readings import readings_in_common_units
from renalflow.service.payloads import explode_payload_fields
from renalflow.service.replies import SCORE_COLUMNS
from renalflow.service.stand_ins import STAND_INS, cohort_scorer, with_outage
from renalflow.session import get_scratch_path
from renalflow.settings import Settings
from renalflow.sources.source import SourceLike, open_validated_source

RUN_DATE = date(2024, 3, 1)
RUN_TIMES = {
    "static": datetime.combine(RUN_DATE, time(23)),
    "monitor": datetime.combine(RUN_DATE, time(23, 57)),
    "cohort": datetime.combine(RUN_DATE, time(1)),
}
FORTNIGHT = date(2024, 2, 19), date(2024, 3, 3)

_PREDICTION = "category", *SCORE_COLUMNS, "predictiondate"


def static_features_daily(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Publish the day's static features and return them."""
    return _publish(spark, source, "static").selected


def static_payload_publish(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Publish the day's static features and return all payload fields."""
    return explode_payload_fields(
        _publish(spark, source, "static").payloads(), patient_uuid="patient_uuid"
    )


def monitor_features_run(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Publish the day's last monitor run and return its rows."""
    return _publish(spark, source, "monitor").selected


def monitor_payload_publish(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Publish the day's last monitor run and return all payload fields."""
    payloads = _publish(spark, source, "monitor").payloads()
    return explode_payload_fields(
        payloads, patient_uuid="patient_uuid", transfer_time="TransferTime"
    )


def monitor_scoring_run(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score the day's last monitor run and return the appended predictions."""
    return _score(spark, source, "monitor").select("patientuuid", *_PREDICTION)


def cohort_scoring_daily(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score the previous day's patients and return the appended predictions."""
    return _score(spark, source, "cohort").select("patientid", *_PREDICTION)


def monitor_run_replay(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Replay all of the day's monitor runs and return their rows."""
    return replay_monitor_runs(
        spark, source, get_scratch_path(spark, "replay"), RUN_DATE
    )


def daily_run_ledger(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Publish two weeks of payloads for all three jobs and return the ledger."""
    return run_date_range(spark, source, get_scratch_path(spark, "ledger"), *FORTNIGHT)


def cohort_scoring_catch_up(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score every session that the nightly runs missed and return the appended predictions."""
    run = score_missed_sessions(
        spark, source, get_scratch_path(spark, "catch-up"), cohort_scorer
    )
    return run.predictions().select("patientid", *_PREDICTION)


def scoring_failure_resume(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Simulate a service outage on every fourth day, then retry the failed requests.

    Returns daily counts of IDs sent, predictions stored by each run, and IDs retried.
    """
    outbox = Outbox(spark, get_scratch_path(spark, "outage"), "cohort")
    failing_service = with_outage(
        cohort_scorer, lambda request: request.day.day % 4 == 0
    )
    items = to_payload_items(
        identified_cohort(spark, open_validated_source(spark, source)), "cohort"
    )
    outbox.submit("first", items, failing_service, following_night())
    outbox.resend_failed("second", cohort_scorer)
    return (
        outbox.statuses.read()
        .groupBy("day")
        .agg(
            expr("sum(IF(batch_id = 'first', items, 0)) AS id_count"),
            expr("sum(IF(batch_id = 'first', rows_appended, 0)) AS stored_first"),
            expr("sum(IF(batch_id = 'second', rows_appended, 0)) AS stored_second"),
            expr("sum(IF(batch_id = 'second', items, 0)) AS resent"),
        )
    )


def combined_scoring_features(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the day's monitor rows joined with their static features."""
    return combined_features(spark, source, [RUN_DATE])


def readings_unit_rules(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all readings, converted using the unit rules in the example settings file."""
    settings = Settings.from_json(
        (files(__package__) / "example_settings.json").read_text("utf-8")
    )
    return readings_in_common_units(spark, source, settings).select(
        "reading_id",
        "machineid",
        "total_uf",
        "uf_rate",
        "dialysate_conductivity",
        "dialysate_temperature",
        "venous_pressure",
    )


def _publish(spark: SparkSession, source: SourceLike, job: str) -> RunResult:
    return run_job(
        spark, source, get_scratch_path(spark, job), job, RUN_DATE, RUN_TIMES[job]
    )


def _score(spark: SparkSession, source: SourceLike, job: str) -> DataFrame:
    target = get_scratch_path(spark, job)
    copy_predictions(spark, source, target)
    run = run_job(spark, source, target, job, RUN_DATE, RUN_TIMES[job], STAND_INS[job])
    return run.predictions()
