"""The command line: `python -m renalflow <command> --source ... --target ...`.

It prints outcomes and counts only, never patient data. The exit status is 1 if a request failed.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from renalflow.audits import identities, lateness, machines, profiles, static_inputs
from renalflow.functions.times import as_utc, dates_between, utc_now
from renalflow.jobs import (
    cohort,
    daily,
    feature_tables,
    ledger,
    loading,
    polling,
    predictions,
    reply_import,
    request_log,
)
from renalflow.jobs.outbox import JOBS, Outbox
from renalflow.models import forecasts, hypotension, imputation
from renalflow.plans import labs, prescriptions, readings, sessions, vitals
from renalflow.reports import alerts, outcomes, subjects
from renalflow.service.calls import Service
from renalflow.service.stand_ins import STAND_INS
from renalflow.session import build_session
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.database import Database
from renalflow.sources.source import (
    MixedSource,
    ParquetSource,
    Source,
    open_validated_source,
)
from renalflow.sources.versioned_table import list_unused_paths
from renalflow.streaming import gap_fill, ingest, latest, monitor, trends
from renalflow.streaming.deliveries import AVAILABLE_NOW, Schedule

# Queries whose result the command writes to a new Parquet folder.
QUERIES = (
    sessions.active_cohort,
    sessions.latest_session_by_day,
    sessions.session_demographics,
    sessions.payload_time_round_trip,
    prescriptions.drug_class_flags,
    prescriptions.dialysate_targets,
    prescriptions.net_weights,
    prescriptions.interdialytic_weight_gain,
    labs.last_known_labs,
    labs.labs_as_of_session,
    readings.latest_readings_by_tag,
    readings.readings_in_common_units,
    readings.treatment_summary,
    vitals.latest_complete_vitals,
    vitals.vitals_gap_fill,
    vitals.vitals_carry_forward,
    static_inputs.cohort_join_audit,
    static_inputs.payload_default_audit,
    static_inputs.lab_freshness_audit,
    static_inputs.drug_flag_near_misses,
    identities.device_tag_audit,
    identities.patient_identity_groups,
    machines.machine_unit_audit,
    machines.machine_manual_agreement,
    machines.monitor_resend_audit,
    machines.monitor_staleness_audit,
    machines.repeated_message_audit,
    lateness.arrival_lateness_report,
    request_log.served_feature_skew,
    profiles.approx_signal_quantiles,
    profiles.approx_monitor_reach,
    profiles.approx_flooding_tags,
    subjects.prediction_id_bridge,
    subjects.patient_risk_board,
    subjects.prediction_coverage,
    alerts.prediction_daily_report,
    alerts.alert_episodes,
    alerts.alert_threshold_sweep,
    alerts.prediction_drift,
    outcomes.hypotension_alert_evaluation,
    outcomes.alert_lead_time,
)
# Jobs that keep their own tables under the target.
BUILDS = (
    loading.source_tables_load,
    loading.source_validation,
    feature_tables.static_features_backfill,
    feature_tables.monitor_features_backfill,
    feature_tables.update_last_labs,
    feature_tables.late_readings_merge,
    cohort.cohort_request_batches,
    reply_import.cohort_reply_import,
    reply_import.monitor_reply_import,
    reply_import.reply_salvage,
    reply_import.reply_outcome_log,
    request_log.monitor_inference_log,
    request_log.request_reply_reconciliation,
    predictions.predictions_compaction,
)
STREAMS = (
    monitor.run_monitor_stream,
    monitor.run_score_once_stream,
    ingest.ingest_readings,
    ingest.ingest_replies,
    latest.stream_current_session,
    latest.stream_latest_prediction,
    latest.stream_latest_readings,
    gap_fill.stream_vitals_gap_fill,
    trends.stream_vitals_trend,
    trends.stream_machine_runs,
)
MODELS = (
    hypotension.hypotension_risk_model,
    hypotension.hypotension_recalibration,
    forecasts.systolic_forecast_model,
    forecasts.cohort_fallback_model,
    imputation.missing_height_model,
    imputation.missing_labs_model,
)


class Command:
    """One invocation. Each public method is the command of that name."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark, self._args = spark, args
        self._settings = Settings.load(args.settings) if args.settings else DEFAULTS
        self._services = (
            STAND_INS if args.stand_in else daily.build_http_services(self._settings)
        )
        # A stand-in's scores mean nothing, so they are kept apart and never reach a database.
        self._target = f"{args.target}/stand_in" if args.stand_in else args.target
        ward = _open(spark, args)
        self._database = (
            ward if isinstance(ward, Database) and not args.stand_in else None
        )
        stored = (
            ParquetSource(spark, args.predictions, suffix="")
            if args.predictions
            else ward
        )
        self._source = MixedSource(ward, predictions=stored)

    def run(self) -> int:
        """Run daily jobs for one date. A job without a service publishes its requests as files."""
        args, status = self._args, 0
        run_time = args.time or utc_now()
        run_date = args.date or as_utc(run_time).date()
        for job in (job for job in JOBS if job in args.jobs):
            service = self._services.get(job)
            run = self._call(
                daily.run_job,
                job=job,
                run_date=run_date,
                run_time=run_time,
                service=service,
            )
            status |= self._conclude(run.record(), job, run_id=run.run_id)
        return status

    def poll(self) -> int:
        """Run the monitor at an interval, reading the source anew; report its last run."""
        args = self._args
        options = {"service": self._service("monitor"), "write_back": self._database}
        times = {"interval": args.minutes, "first": args.first, "last": args.last}
        records = self._call(polling.poll_monitor, **options, **times)
        return self._conclude(records.orderBy(records.batch_id.desc()).limit(1))

    def prepare_database(self) -> int:
        """Create the two helper tables that writing predictions back needs."""
        if not self._database:
            raise SystemExit("this needs --source-kind database, without --stand-in")
        self._database.prepare("predictions")
        return 0

    def replay(self) -> int:
        """Rebuild the rows of every monitor run of a past day."""
        args = self._args
        self._call(
            feature_tables.replay_monitor_runs, day=args.date, interval=args.minutes
        )
        return 0

    def unused(self) -> int:
        """List what the tables under the target no longer need. Nothing is removed."""
        for path in list_unused_paths(self._spark, self._target):
            print(json.dumps({"path": path}))
        return 0

    def range(self) -> int:
        """Run daily jobs on every date of a range that the ledger lacks."""
        args = self._args
        options = {"first": args.first, "last": args.last, "jobs": args.jobs}
        entries = self._call(ledger.run_date_range, services=self._services, **options)
        return self._conclude(entries, *args.jobs)

    def resend(self) -> int:
        """Send a job's failed requests again."""
        job = self._args.job
        place = (self._spark, self._target)
        if job == "score_once":
            job = "monitor"
            outbox = monitor.get_score_once_outbox(*place, self._settings)
        else:
            outbox = Outbox(*place, job, self._settings)
        run_id = f"{job}_resend_{utc_now():%Y%m%dT%H%M%S}"
        outbox.resend_failed(run_id, self._service(job))
        return self._conclude(outbox.runs.read(run_id), job)

    def catch_up(self) -> int:
        """Score the sessions that the nightly runs missed."""
        service = self._service("cohort")
        run = self._call(
            cohort.score_missed_sessions, service=service, days=self._days()
        )
        return self._conclude(run.record(), "cohort")

    def query(self) -> int:
        """Write a feature query, audit or report to the target, which must not exist yet."""
        source = open_validated_source(self._spark, self._source)
        result = self._call(self._named(QUERIES), source=source, days=self._days())
        result.write.parquet(self._target)
        return 0

    def build(self) -> int:
        """Load, check, rebuild or import a stored table."""
        self._call(self._named(BUILDS), days=self._days())
        return 0

    def stream(self) -> int:
        """Run a stream at an interval, or drain what has arrived."""
        args, stream = self._args, self._named(STREAMS)
        options = {"schedule": Schedule(args.interval, args.files_per_delivery)}
        if stream is ingest.ingest_readings:
            options["inbox"] = args.source
        if stream in (monitor.run_monitor_stream, monitor.run_score_once_stream):
            options["service"] = self._service("monitor")
        self._call(stream, **options)
        return 0

    def train(self) -> int:
        """Train and save a model, and write its scores beside it."""
        scores = self._call(self._named(MODELS), train_before=self._args.train_before)
        scores.write.parquet(
            f"{self._target}/{self._args.name}/{utc_now():%Y%m%dT%H%M%S}"
        )
        return 0

    def _call(self, function: Callable, **options):
        """Call `function` with the options that were given and the common arguments it takes."""
        taken = inspect.signature(function).parameters
        options = {name: value for name, value in options.items() if value is not None}
        if stray := options.keys() - taken.keys():
            raise SystemExit(f"{function.__name__} takes no {', '.join(sorted(stray))}")
        common = {
            "source": self._source,
            "target": self._target,
            "settings": self._settings,
        }
        return function(
            self._spark, **{n: v for n, v in (common | options).items() if n in taken}
        )

    def _named(self, functions: Sequence[Callable]) -> Callable:
        return next(
            function for function in functions if function.__name__ == self._args.name
        )

    def _days(self) -> list[date] | None:
        return dates_between(*self._args.days) if self._args.days else None

    def _service(self, job: str) -> Service:
        if job not in self._services:
            raise SystemExit(
                f"set service_urls.{job} in the settings, or pass --stand-in"
            )
        return self._services[job]

    def _conclude(
        self, records: DataFrame, *jobs: str, run_id: str | None = None
    ) -> int:
        """Write back to the database, print the records, one per run, and give the exit status."""
        for job in jobs if self._database else ():
            cohort.store_in_database(
                Outbox(self._spark, self._target, job), self._database, run_id
            )
        rows = sorted(records.collect())
        for row in rows:
            print(json.dumps(row.asDict(), default=str))
        return int(any(row.outcome.endswith("failed") for row in rows))


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    return args.command(
        Command(SparkSession.getActiveSession() or build_session(), args)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="renalflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(method: Callable, functions: Sequence[Callable] = ()) -> Callable:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(command=method)
        option = command.add_argument
        if functions:
            option(
                "name",
                choices=[f.__name__ for f in functions],
                metavar="name",
                help="%(choices)s",
            )
        option("--source", required=True, help="where the input is; see --source-kind")
        option(
            "--source-kind",
            choices=["parquet", "loaded", "database"],
            default="parquet",
            help="a Parquet folder, a copy made by source_tables_load, or a JSON connection file",
        )
        option("--target", required=True, help="the folder to write to")
        option("--settings", help="a JSON settings file")
        option(
            "--predictions",
            help="read predictions from this earlier target, not the source",
        )
        option(
            "--stand-in",
            action="store_true",
            help="score by formula, into <target>/stand_in",
        )
        return option

    day = {"type": date.fromisoformat, "metavar": "DATE"}
    days = {**day, "nargs": 2, "help": "the first and last day; default: all"}
    minutes = {
        "type": lambda n: timedelta(minutes=int(n)),
        "help": "between runs; default: 3",
    }
    jobs = {"nargs": "+", "choices": JOBS}

    option = add(Command.run)
    option("jobs", **jobs)
    option("--date", **day, help="default: the run time's date, in UTC like the tables")
    option(
        "--time",
        type=datetime.fromisoformat,
        help="in UTC; default: now. Repeat it to resume",
    )
    option = add(Command.poll)
    option("--minutes", **minutes)
    option("--first", type=datetime.fromisoformat, help="in UTC; default: now")
    option(
        "--last", type=datetime.fromisoformat, help="in UTC; default: run until stopped"
    )
    add(Command.prepare_database)
    option = add(Command.replay)
    option("--date", **day, required=True)
    option("--minutes", **minutes)
    add(Command.unused)
    option = add(Command.range)
    option("jobs", **jobs)
    option("--first", **day, required=True)
    option("--last", **day, required=True)
    add(Command.resend)("job", choices=[*JOBS, "score_once"])
    add(Command.catch_up)("--days", **days)
    add(Command.query, QUERIES)("--days", **days)
    add(Command.build, BUILDS)("--days", **days)
    option = add(Command.stream, STREAMS)
    option("--interval", help="such as '3 minutes'; default: drain and end")
    option("--files-per-delivery", type=int, default=AVAILABLE_NOW.files_per_delivery)
    add(Command.train, MODELS)("--train-before", **day, help="the first day to score")
    return parser


def _open(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source_kind == "database":
        return Database(
            spark, **json.loads(Path(args.source).read_text(encoding="utf-8"))
        )
    kind = loading.LoadedSource if args.source_kind == "loaded" else ParquetSource
    return kind(spark, args.source)
