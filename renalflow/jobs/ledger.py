"""Run jobs over a date range, tracking progress in a ledger so they can resume after a restart."""

from collections.abc import Mapping, Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from renalflow.functions.times import at_time, dates_between
from renalflow.jobs.daily import to_payload_items, select_rows
from renalflow.jobs.outbox import JOBS, Outbox
from renalflow.service.calls import Service
from renalflow.session import run_concurrently
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.append_table import AppendTable
from renalflow.sources.source import SourceLike

_SCHEMA = "job string, run_date date, rows_selected bigint, outcome string"


def run_date_range(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    first: date,
    last: date,
    jobs: Sequence[str] = JOBS,
    services: Mapping[str, Service] | None = None,
    time_of_day: time = time(23),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run `jobs` for pending dates from `first` to `last` and return the range's ledger entries.

    Each job processes all its pending dates in a single pass over the tables. Payloads are sent to
    the job's service in `services`, if any, or written to `<target>/<job>/payloads/day=<date>`.
    A run's outcome is 'empty', 'sent' or, if any of its requests failed, 'failed'.
    Failed dates stay pending, and the next call retries only the failed requests.
    """
    ledger = AppendTable(spark, f"{target}/ledger", _SCHEMA)
    dates, services = dates_between(first, last), services or {}
    run_timestamp = at_time("day", time_of_day)

    def read_ledger() -> DataFrame:
        # An outcome only ever changes from 'failed' to 'sent', so the string max is the latest.
        return (
            ledger.read()
            .filter(col("job").isin(*jobs) & col("run_date").between(first, last))
            .groupBy("job", "run_date", "rows_selected")
            .agg(expr("max(outcome) AS outcome"))
        )

    def run_pending_dates(job: str) -> None:
        outbox = Outbox(spark, target, job, settings)
        prefix = f"{job}_range_"
        service = services.get(job)
        pending_dates = [
            run_date for run_date in dates if (job, run_date) not in completed
        ]
        if not pending_dates:
            return
        # Dates batched by an earlier call resume from their stored requests and are not rebuilt.
        outbox.finish_open_runs(service, prefix)
        failed_by_date = {
            row.day: row.failed for row in _aggregate_by_date(outbox, prefix).collect()
        }
        if service and any(failed_by_date.values()):
            outbox.resend_failed(outbox.runs.next_batch_id(prefix), service, prefix)
        if new_dates := [
            run_date for run_date in pending_dates if run_date not in failed_by_date
        ]:
            df = select_rows(spark, source, job, new_dates, settings)
            items = to_payload_items(
                df.withColumn("run_time", run_timestamp), job, settings
            )
            outbox.submit(
                outbox.runs.next_batch_id(prefix), items, service, run_timestamp
            )
        outcomes = _build_run_outcomes(
            job, pending_dates, _aggregate_by_date(outbox, prefix)
        )
        ledger.append(outcomes, ledger.next_batch_id(prefix))

    completed = {
        (row.job, row.run_date)
        for row in read_ledger().filter("outcome != 'failed'").collect()
    }
    # The service needs the static features before it can score; files can be written in any order.
    prerequisite_jobs = {"static"} & set(jobs) & set(services)
    run_concurrently(spark, run_pending_dates, prerequisite_jobs)
    run_concurrently(spark, run_pending_dates, set(jobs) - prerequisite_jobs)
    return read_ledger()


def _aggregate_by_date(outbox: Outbox, prefix: str) -> DataFrame:
    agg_exprs = expr("sum(items) AS items"), expr("bool_or(failed) AS failed")
    return outbox.standing(prefix).groupBy("day").agg(*agg_exprs)


def _build_run_outcomes(job: str, dates: list[date], totals: DataFrame) -> DataFrame:
    dates_df = totals.sparkSession.range(1, numPartitions=1).select(
        explode(lit(dates)).alias("day")
    )
    return dates_df.join(totals, "day", "left").selectExpr(
        f"'{job}' AS job",
        "day AS run_date",
        "coalesce(items, 0) AS rows_selected",
        "IF(items IS NULL, 'empty', IF(failed, 'failed', 'sent')) AS outcome",
    )
