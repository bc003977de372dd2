"""Audits of machine data quality and of which readings the monitor job sends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from renalflow.functions.numbers import null_if_not_finite
from renalflow.functions.times import midnight_of
from renalflow.operators.joins import hot_key_join, skew_join
from renalflow.operators.ordered import as_of_join, with_running_aggregates
from renalflow.plans.monitor import monitor_rows
from renalflow.plans.readings import (
    newest_readings,
    get_tag_patient_pairs,
    tagged_readings,
    filter_treatment_readings,
)
from renalflow.session import checkpointed
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import SourceLike, open_source, read_table
from renalflow.task_sizes import (
    limit_scan_partition_size,
    ensure_min_shuffle_partitions,
)

# Plausible range for the ultrafiltration (fluid removal) rate, in mL/h.
PLAUSIBLE_UF_RATES = (10, 10_000)
MINUTES_PER_DAY = 24 * 60


def machine_unit_audit(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each machine's median ultrafiltration rate after unit conversion.

    `suspect` flags medians that are implausible in mL/h. The exact lower median is computed from
    cumulative counts of the distinct rates, which avoids collecting all of a machine's readings.
    """
    rate_counts = checkpointed(
        filter_treatment_readings(read_table(spark, source, "machine_readings"))
        .filter(col("machineid").isNotNull() & (null_if_not_finite("ufrate") > 0))
        .groupBy("machineid", "ufrate")
        .agg(expr("count(DISTINCT id) AS times"))
    )
    totals = rate_counts.groupBy("machineid").agg(expr("sum(times) AS readings"))
    cumulative_counts = with_running_aggregates(
        rate_counts, ["machineid"], ["ufrate"], sums={"so_far": col("times")}
    )
    medians = skew_join(cumulative_counts, totals, ["machineid"]).filter(
        "(readings + 1) DIV 2 BETWEEN so_far - times + 1 AND so_far"
    )
    median_rate = settings.unit_rules.convert("uf_rate", col("ufrate"), "double")
    return medians.select(
        "machineid",
        settings.unit_rules.converts("uf_rate").alias("scaled"),
        "readings",
        median_rate.alias("median_uf_rate"),
        (~median_rate.between(*PLAUSIBLE_UF_RATES)).alias("suspect"),
    )


def machine_manual_agreement(
    spark: SparkSession, source: SourceLike, within_minutes: int = 15
) -> DataFrame:
    """Compare each machine's systolic readings with the manual records used for gap filling.

    Each record is matched to the patient's latest reading in the preceding `within_minutes`.

    The join key is `channel`: the patient id for tags assigned to a single patient, or the tag
    itself for shared tags. This avoids duplicating readings for each patient on a shared tag, and
    duplicating records for each tag of a patient with many tags.
    """
    tables = open_source(spark, source)
    tag_patients = get_tag_patient_pairs(tables.read("device_tags"))
    tag_channels = tag_patients.groupBy("nfcno").agg(
        expr(
            "IF(count(*) = 1, 'patient:' || max(patientid), 'tag:' || nfcno) AS channel"
        )
    )
    patient_channels = (
        skew_join(tag_patients, tag_channels, ["nfcno"]).drop("nfcno").distinct()
    )
    sessions = tables.read("hd_sessions").selectExpr("id AS hdid", "patientid")
    session_channels = skew_join(sessions, patient_channels, ["patientid"])

    manual_records = tables.read("manual_vitals").filter(
        "systolic > 0 AND hddate IS NOT NULL"
    )
    manual_records = skew_join(manual_records, session_channels, ["hdid"])
    readings = (
        filter_treatment_readings(tables.read("machine_readings"))
        .filter("systolic > 0 AND machineid IS NOT NULL")
        .selectExpr(
            "nfcno", "hddate", "struct(hddate, id, machineid, systolic) AS reading"
        )
    )
    readings = hot_key_join(readings, tag_channels, ["nfcno"])
    return (
        as_of_join(manual_records, readings, ["channel"], "hddate", "reading")
        .filter(f"reading.hddate >= hddate - INTERVAL {within_minutes:d} MINUTES")
        .groupBy("id", "systolic")
        .agg(F.max("reading").alias("reading"))
        .groupBy("reading.machineid")
        .agg(
            expr("count(*) AS pairs"),
            expr("avg(reading.systolic - systolic) AS mean_difference"),
            expr("avg(abs(reading.systolic - systolic)) AS mean_abs_difference"),
        )
    )


def monitor_resend_audit(
    spark: SparkSession,
    source: SourceLike,
    every_minutes: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count readings per tag and day that a monitor running `every_minutes` would resend or skip.

    The counts are derived without replaying runs. A reading is selected from the first run at or
    after its timestamp until a run sees `readings_per_tag` newer readings. At most that many
    readings between two runs can be selected, so the window partition size is bounded for any tag.
    """
    n = settings.readings_per_tag
    runs_per_day = -(-MINUTES_PER_DAY // every_minutes)
    seconds_since_midnight = (col("hddate") - midnight_of("hddate")).cast(
        "decimal(11, 6)"
    )
    first_run = ceil(seconds_since_midnight / (60 * every_minutes)).cast("int")
    eviction_run = (
        f"lead(first_run, {n}, {runs_per_day}) "
        "OVER (PARTITION BY nfcno, day ORDER BY first_run, place)"
    )
    return (
        tagged_readings(read_table(spark, source, "machine_readings"))
        .groupBy("nfcno", "day", first_run.alias("first_run"))
        .agg(expr("count(DISTINCT id) AS arrived"))
        .selectExpr("*", f"explode(sequence(1, least(arrived, {n}))) AS place")
        .selectExpr("*", f"{eviction_run} - first_run AS sends")
        .groupBy("nfcno", "day")
        .agg(
            expr("sum(arrived) FILTER (WHERE place = 1) AS readings"),
            expr("sum(sends) AS sends"),
            expr(
                "sum(arrived) FILTER (WHERE place = 1) - count_if(sends > 0) AS never_sent"
            ),
            expr("count_if(sends > 1) AS sent_again"),
        )
    )


def repeated_message_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count duplicate messages per machine, with the same id (`copies`) or a new id (`renumbered`).

    Both kinds push older readings out of a tag's latest readings, and deduplicating by id cannot
    detect the second kind. Each task holds all the distinct messages it processes, so the counts
    are computed eagerly with a bounded partition size.
    """
    readings = read_table(spark, source, "machine_readings").filter(
        "machineid IS NOT NULL"
    )
    distinct_messages = readings.drop("id").distinct()
    message_counts = distinct_messages.groupBy("machineid").agg(
        expr("count(*) AS messages")
    )
    arrival_counts = readings.groupBy("machineid").agg(
        expr("count(*) AS arrivals"), expr("count(DISTINCT id) AS ids")
    )
    duplicate_counts = message_counts.join(arrival_counts, "machineid").selectExpr(
        "machineid",
        "messages",
        "arrivals - ids AS copies",
        "ids - messages AS renumbered",
    )
    with limit_scan_partition_size(spark), ensure_min_shuffle_partitions(readings):
        return checkpointed(duplicate_counts)


def monitor_staleness_audit(
    spark: SparkSession,
    source: SourceLike,
    near_minutes: int = 60,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count rows in each day's last monitor run that combine data with mismatched timestamps.

    `before_session` counts readings that predate the session they are sent with. `filled` counts
    readings with a vital sign filled from a manual record, and `filled_from_afar` counts the
    subset whose record is more than `near_minutes` from the reading.
    """
    tables = open_source(spark, source)
    readings = tagged_readings(tables.read("machine_readings"))
    latest = newest_readings(readings, settings.readings_per_tag)
    df = monitor_rows(
        latest.withColumn("own_pulse", col("pulse")), tables, None, settings
    )
    is_filled = "NOT (bps <=> systolic AND bpd <=> diastolic AND pulse <=> own_pulse)"
    exceeds_tolerance = (
        f"abs(record.hddate - transfer_time) > INTERVAL {near_minutes:d} MINUTES"
    )
    return df.groupBy("day").agg(
        expr("count(*) AS monitor_rows"),
        expr("count_if(transfer_time < checked_in) AS before_session"),
        expr(f"count_if({is_filled}) AS filled"),
        expr(f"count_if({is_filled} AND {exceeds_tolerance}) AS filled_from_afar"),
    )
