"""Compare logged service requests with their replies and with the training features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    make_dt_interval,
    map_keys,
    transform,
    when,
)

from renalflow.functions.json_values import (
    json_array,
    json_field,
    json_object,
    json_string,
)
from renalflow.functions.numbers import null_if_not_finite
from renalflow.functions.times import day_of, midnight_of, period_start, seconds_between
from renalflow.jobs.outbox import DIALECTS
from renalflow.operators.joins import hot_key_join, skew_join
from renalflow.operators.ordered import as_of_join
from renalflow.plans.monitor import HISTORY_FEATURES, monitor_history
from renalflow.plans.readings import get_tag_patient_pairs, tagged_readings
from renalflow.plans.sessions import active_sessions, filter_dated_rows
from renalflow.service.formats import MONITOR_FORMAT
from renalflow.service.payloads import deserialize_field
from renalflow.service.replies import (
    SCORE_COLUMNS,
    reject_invalid_replies,
    cast_scores_to_string,
    unpivot_predictions,
    with_outcome,
    with_predictions,
)
from renalflow.session import (
    checkpointed,
    persisted,
    get_scratch_path,
    ensure_min_partitions,
)
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import (
    DataFrameSource,
    Source,
    SourceLike,
    open_validated_source,
    open_source,
)
from renalflow.sources.versioned_table import VersionedTable

_MAPPED_FIELDS = [field for field in MONITOR_FORMAT if field.column]
_REQUEST_SCHEMA = (
    "request_id bigint, job string, sent_at timestamp_ntz, reply_id bigint"
)
_REPLY_SCHEMA = (
    "reply_id bigint, job string, received_at timestamp_ntz, http_status int"
)
# Represents null in numeric comparisons; far outside the range of any 32-bit value.
_MISSING_SENTINEL = -1e300
# Width of the time buckets used to match payload timestamps to device tags.
_PERIOD_MINUTES = 15


def monitor_inference_log(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each monitor request object to its chart's predictions and write the result by day.

    Values are typed, timestamps are converted back to UTC, and missing or invalid values are null.
    An object with no predictions produces one row with `scored` set to false. Requests whose body
    is not a JSON array are listed under `<target>/unreadable_monitor_requests`.
    """
    tables = open_validated_source(spark, source)
    target = target or get_scratch_path(spark, "inferences")
    replies = ensure_min_partitions(
        tables.read("service_replies").filter("job = 'monitor'")
    )
    validated = reject_invalid_replies(with_predictions(replies, DIALECTS["monitor"]))
    predictions = cast_scores_to_string(
        unpivot_predictions(validated, "id AS reply_id")
    ).selectExpr(
        "reply_id",
        "subject AS patient_uuid",
        "true AS scored",
        "category",
        *SCORE_COLUMNS,
    )
    with persisted(_parse_requests(tables, "monitor")) as requests:
        quarantine = VersionedTable(
            spark, f"{target}/unreadable_monitor_requests", _REQUEST_SCHEMA
        )
        quarantine.replace(requests.filter("elements IS NULL"))
        sent_objects = _extract_sent_objects(requests, settings)
        inferences = skew_join(
            sent_objects, predictions.distinct(), ["reply_id", "patient_uuid"], "left"
        )
        inferences = (
            inferences.drop("reply_id")
            .fillna({"scored": False})
            .withColumn("day", day_of("sent_at"))
        )
        log = VersionedTable.like(inferences, f"{target}/monitor_inferences")
        log.replace(inferences)
    return log.read().drop("day")


def request_reply_reconciliation(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Return the ids found in either a cohort or monitor request or its reply, but not in both.

    The verdict is 'unasked' (reply only), 'left_out' (request only) or 'no_reply' (no usable
    reply). Requests whose body is not a JSON array are listed under `<target>/unreadable_requests`,
    and replies not referenced by any request under `<target>/unrequested_replies`.
    """
    tables = open_validated_source(spark, source)
    target = target or get_scratch_path(spark, "requests")
    replies = tables.read("service_replies").withColumnRenamed("id", "reply_id")
    referenced_reply_ids = tables.read("service_requests").select("reply_id").distinct()
    unrequested_table = VersionedTable(
        spark, f"{target}/unrequested_replies", _REPLY_SCHEMA
    )
    unrequested_table.replace(
        replies.join(referenced_reply_ids, "reply_id", "left_anti")
    )

    def extract_request_subject(element: Column) -> Column:
        chart_id = json_field(json_object(element), "patient_uuid")
        return json_string(when(col("job") == "cohort", element).otherwise(chart_id))

    def extract_reply_subjects(element: Column) -> Column:
        return transform(map_keys(json_object(element)), json_string)

    requests = _parse_requests(tables, *DIALECTS)
    requests = requests.withColumn(
        "ids", transform("elements", extract_request_subject)
    )
    requests = checkpointed(requests.drop("elements"))
    quarantine = VersionedTable(spark, f"{target}/unreadable_requests", _REQUEST_SCHEMA)
    quarantine.replace(requests.filter("ids IS NULL"))

    reply_subjects = flatten(
        array_compact(transform("elements", extract_reply_subjects))
    ).alias("answers")
    replies = with_outcome(ensure_min_partitions(replies)).select(
        "reply_id", reply_subjects
    )
    subjects_expr = """concat(transform(ids, id -> struct(id AS subject, true AS sent)),
        transform(coalesce(answers, array()), id -> struct(id AS subject, false AS sent)))"""
    verdict_expr = "IF(NOT bool_or(sent), 'unasked', IF(usable, 'left_out', 'no_reply')) AS verdict"
    return (
        skew_join(requests.filter("ids IS NOT NULL"), replies, ["reply_id"], "left")
        .selectExpr("*", "answers IS NOT NULL AS usable", f"inline({subjects_expr})")
        .filter("subject IS NOT NULL")
        .groupBy("request_id", "subject", "job", "reply_id", "usable")
        .agg(
            expr(verdict_expr),
            expr("count(*) AS occurrences"),
            expr("bool_or(sent) = bool_and(sent) AS one_sided"),
        )
        .filter("one_sided")
        .drop("usable", "one_sided")
    )


def served_feature_skew(
    spark: SparkSession,
    source: SourceLike,
    tolerance: float = 0.005,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure training-serving skew by counting mismatched request objects per day and feature.

    Objects are matched to `monitor_history` rows on chart id and timestamp, to the second. An
    object is `unmatched` if it has no matching rows, and `differing` if no match has a value within
    `tolerance`. Comparing with the minimum and maximum resolves most cases. Values in between use
    an as-of join ordered by value, which avoids a many-to-many join on high-volume charts.
    """
    tables = open_source(spark, source)
    join_keys = ["patient_uuid", "transfer_time"]
    fields = [
        f
        for f in _MAPPED_FIELDS
        if f.column in HISTORY_FEATURES and f.column not in join_keys
    ]
    feature_names = [field.column for field in fields]
    numeric_features = [
        coalesce(col(name).cast("double"), lit(_MISSING_SENTINEL)).alias(name)
        for name in feature_names
    ]

    sent_objects = _extract_sent_objects(_parse_requests(tables, "monitor"), settings)
    sent_objects = checkpointed(
        sent_objects.select(*join_keys, *numeric_features)
    ).filter("transfer_time IS NOT NULL")
    served_keys = sent_objects.select(*join_keys).distinct()
    history = monitor_history(
        spark, _prefilter_source_tables(tables, sent_objects), settings=settings
    )
    midnight = midnight_of("transfer_time")
    truncated_time = midnight + make_dt_interval(
        secs=seconds_between(midnight, "transfer_time")
    )
    imputed_features = {
        f.column: coalesce(null_if_not_finite(f.column), lit(f.default)) for f in fields
    }
    history = history.withColumns(
        imputed_features | {"transfer_time": truncated_time}
    ).select(*join_keys, *numeric_features)
    matched_history = checkpointed(
        skew_join(history, served_keys, join_keys, "left_semi").distinct()
    )

    feature_ranges = matched_history.groupBy(*join_keys).agg(
        expr("count(*) AS counterparts"),
        array(*map(F.min, feature_names)).alias("low"),
        array(*map(F.max, feature_names)).alias("high"),
    )
    served_values = (
        checkpointed(skew_join(sent_objects, feature_ranges, join_keys, "left"))
        .withColumns({"field": lit(feature_names), "value": array(*feature_names)})
        .selectExpr(
            *join_keys,
            "counterparts",
            "inline(arrays_zip(field, value, nvl(low, array()), nvl(high, array())))"
            " AS (field, value, low, high)",
        )
        .withColumn("limit", col("value") + tolerance)
    )

    def is_within_tolerance(column: str) -> Column:
        is_close = (col(column) <= col("limit")) & (
            col("value") - col(column) <= tolerance
        )
        return coalesce(is_close, lit(False))

    matches_bound = is_within_tolerance("low") | is_within_tolerance("high")
    needs_lookup = (
        expr("nvl(counterparts > 2 AND value BETWEEN low AND high, false)")
        & ~matches_bound
    )
    unresolved = served_values.filter(needs_lookup).drop("low", "high")
    training_values = skew_join(
        matched_history,
        unresolved.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    training_values = training_values.unpivot(
        join_keys, feature_names, "field", "nearest"
    ).selectExpr("*", "nearest AS limit")
    as_of_matches = as_of_join(
        unresolved, training_values, [*join_keys, "field"], "limit", "nearest"
    )
    common_columns = day_of("transfer_time").alias("day"), "field", "counterparts"
    return (
        served_values.filter(~needs_lookup)
        .select(*common_columns, matches_bound.alias("agreed"))
        .union(as_of_matches.select(*common_columns, is_within_tolerance("nearest")))
        .groupBy("day", "field")
        .agg(
            expr("count(*) AS objects"),
            expr("count_if(counterparts IS NULL) AS unmatched"),
            expr("count_if(counterparts IS NOT NULL AND NOT agreed) AS differing"),
        )
    )


def _prefilter_source_tables(tables: Source, sent_objects: DataFrame) -> Source:
    """Filter the monitor's source tables to rows that could produce a match for `sent_objects`.

    A reading is kept if a patient linked to its tag has a chart that was sent with a timestamp in
    the same time bucket. The small number of buckets per day bounds the join fan-out per patient
    when many patients share a chart.
    """
    sent_keys = sent_objects.selectExpr(
        "patient_uuid AS chartid", "transfer_time AS hddate"
    )
    period = period_start("hddate", _PERIOD_MINUTES).alias("period")
    periods = checkpointed(
        filter_dated_rows(sent_keys).select("chartid", "day", period).distinct()
    )
    # Safe to broadcast: there is one row per day, regardless of data volume.
    days = broadcast(periods.select("day").distinct())
    filtered_tables = {
        name: filter_dated_rows(tables.read(name))
        .join(days, "day", "left_semi")
        .drop("day")
        for name in ("hd_sessions", "hd_plans", "manual_vitals", "machine_readings")
    }
    tags = tables.read("device_tags")
    charts = (
        active_sessions(filtered_tables["hd_sessions"])
        .select("chartid", "day", "patientid")
        .distinct()
    )
    patient_periods = skew_join(charts, periods, ["chartid", "day"]).select(
        "patientid", "period"
    )
    tag_periods = skew_join(
        get_tag_patient_pairs(tags), patient_periods.distinct(), ["patientid"]
    ).drop("patientid")
    readings = tagged_readings(filtered_tables["machine_readings"]).select("*", period)
    readings = hot_key_join(
        readings, tag_periods.distinct(), ["nfcno", "period"], "left_semi"
    )
    readings = readings.drop("day", "period")
    return DataFrameSource(
        filtered_tables | {"device_tags": tags, "machine_readings": readings}
    )


def _parse_requests(tables: Source, *jobs: str) -> DataFrame:
    """Parse the request bodies for `jobs` into `elements`, or null if not a JSON array."""
    requests = ensure_min_partitions(
        tables.read("service_requests").filter(col("job").isin(*jobs))
    )
    elements = when(col("body").rlike(r"\A\s*\["), json_array("body"))
    parsed = requests.withColumn("elements", elements).drop("body")
    return parsed.withColumnRenamed("id", "request_id")


def _extract_sent_objects(requests: DataFrame, settings: Settings) -> DataFrame:
    metadata_columns = "request_id", "element_no", "sent_at", "reply_id"
    # With an inner explode, the optimizer would duplicate the parsing in an empty-array filter.
    elements = requests.selectExpr(
        "*", "posexplode_outer(elements) AS (element_no, element)"
    )
    objects = elements.filter(col("element").startswith("{"))
    objects = objects.select(
        *metadata_columns, json_object(col("element")).alias("members")
    )
    value_columns = (
        deserialize_field(field, col("members"), settings.zone)
        for field in _MAPPED_FIELDS
    )
    return objects.select(*metadata_columns, *value_columns)
