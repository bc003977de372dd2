"""Serialize rows to JSON, batch them into size-limited requests, and parse requests into rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    convert_timezone,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform_keys,
    when,
    xxhash64,
)

from renalflow.functions.columns import ColumnOrName
from renalflow.functions.json_values import (
    json_array,
    json_field,
    json_members,
    json_number,
    json_string,
)
from renalflow.functions.numbers import null_if_not_finite
from renalflow.functions.times import local_time_text, parse_time_text
from renalflow.operators.joins import skew_join
from renalflow.service.formats import Field
from renalflow.session import avg_group_rows_per_partition

# Target number of requests per hash bucket (the `lane` column).
REQUESTS_PER_BUCKET = 20
# Skip the shuffle if input partitions average at least this many full requests per day.
MIN_REQUESTS_TO_SKIP_SHUFFLE = 3


def serialize_field(field: Field, zone: str) -> Column:
    """Return the payload value for `field`, aliased to its wire name, with times in `zone`."""
    if field.kind == "time":
        return local_time_text(field.column, zone).alias(field.name)
    if field.column is None:
        return lit(field.default).cast(field.kind).alias(field.name)
    value = col(field.column).cast(field.kind)
    if field.kind == "float":
        value = null_if_not_finite(value)
    if field.default is not None:
        value = nvl(value, lit(field.default).cast(field.kind))
    return value.alias(field.name)


def deserialize_field(field: Field, members: Column, zone: str) -> Column:
    """Parse `field` from a `json_object`, aliased to its column name. Invalid values are null."""
    value = json_field(members, field.name)
    text = json_string(value)
    if field.kind == "string":
        return text.alias(field.column)
    if field.kind == "time":
        local_ts = when(
            text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), parse_time_text(text)
        )
        return convert_timezone(lit(zone), lit("UTC"), local_ts).alias(field.column)
    return null_if_not_finite(json_number(value).cast("float")).alias(field.column)


def build_payload_json(fields: Sequence[Field], zone: str) -> Column:
    """Serialize a row to a JSON object with exactly `fields`, in order, including nulls."""
    values = struct(*(serialize_field(field, zone) for field in fields))
    return to_json(values, {"ignoreNullFields": "false"})


def to_json_scalar(value: ColumnOrName) -> Column:
    """Serialize a single value to JSON: a quoted string, or `null`."""
    return regexp_replace(to_json(array(value)), r"\A\[|\]\z", "")


def pack_requests(items: DataFrame, size: int, prefix: str = "request") -> DataFrame:
    """Pack each day's JSON strings into arrays of at most `size` elements.

    `items` must have `day` and `element`. The result has `request_id`, `day`, `items` (the item
    count) and `body`. Optional `moment` and `origin` columns are collected into `moments` and
    `origins`, in body order. If `hdid` is present, a session's items are contiguous within one
    request and ordered by `moment`, unless the session has more than `size` items.

    Large days are split into buckets so that no single task ranks or collects the whole day.
    `items` is also scanned for day and session counts, so checkpoint it first if it is expensive.
    Large inputs with `origin` and no `hdid` are packed within their existing partitions.
    """
    content = [
        column for column in ("moment", "element", "origin") if column in items.columns
    ]
    independent = "origin" in content and "hdid" not in items.columns
    skip_shuffle = (
        independent
        and avg_group_rows_per_partition(items, "day")
        >= size * MIN_REQUESTS_TO_SKIP_SHUFFLE
    )
    packed_df = (_pack_within_partitions if skip_shuffle else _pack_by_bucket)(
        items, content, size
    )
    return packed_df.select(
        concat_ws("_", lit(prefix), "day", "lane", "number").alias("request_id"),
        "day",
        expr("size(content) AS items"),
        expr("concat('[', array_join(content.element, ','), ']') AS body"),
        *(
            expr(f"content.{column} AS {column}s")
            for column in content
            if column != "element"
        ),
    )


def _pack_by_bucket(items: DataFrame, content: list[str], size: int) -> DataFrame:
    """Return one row per request: `day`, `lane` (bucket), `number` within it, and `content`."""
    # One row per day regardless of data volume, so this is small enough to broadcast.
    bucket_counts_df = items.groupBy("day").agg(
        expr(f"ceil(count(*) / {size * REQUESTS_PER_BUCKET}) AS lanes")
    )
    # Salt with the input partition id to spread identical items. Unlike a random salt, it is
    # stable across task retries.
    row_hash = xxhash64(*content, spark_partition_id())
    bucket = pmod(
        when(isnull("bundle"), row_hash).otherwise(xxhash64("bundle")), "lanes"
    )
    joined_df = _with_bundle_key(items, size).join(broadcast(bucket_counts_df), "day")
    return (
        _with_request_number(
            joined_df.select("day", bucket.alias("lane"), "bundle", *content), size
        )
        .groupBy("day", "lane", "number")
        .agg(sort_array(collect_list(struct("bundle", *content))).alias("content"))
    )


def _pack_within_partitions(
    items: DataFrame, content: list[str], size: int
) -> DataFrame:
    """Pack without a shuffle or sort. Each task buffers at most one partial request per day."""

    def build_request(day: pa.Scalar, rows: pa.Array) -> pa.RecordBatch:
        list_array = pa.ListArray.from_arrays([0, len(rows)], rows)
        return pa.record_batch(
            [pa.repeat(day, 1), list_array], names=["day", "content"]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_by_day = {}
        for batch in batches:
            for day in pc.unique(batch["day"]).drop_null():
                day_rows = batch["item"].filter(pc.equal(batch["day"], day))
                rows = pa.concat_arrays(
                    [pending_by_day.pop(day, day_rows[:0]), day_rows]
                )
                cutoff = len(rows) - len(rows) % size
                yield from (
                    build_request(day, rows.slice(start, size))
                    for start in range(0, cutoff, size)
                )
                if cutoff < len(rows):
                    # Copy the remainder, because a slice would keep all of `rows` in memory.
                    pending_by_day[day] = pa.concat_arrays([rows[cutoff:]])
        yield from (build_request(day, rows) for day, rows in pending_by_day.items())

    struct_df = items.select("day", struct(*content).alias("item"))
    schema = (
        f"day date, content array<{struct_df.schema['item'].dataType.simpleString()}>"
    )
    id_columns = {
        "lane": spark_partition_id(),
        "number": monotonically_increasing_id() % 2**33,
    }
    return struct_df.mapInArrow(pack_partition, schema).withColumns(id_columns)


def _with_bundle_key(items: DataFrame, size: int) -> DataFrame:
    """Add `bundle`: the session id if the session fits in one request, otherwise null."""
    if "hdid" not in items.columns:
        return items.withColumn("bundle", expr("bigint(NULL)"))
    oversized_df = items.groupBy("day", "hdid").count().filter(col("count") > size)
    joined_df = skew_join(items, oversized_df, ["day", "hdid"], "left")
    return joined_df.withColumn("bundle", expr("IF(count IS NULL, hdid, NULL)"))


def _with_request_number(items: DataFrame, size: int) -> DataFrame:
    """Assign bundles to requests by start offset, reserving room for the bucket's largest bundle.

    A bundle larger than half of `size` gets its own request, to avoid underfilling the others.
    """
    bucket_window = "PARTITION BY day, lane"
    bundle_window = f"{bucket_window} ORDER BY bundle"
    row_number = (
        f"row_number() OVER ({bucket_window} ORDER BY {', '.join(items.columns[2:])})"
    )
    ranked_df = items.selectExpr(
        "*",
        f"IF(bundle IS NULL, {row_number}, rank() OVER ({bundle_window})) - 1 AS start",
        f"IF(bundle IS NULL, 1, count(*) OVER ({bundle_window} RANGE CURRENT ROW)) AS width",
    )
    max_width = f"max(IF(2 * width > {size}, 1, width)) OVER ({bucket_window})"
    number = f"IF(2 * width > {size}, 'at' || start, string(start DIV ({size} + 1 - {max_width})))"
    return ranked_df.withColumn("number", expr(number))


def explode_payload_fields(payloads_df: DataFrame, **labels: str) -> DataFrame:
    """Explode stored payloads for inspection, with one row per object and field of each `body`.

    Strings go in `text_value` and numbers in `number_value`. Each keyword argument adds a column
    that repeats one string field of the object, such as `patient="patient_uuid"`.
    """
    elements_df = payloads_df.select(explode(json_array("body")).alias("element"))
    objects_df = elements_df.select(json_members(col("element")).alias("members"))
    members_by_name = transform_keys("members", lambda name, _: json_string(name))
    fields_df = objects_df.select(members_by_name.alias("members")).select(
        *(
            json_string(col("members")[name]).alias(label)
            for label, name in labels.items()
        ),
        explode_outer("members").alias("field", "value"),
    )
    value = col("value")
    return fields_df.select(
        *labels,
        "field",
        json_string(value).alias("text_value"),
        json_number(value).alias("number_value"),
    )
