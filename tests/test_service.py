"""Test payload serialization and request batching for service calls."""

import io
import json
import urllib.request
import urllib.response
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, expr, lit, to_json, when
from renalflow.plans.sessions import active_cohort
from renalflow.service.formats import MONITOR_FORMAT, STATIC_FORMAT, Field
from renalflow.service.payloads import pack_requests, build_payload_json
from tests.comparison import assert_rows_equal
from tests.ward import NAN, TODAY, YESTERDAY, at


def test_formats_have_expected_field_counts():
    assert len({field.name for field in STATIC_FORMAT}) == 27
    assert len({field.name for field in MONITOR_FORMAT}) == 31


def test_payload_serializes_field_names_defaults_nulls_and_local_times(frame):
    fields = [
        Field("Text", "string", "text", ""),
        Field("When", "time", "moment"),
        Field("Whole", "int", "whole", 0),
        Field("Filled", "float", "amount", 0),
        Field("Open", "float", "amount"),
        Field("Unfed", "float", None),
    ]
    input_df = frame(
        "text string, moment timestamp_ntz, whole int, amount double",
        ('床 "1"\n', at("23:00:00.7"), 7, 61.599999999),
        (None, None, None, NAN),
        (None, None, None, 1e300),
    )
    first, *others = [
        row[0]
        for row in input_df.select(build_payload_json(fields, "+08:00")).collect()
    ]
    assert first == (
        '{"Text":"床 \\"1\\"\\n","When":"2024-03-02 07:00:00","Whole":7,'
        '"Filled":61.6,"Open":61.6,"Unfed":null}'
    )
    assert (
        others
        == ['{"Text":"","When":null,"Whole":0,"Filled":0.0,"Open":null,"Unfed":null}']
        * 2
    )


def test_request_batches_are_bounded_nearly_full_and_preserve_all_items(spark):
    items = spark.range(0, 9000, 1, 6).select(
        when(col("id") < 3, YESTERDAY).otherwise(TODAY).alias("day"),
        expr("string(IF(id < 4000, 0, id)) AS element"),
    )
    requests = pack_requests(items, 50).collect()
    assert (
        len({request.request_id for request in requests}) == len(requests) < 9000 / 45
    )
    assert all(1 <= len(json.loads(r.body)) == r["items"] <= 50 for r in requests)
    assert_rows_equal(
        [(r.day, str(n)) for r in requests for n in json.loads(r.body)], items
    )


def test_session_is_split_only_when_it_exceeds_batch_size(spark):
    session_size_expr = (
        "CASE id WHEN 0 THEN 3000 WHEN 1 THEN 20 WHEN 2 THEN 11 ELSE id % 7 + 1 END"
    )
    items = spark.range(600).selectExpr(
        "id AS hdid", f"explode(sequence(1, {session_size_expr})) AS moment"
    )
    element = to_json(array("hdid", "moment"))
    items = items.withColumns({"day": lit(TODAY), "element": element})
    bodies = [
        json.loads(row.body)
        for row in pack_requests(items.repartition(5), 20).collect()
    ]
    assert_rows_equal(
        [item for body in bodies for item in body], items.select("hdid", "moment")
    )
    assert max(map(len, bodies)) <= 20 and len(bodies) < 1.5 * items.count() / 20
    requests_by_session = defaultdict(set)
    for request_index, body in enumerate(bodies):
        assert body == sorted(body)
        for hdid, _ in body:
            requests_by_session[hdid].add(request_index)
    assert [
        hdid for hdid, requests in requests_by_session.items() if len(requests) > 1
    ] == [0]
