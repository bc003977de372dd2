"""Test that runs with many requests do not shuffle their payloads. All items are synthetic."""

import json

import pytest
from renalflow.jobs import outbox
from renalflow.service.payloads import pack_requests
from tests.ward import at, rows


def has_shuffle(df) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_packs_items_with_origins_without_shuffle(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    items_df = spark.range(0, 1000, 1, 2).selectExpr(
        "DATE '2024-03-01' + int(id % 3) AS day",
        "string(id) AS element",
        "struct(id) AS origin",
    )
    requests_df = pack_requests(items_df, 7)
    assert not has_shuffle(requests_df)
    requests, packed_ids = requests_df.collect(), []
    for request in requests:
        body = json.loads(request.body)
        assert body == [origin.id for origin in request.origins]
        assert len(body) == request["items"] <= 7
        assert {n % 3 + 1 for n in body} == {request.day.day}
        packed_ids += body
    assert sorted(packed_ids) == list(range(1000))
    assert (
        len({request.request_id for request in requests}) == len(requests) == 2 * 3 * 24
    )
