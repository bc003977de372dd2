"""Test reply parsing against a pure Python reference implementation."""

import json
import math
import random
import re

import numpy as np
import pytest

from renalflow.jobs import reply_import
from renalflow.jobs.predictions import predictions_table
from renalflow.sources.schemas import SCHEMAS
from renalflow.sources.versioned_table import VersionedTable
from renalflow.streaming.deliveries import Schedule
from renalflow.streaming.ingest import ingest_replies, stream_reply_import
from tests.comparison import assert_rows_equal, run_sql
from tests.stops import stop_at
from tests.ward import make_answer, at, append_table_file, rows, write_ward

SCORE_MAPS = ("predict", "probability", "threshold")
UNREADABLE = object()
VALID_ANSWER_JSON = json.dumps(make_answer("A"))
SCORE_MAPS_JSON = '"predict":{"0":1},"probability":{"0":0.1},"threshold":{"0":5e-1}'

# Synthetic reply bodies, each malformed or unusual in one way.
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        " [ ] ",
        "{}",
        "3",
        '"[]"',
        "<html>",
        "[1]",
        "[null]",
        "[[]]",
        "[{}]",
    ),
    *(
        f"[{VALID_ANSWER_JSON}]{suffix}"
        for suffix in ("", "\n", " x", "]", ",[]", ',["end"]]', ',"end')
    ),
    *(
        f"[{VALID_ANSWER_JSON}{suffix}"
        for suffix in ("", ",]", ",NaN]", ",01]", ",'a']", ',"a\nb"]', ",null]", ",7]")
    ),
    f"[{VALID_ANSWER_JSON},{VALID_ANSWER_JSON}]",
    json.dumps([VALID_ANSWER_JSON]),
    json.dumps(
        [make_answer("A") | make_answer("") | make_answer('病 "\\\U0001f600')], indent=2
    ),
    json.dumps([{"A": None}, make_answer("B")]),
    json.dumps(
        [{"A": {"prediction": None}}, {"B": {}}, {"C": 1}, {"D": {"prediction": [1]}}]
    ),
    json.dumps(
        [{"A": {"prediction": json.dumps(make_answer("A")["A"]["prediction"])}}]
    ),
    *(
        json.dumps([make_answer("A", **maps), make_answer("B")])
        for maps in (
            *(
                {"model": model}
                for model in (None, {}, [], "x", {"0": None}, {"0": 5}, {"1": "b"})
            ),
            *(
                {"predict": scores}
                for scores in (None, {}, [1], 1, {"0": 1, "9": "word"})
            ),
            *(
                {"probability": {"0": v}}
                for v in (None, True, [1], {}, "", "NaN", " 1", "0.25", "1e-3")
            ),
            *(
                {"threshold": {"0": v}}
                for v in (1e-7, -2, -0.0, 3e38, 4e38, 10**30, 1e-60, "1e39")
            ),
            {"model": {}, "predict": None},
            {"model": {}, "predict": 3},
            {"extra": [1, {"model": 2}]},
        )
    ),
    '[{"A":{"Prediction":{"MODEL":{"0":"a"},%s}}}]' % SCORE_MAPS_JSON,
    '[{"A":{"prediction":{"model":{"0":"a"},"Model":{"0":"b"},%s}}}]' % SCORE_MAPS_JSON,
    '[{"A":{"prediction":{"Model":{"0":"a"},"\\u006dodel":{"0":"b"},%s}}}]'
    % SCORE_MAPS_JSON,
    '[{"A":{"prediction":{"model":{"0":1,"0":"b"},%s,"predict":{"0":"x","0":0}}}}]'
    % SCORE_MAPS_JSON,
    '[{"A":null,"B":{"prediction":{"model":{}}},"A":{"prediction":{"model":{"0":"a"},%s}}}]'
    % SCORE_MAPS_JSON,
    '[{"A":{"prediction":{"model":{"0":"a"},%s},"prediction":null}}]' % SCORE_MAPS_JSON,
    '[{"A":{"prediction":{"model":{"0":"a"},%s,"predict":{"0":1e999}}}}]'
    % SCORE_MAPS_JSON,
]


def generate_fuzzed_bodies(count: int) -> list[str]:
    """Generate synthetic bodies by randomly mutating a few characters of a valid reply."""
    rng = random.Random(0)
    maps = {name: {"0": 0.25, "1": 10} for name in SCORE_MAPS} | {
        "model": {"0": "a", "1": "b"}
    }
    valid_body = json.dumps([make_answer("A", **maps), make_answer("B")])
    bodies = [
        valid_body,
        valid_body.replace('"1"', '"0"'),
        valid_body.replace('"0": 0.25, "1"', '"1": 0.25, "0"'),
    ]
    for _ in range(count):
        chars = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]",: \t\x0c\\01.eEP-']
            )
        bodies.append("".join(chars))
    return bodies


def make_reply_rows(bodies: list, first_id: int = 0) -> list[dict]:
    replies = [
        (job, at("01:00"), 200, body)
        for body in bodies
        for job in ("cohort", "monitor")
    ]
    records = ((reply_id, *reply) for reply_id, reply in enumerate(replies, first_id))
    return rows("id job received_at http_status body", *records)


@pytest.fixture(scope="module", params=["odd_replies", "messy_tables", "sample_tables"])
def tables(request, tmp_path_factory) -> str:
    if request.param == "odd_replies":
        return write_ward(
            tmp_path_factory.mktemp("odd"),
            {
                "service_replies": make_reply_rows(
                    EDGE_CASE_BODIES + generate_fuzzed_bodies(1500)
                )
            },
        )
    return request.getfixturevalue(request.param)


def get_recorded_replies(tables: str, *jobs: str) -> list[dict]:
    """Return all replies, or only 2xx replies for the given jobs, with the parsed body in `value`."""

    def parse_body(body):
        try:
            return json.loads(
                body, parse_int=lambda text: float(int(text)), parse_constant=int
            )
        except (TypeError, ValueError):
            return UNREADABLE

    return [
        reply | {"value": parse_body(reply["body"])}
        for reply in run_sql(tables, "FROM service_replies").to_pylist()
        if not jobs
        or (reply["job"] in jobs and 200 <= (reply["http_status"] or 0) < 300)
    ]


def as_dict(value) -> dict:
    return value if isinstance(value, dict) else {}


def answers(value, lenient: bool):
    """Yield (array position, subject, prediction fields) for each subject in a parsed reply."""

    def get_fields(value) -> dict:
        return {
            name.lower() if lenient else name: v for name, v in as_dict(value).items()
        }

    for pos, element in enumerate(value if isinstance(value, list) else []):
        for subject, content in as_dict(element).items():
            yield pos, subject, get_fields(get_fields(content).get("prediction"))


def number(value, lenient: bool) -> float | None:
    if (
        lenient
        and isinstance(value, str)
        and re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", value)
    ):
        return float(value)
    return value if isinstance(value, float) else None


def extract_expected_predictions(value, lenient: bool):
    """Yield each prediction's position, subject, index, category, three scores and error code."""
    for pos, subject, maps in answers(value, lenient):
        for index, name in as_dict(maps.get("model")).items():
            score_maps = [as_dict(maps.get(key)) for key in SCORE_MAPS]
            scores = [number(score_map.get(index), lenient) for score_map in score_maps]
            error_code = None
            if any(index not in score_map for score_map in score_maps):
                error_code = "missing"
            elif any(
                m[index] is not None and s is None for m, s in zip(score_maps, scores)
            ):
                error_code = "not_number"
            yield pos, subject, index, (
                name if isinstance(name, str) else None
            ), *scores, error_code


def is_valid_reply(value, lenient: bool) -> bool:
    def is_valid_score(score) -> bool:
        parsed = number(score, lenient)
        return score is None or (
            parsed is not None and math.fabs(parsed) < 3.4028235e38
        )

    def is_valid_prediction(maps: dict) -> bool:
        models = maps.get("model")
        score_maps = [{} if maps.get(key) is None else maps[key] for key in SCORE_MAPS]
        return (
            all(isinstance(m, dict) for m in [models, *score_maps])
            and all(name is None or isinstance(name, str) for name in models.values())
            and all(
                models.keys() <= m.keys() and all(map(is_valid_score, m.values()))
                for m in score_maps
            )
        )

    is_object_array = isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )
    return is_object_array and all(
        is_valid_prediction(maps) for *_, maps in answers(value, lenient)
    )


def as_text(score: float | None) -> str | None:
    return (
        None
        if score is None
        else np.format_float_positional(float(np.float32(score)), trim="-")
    )


@pytest.mark.parametrize("job", ["cohort", "monitor"])
def test_import_stores_valid_replies_and_logs_rejections(spark, tables, target, job):
    lenient = job == "cohort"
    replies = get_recorded_replies(tables, job)
    valid_replies = [
        reply for reply in replies if is_valid_reply(reply["value"], lenient)
    ]
    expected = [
        (reply["id"], subject, category, *map(as_text, scores), reply["received_at"])
        for reply in valid_replies
        for _, subject, _, category, *scores, _ in extract_expected_predictions(
            reply["value"], lenient
        )
    ]
    assert expected
    assert_rows_equal(reply_import.import_replies(spark, tables, target, job), expected)
    log_df = reply_import.import_log(spark, target, job).read()
    rejected_df = log_df.filter(
        "outcome = 'unreadable' OR outcome = 'refused' AND reason IS NOT NULL"
    )
    non_null_reply_ids = {
        (reply["id"],) for reply in replies if reply["value"] is not None
    }
    assert_rows_equal(
        rejected_df.select("reply_id"),
        non_null_reply_ids - {(reply["id"],) for reply in valid_replies},
    )


def test_salvage_keeps_every_usable_prediction(spark, tables, target):
    replies = get_recorded_replies(tables, "cohort", "monitor")
    expected = [
        (reply["id"], *prediction[:3], reply["job"], *prediction[3:])
        for reply in replies
        for prediction in extract_expected_predictions(reply["value"], lenient=True)
    ]
    assert_rows_equal(reply_import.reply_salvage(spark, tables, target), expected)
    quarantine = VersionedTable(
        spark, f"{target}/unreadable_replies", SCHEMAS["service_replies"]
    )
    malformed = [
        (r["id"], r["body"]) for r in replies if not isinstance(r["value"], list | None)
    ]
    assert_rows_equal(quarantine.read().select("id", "body"), malformed)


def test_stream_writes_subject_to_job_specific_id_column(spark, tables):
    expected = [
        (
            reply["id"],
            *((subject, None) if reply["job"] == "cohort" else (None, subject)),
            *values,
            reply["received_at"],
        )
        for reply in get_recorded_replies(tables, "cohort", "monitor")
        for _, subject, _, *values, _ in extract_expected_predictions(
            reply["value"], lenient=False
        )
    ]
    assert_rows_equal(stream_reply_import(spark, tables), expected)


def test_outcome_log_classifies_every_call(spark, tables):
    def classify_reply(reply: dict) -> tuple[str, int]:
        if reply["http_status"] is None:
            return "no_answer", 0
        if not 200 <= reply["http_status"] < 300:
            return "http_error", 0
        if reply["job"] == "static":
            return "accepted", 0
        if reply["value"] in (None, []):
            return "empty", 0
        if isinstance(reply["value"], list):
            return "answered", len(reply["value"])
        return "unreadable", 0

    expected = [
        (r["id"], r["job"], r["received_at"], *classify_reply(r))
        for r in get_recorded_replies(tables)
    ]
    assert_rows_equal(reply_import.reply_outcome_log(spark, tables), expected)


def test_incremental_import_is_exactly_once_across_restarts(spark, tmp_path, target):
    source = write_ward(
        tmp_path / "source",
        {"service_replies": make_reply_rows([f"[{VALID_ANSWER_JSON}]"])},
    )
    with stop_at(f"{target}/cohort/imported_replies"):
        reply_import.cohort_reply_import(spark, source, target)
    append_table_file(
        source,
        "service_replies",
        make_reply_rows([f"[{VALID_ANSWER_JSON}]"], first_id=10),
    )
    assert_rows_equal(
        reply_import.cohort_reply_import(spark, source, target).select("reply_id"),
        [(10,)],
    )
    assert reply_import.cohort_reply_import(spark, source, target).isEmpty()
    reply_import.monitor_reply_import(spark, source, target)
    stored_df = (
        predictions_table(spark, target).read().select("patientid", "patientuuid")
    )
    assert_rows_equal(stored_df, [("A", None), (None, "A")] * 2)


def test_reply_stream_resumes_and_records_failures(spark, tmp_path, target):
    source = write_ward(
        tmp_path / "source",
        {"service_replies": make_reply_rows([f"[{VALID_ANSWER_JSON}]", "[{"])},
    )
    append_table_file(
        source,
        "service_replies",
        make_reply_rows([f"[{VALID_ANSWER_JSON}]"], first_id=10),
    )
    single_file_schedule = Schedule(files_per_delivery=1)
    with stop_at(target, write=2):
        ingest_replies(spark, source, target, single_file_schedule)
    result = ingest_replies(spark, source, target, single_file_schedule)
    assert_rows_equal(
        result.stored.read().select("reply_id"), [(0,), (1,), (10,), (11,)]
    )
    failures = result.set_aside.read().select("reply_id", "outcome")
    assert_rows_equal(failures, [(2, "unreadable"), (3, "unreadable")])
