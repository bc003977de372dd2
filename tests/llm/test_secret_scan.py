"""All credentials in this file are fake test values."""

import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from renalflow.llm.guess_cost import (
    COMMON_WORDS,
    SEGMENT_JOIN_COST,
    MAX_COST,
    brute_force_cost,
    min_cost_segmentation,
    guess_cost,
    matches_by_end,
)
from renalflow.llm.secret_scan import (
    find_secrets,
    frequent_words,
    redact_secrets,
    find_secrets_in_text,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, get_executed_plan, table

WORD_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
FAKE_HEX_SECRET = "0a1b2c3d4e5f60718293a4b5c6d7"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def base_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_segments_value_by_pattern():
    value = "Dr4gon1987-04-23zxcvbn#Q%ababababab"
    segments = [
        (s.pattern, value[s.start : s.end])
        for s in min_cost_segmentation(value, WORD_RANKS)
    ]
    assert segments == [
        ("word", "Dr4gon"),
        ("date", "1987-04-23"),
        ("walk", "zxcvbn"),
        ("brute force", "#Q%"),
        ("repeat", "ababababab"),
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["pass", "Key", "1999", "qwe", "aa", "7", "Z", "é"]), max_size=5
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)
    pattern_matches = [
        match for matches in matches_by_end(value, WORD_RANKS) for match in matches
    ]

    @cache
    def min_cost_from(start: int) -> float:
        candidates = [
            (match.end, match.cost) for match in pattern_matches if match.start == start
        ]
        for end in range(start + 1, len(value) + 1):
            candidates.append((end, brute_force_cost(value[start:end])))
        return min(
            (cost + SEGMENT_JOIN_COST + min_cost_from(end) for end, cost in candidates),
            default=0,
        )

    assert guess_cost(value, WORD_RANKS) == pytest.approx(
        max(min_cost_from(0) - SEGMENT_JOIN_COST, 0)
    )


def test_long_value_has_low_cost_only_if_entirely_predictable():
    random_suffix = random.Random(0).randbytes(500_000).hex()
    assert guess_cost("ab" * 5000, WORD_RANKS) < 8
    assert guess_cost("ab" * 5000 + random_suffix, WORD_RANKS) == MAX_COST


@pytest.mark.parametrize(
    "text, values",
    [
        ("pwd: k#9Vz!q2Lm", ["k#9Vz!q2Lm"]),
        ("The password is Xk39!vmQz.", ["Xk39!vmQz"]),
        ('"passphrase" => "vq zr 83 kk wp"', ["vq zr 83 kk wp"]),
        ("postgres://app:r7Gq2xWv9@db.example/x", ["r7Gq2xWv9"]),
        ("Authorization: Bearer mF9xQ2vLp7Rz", ["mF9xQ2vLp7Rz"]),
        ("password = changeme, token: xxxxxxxxxxxxxxxxxxxx, pwd=Qwerty123456", []),
        ("compass: k#9Vz!q2Lm", []),
    ],
)
def test_flags_only_hard_to_guess_values_as_credentials(text, values):
    credentials = [
        s for s in find_secrets_in_text(text, WORD_RANKS, 8) if s.kind == "credential"
    ]
    assert [text[secret.start : secret.end] for secret in credentials] == values


def test_base_spans_match_reference_regex_search(spark):
    rng = random.Random(1)
    parts = ["token", "API_KEY", "paſſword", "=", ":", " ", '"', "abc", "😀", "\n"]
    parts += [
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:23],
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:19],
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(400)]
    texts += [
        "token=token: abcdefg",
        "x " * 500_000 + FAKE_HEX_SECRET,
        "a" * 2_000_000,
        "",
        None,
    ]
    for row in (
        find_secrets(documents(spark, texts)).select("doc_id", "secrets").collect()
    ):
        actual_spans = [
            tuple(secret[:3]) for secret in row.secrets if secret.kind != "credential"
        ]
        assert actual_spans == base_spans(texts[row.doc_id] or "")


def test_frequent_corpus_words_are_not_flagged(spark):
    docs = documents(
        spark, ["The password is unforgettable.", "Unforgettable, the 42 ...", None]
    )
    words = frequent_words(docs, 3)
    assert words == ["the", "unforgettable", "is"]
    assert find_secrets(docs).filter("size(secrets) > 0").count() == 1
    assert find_secrets(docs, words).filter("size(secrets) > 0").count() == 0


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    secret_row = (
        None,
        f'é token = "{FAKE_HEX_SECRET}" and {FAKE_AWS_ACCESS_KEY}.',
        "mine",
    )
    docs = table(
        spark,
        "doc_id long, text string, secrets string",
        [secret_row, secret_row, (2, None, None)],
    )
    redacted_df = redact_secrets(docs)
    redacted_row = (None, 'é token = "[REDACTED]" and [REDACTED].', "mine")
    assert_rows_equal(redacted_df, [redacted_row, redacted_row, (2, None, None)])
    assert [row.secrets for row in find_secrets(redacted_df).collect()] == [[], [], []]
    assert "Exchange" not in get_executed_plan(redacted_df)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert find_secrets(docs, frequent_words(docs)).collect() == []
