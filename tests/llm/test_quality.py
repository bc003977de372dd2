import random
from collections import Counter

import pytest

from renalflow.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
    quality_signals,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, get_executed_plan, generate_text, table, words

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def base_counts(text: str | None) -> tuple[int, ...]:
    text_bytes = (text or "").encode()
    tokens = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_chars, num_symbols = len(b"".join(tokens).decode()), sum(
        byte in b"#*$%&|<>" for byte in text_bytes
    )
    return (
        len(tokens),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\x0b",
        "é😀 ",
        "\xa0",
        " ",
        "#|",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)]
    texts += [None, "a a a", "a a a a", generate_text(rng, 10_000), "x" * 300_000]
    signals_df = quality_signals(documents(spark, texts))
    expected = [(doc_id, *base_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(signals_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    assert "Python" not in get_executed_plan(
        signals_df
    ) and "Exchange" not in get_executed_plan(signals_df)


def test_label_model_recovers_accuracies_without_labels():
    rng, pattern_counts = random.Random(2), Counter()
    accuracy_on_good = (0.95, 0.9, 0.8, 0.7, 0.55)
    accuracy_on_bad = (0.7, 0.9, 0.85, 0.6, 0.5)
    for _ in range(30_000):
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


@pytest.mark.parametrize("junk_of_each_kind", [0, 15])
def test_rejects_junk_and_keeps_clean_documents_with_one_bad_vote(
    spark, junk_of_each_kind
):
    rng = random.Random(3)
    clean_texts = [
        generate_text(rng, 15) + "\nRefrain." * (5 if n < 10 else 0) for n in range(200)
    ]
    # Synthetic junk: symbol-heavy text, navigation menus and all-caps text.
    junk_texts = [
        formatter(words(rng, 100))
        for formatter in (
            "### ".join,
            " | ".join,
            lambda tokens: "!! ".join(tokens).upper(),
        )
        for _ in range(junk_of_each_kind)
    ]
    rows = sorted(score_quality(documents(spark, clean_texts + junk_texts)).collect())
    assert [row.kept for row in rows] == [True] * len(clean_texts) + [False] * len(
        junk_texts
    )
    assert all(BAD in row.votes for row in rows[:10])


def test_base_filter_thresholds_and_edge_cases(spark):
    def make_text(num_distinct: int, num_repeated: int = 0) -> str:
        return " ".join([*map(str, range(num_distinct)), *["x"] * num_repeated])

    rows = [
        (1, make_text(49)),
        (2, make_text(50)),
        (3, make_text(30, 30)),
        (4, make_text(30, 31)),
        (4, make_text(30, 31)),
    ]
    rows += [(None, None), (5, "")]
    docs_df = table(
        spark, "doc_id long, text string, votes int", [(*row, 0) for row in rows]
    )
    scored_df = score_quality(docs_df)
    assert_rows_equal(
        scored_df.select("doc_id", "base_failed"),
        [(doc_id, doc_id not in (2, 3)) for doc_id, _ in rows],
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_handles_empty_input(spark):
    assert score_quality(documents(spark, [])).collect() == []
