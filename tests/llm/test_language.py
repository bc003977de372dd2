import random
from collections import Counter
from itertools import groupby

import pytest

from renalflow.llm import language
from renalflow.llm.language import fit_profiles, identify_language, keep_known_languages
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    get_executed_plan,
    generate_text,
    table,
)

LABELLED_SCHEMA = "lang string, text string"
RNG = random.Random(1)
TRAINING_ROWS = [
    (lang, generate_text(RNG, 60, lang)) for lang in SYLLABLES for _ in range(40)
]


@pytest.fixture(scope="module")
def profiles(spark):
    edge_case_rows = [(None, "qqq " * 9000), ("north", None), ("silent", "123")]
    return fit_profiles(table(spark, LABELLED_SCHEMA, TRAINING_ROWS + edge_case_rows))


def rank_ngrams(text: str, limit: int) -> list[str]:
    words = (
        f" {''.join(chars)} "
        for is_alpha, chars in groupby(text.lower(), str.isalpha)
        if is_alpha
    )
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def out_of_place_distance(doc_ngrams: list[str], profile: list[str]) -> int:
    return sum(
        abs(profile.index(ngram) - rank) if ngram in profile else 1000
        for rank, ngram in enumerate(doc_ngrams)
    )


def test_distances_match_brute_force(profiles):
    reference_profiles = {
        lang: rank_ngrams(
            " ".join(text for label, text in TRAINING_ROWS if label == lang), 1000
        )
        for lang in SYLLABLES
    }
    rng = random.Random(2)
    for text in [
        "a",
        "Ñ-the 日本",
        *(generate_text(rng, n, lang) for lang in SYLLABLES for n in (1, 1500)),
    ]:
        doc_ngrams = rank_ngrams(text, 300)
        distance, closest_lang = min(
            (out_of_place_distance(doc_ngrams, profile), lang)
            for lang, profile in reference_profiles.items()
        )
        assert profiles.closest(text) == (
            closest_lang,
            pytest.approx(1 - distance / (1000 * len(doc_ngrams))),
        )


def test_identifies_language_of_held_out_sentences(spark, profiles):
    rng = random.Random(3)
    rows = [
        (lang, generate_text(rng, 1, lang)) for lang in SYLLABLES for _ in range(100)
    ]
    predictions_df = identify_language(table(spark, LABELLED_SCHEMA, rows), profiles)
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count()
        == 300
    )
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_prediction_uses_full_text(profiles):
    rng = random.Random(4)
    assert (
        profiles.closest(
            generate_text(rng, 200, "east") + generate_text(rng, 9000, "south")
        )[0]
        == "south"
    )


def test_handles_null_non_alphabetic_and_unknown_language_text(spark, profiles):
    known_rows = [(TRAINING_ROWS[0][1], "mine", 1)] * 2
    non_alpha_rows = [(None, None, None), ("", "mine", 1), ("12 ... 😀", "mine", 1)]
    rows = [*known_rows, *non_alpha_rows, ("καλημέρα κόσμε", "mine", 1)]
    docs_df = table(spark, "text string, score string, found int", rows)
    undetermined_df = identify_language(docs_df, profiles).filter("lang_pred = 'und'")
    assert_rows_equal(
        undetermined_df,
        [(text, 0.0, found, "und") for text, _, found in non_alpha_rows],
    )
    assert_rows_equal(keep_known_languages(docs_df, profiles), known_rows)


def test_breaks_ties_by_language_name(spark):
    identical_profiles = fit_profiles(
        table(spark, LABELLED_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    assert identical_profiles.closest("same text") == ("a", 1.0)


def test_handles_empty_input(spark, profiles):
    assert fit_profiles(table(spark, LABELLED_SCHEMA, [])).closest("text") == (
        "und",
        0.0,
    )
    assert identify_language(documents(spark, []), profiles).collect() == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_profiles(table(spark, LABELLED_SCHEMA, [("a", "x"), ("b", "y")]))
