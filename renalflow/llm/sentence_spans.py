"""Passage-level deduplication: remove sentence spans that occur earlier in the corpus."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, struct, when
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from renalflow.llm.batches import make_row_udf, sanitize_text
from renalflow.llm.tables import wrap_row_in_struct, salted_join, stored
from renalflow.operators.joins import skew_join

# A sentence ends at a full stop, question mark or exclamation mark followed by whitespace, or at
# the end of its line. The match includes trailing whitespace.
_SENTENCE = re.compile(
    r"""(?!\Z) (?: [^.!?\n。！？]++ | [.!?](?!["')\]”’]?\s) )*+
        (?: [.!?。！？]["')\]”’]? )? \s*+""",
    re.VERBOSE,
)

# Sentences with more words than this are split into clauses, each treated as a sentence.
RUN_ON_WORDS = 50
_CLAUSE_WINDOW_RADIUS = 3

_SPAN_KEY = ["high", "low"]
_CLEANED_SCHEMA = "struct<text:string, n_sentences:long, n_removed_sentences:long, n_removed_chars:long>"


@dataclass(frozen=True)
class SpanRule:
    """Settings that determine which sentence spans are compared.

    Every sliding window of size `sentences` is a span. A window with fewer than `min_words` words
    could match by chance, so it is extended to that length, once forwards and once backwards.
    Shorter windows also count if they already contain `enough_words` words, so that passages of
    one or two long sentences are not missed.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 20

    def runs(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the sorted (start, end) sentence indices of all spans, with exclusive ends."""
        offsets = list(accumulate(word_counts, initial=0))
        n_sentences = len(word_counts)
        spans = set()
        for start in range(n_sentences):
            end = bisect_left(offsets, offsets[start] + self.enough_words)
            is_short = end <= min(start + self.sentences - 1, n_sentences)
            if is_short and offsets[end] - offsets[start + 1] < self.enough_words:
                spans.add((start, end))
            if (end := start + self.sentences) > n_sentences:
                continue
            if offsets[end] - offsets[start] >= self.min_words:
                spans.add((start, end))
            else:
                spans.add(
                    (start, bisect_left(offsets, offsets[start] + self.min_words))
                )
                spans.add(
                    (bisect_right(offsets, offsets[end] - self.min_words) - 1, end)
                )
        return sorted(
            (start, end) for start, end in spans if 0 <= start and end <= n_sentences
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from `text` every sentence covered by a span that duplicates an earlier one.

    Occurrences are ordered by `doc_id`, then by position. Spans are compared by 96-bit hashes of
    their whitespace-normalised text. The remaining text is unchanged. `n_sentences`,
    `n_removed_sentences` and `n_removed_chars` are added or overwritten, and other columns pass
    through. In text without sentence punctuation, clauses are treated as sentences.

    Every row is returned, even if all its text is removed. Null texts stay null, empty texts and
    tables stay empty, and texts are not truncated. Rows with the same id are not deduplicated
    against each other. A row with a null id is deduplicated only against itself.
    """

    def get_span_keys(text: str) -> list[tuple[int, int]]:
        return list({key for key, _, _ in _hash_spans(split_sentences(text), rule)})

    def deduplicate_text(
        text: str, duplicate_keys: list[dict] | None
    ) -> tuple[str, int, int, int]:
        sentences = split_sentences(text)
        seen = {(key["high"], key["low"]) for key in duplicate_keys or ()}
        removed = set()
        for key, start, end in _hash_spans(sentences, rule):
            if key in seen:
                removed.update(range(start, end))
            seen.add(key)
        cleaned = text[: len(text) - len(text.lstrip())]
        cleaned += "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        return cleaned, len(sentences), len(removed), len(text) - len(cleaned)

    keys = make_row_udf(get_span_keys, "array<struct<high:long, low:int>>")(
        sanitize_text("text")
    )
    spans = docs.filter("doc_id IS NOT NULL").select("doc_id", keys.alias("keys"))
    spans = stored(spans.select("doc_id", inline("keys")), "spans")
    span_stats = spans.groupBy(_SPAN_KEY).agg(
        F.min("doc_id").alias("first_doc_id"), count("*").alias("n_rows")
    )
    shared_spans = stored(span_stats.filter("n_rows > 1"), "shared-spans")
    dup_spans = salted_join(spans, shared_spans, _SPAN_KEY, "doc_id").filter(
        "doc_id > first_doc_id"
    )
    dups_by_doc = dup_spans.groupBy("doc_id").agg(
        collect_set(struct(_SPAN_KEY)).alias("repeats")
    )

    joined = skew_join(
        wrap_row_in_struct(docs, "doc_id"),
        stored(dups_by_doc, "repeats"),
        ["doc_id"],
        "left",
    )
    result = make_row_udf(deduplicate_text, _CLEANED_SCHEMA)(
        sanitize_text("row.text"), "repeats"
    )
    row = col("row").withField(
        "text", when(col("row.text").isNotNull(), col("new.text"))
    )
    for name in ("n_sentences", "n_removed_sentences", "n_removed_chars"):
        row = row.withField(name, col("new")[name])
    return (
        joined.select("row", result.alias("new"))
        .select(row.alias("row"))
        .select("row.*")
    )


def split_sentences(text: str) -> list[str]:
    """Split `text` into sentences that concatenate to `text` without its leading whitespace."""
    return [
        part
        for sentence in _SENTENCE.findall(text.lstrip())
        for part in _split_clauses(sentence)
    ]


def _split_clauses(sentence: str) -> list[str]:
    """Split a run-on sentence before each word whose hash is a local minimum.

    This is content-defined chunking: boundaries depend only on nearby words, so an unpunctuated
    passage splits into the same clauses wherever it appears.
    """
    if (
        len(sentence) <= 2 * RUN_ON_WORDS
        or len(words := sentence.split()) <= RUN_ON_WORDS
    ):
        return [sentence]
    hashes = [xxh3_64_intdigest(word.encode()) for word in words]
    starts = [word.start() for word in re.finditer(r"\S+", sentence)]
    boundaries = [
        starts[i]
        for i in range(_CLAUSE_WINDOW_RADIUS, len(words) - _CLAUSE_WINDOW_RADIUS)
        if hashes[i]
        == min(hashes[i - _CLAUSE_WINDOW_RADIUS : i + _CLAUSE_WINDOW_RADIUS + 1])
    ]
    return [
        sentence[start:end] for start, end in pairwise([0, *boundaries, len(sentence)])
    ]


def _hash_spans(
    sentences: list[str], rule: SpanRule
) -> Iterator[tuple[tuple[int, int], int, int]]:
    words = [sentence.split() for sentence in sentences]
    normalised = [" ".join(sentence).encode() for sentence in words]
    for start, end in rule.runs(list(map(len, words))):
        digest = xxh3_128_intdigest(b" ".join(normalised[start:end]))
        yield ((digest >> 64) - 2**63, (digest & 0xFFFFFFFF) - 2**31), start, end
