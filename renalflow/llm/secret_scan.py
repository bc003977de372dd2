"""Secret detection and redaction using fixed patterns and password strength estimation."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, desc, transform, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from renalflow.llm.batches import map_batches, make_batch_udf, sanitize_text
from renalflow.llm.guess_cost import COMMON_WORDS, WORD_LENGTHS, guess_cost
from renalflow.llm.tables import stored

# Maps each kind to a regex whose last group is the secret value, and that value's minimum length.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}

# Contexts that mark a value as a credential. Exactly one group matches, and it captures the value.
CREDENTIAL_CONTEXT = r"""(?ix)
    (?: (?: pass(?:word|wd|phrase|code) | (?<![a-z])pass | pwd | secret | token | credentials?
          | (?:api|access|auth|private|secret)[_-]?key ) ["']? \x20* (?: => | := | [:=] )
      | pass(?:word|phrase|code) \x20 is :? \x20
      | bearer \x20 )
    \x20* (?: "([^"\n]+)" | '([^'\n]+)' | ([^\s"',;]*[^\s"',;.]) )
  | :// [^\s/:@]+ : ([^\s/@]+) @
"""

KINDS = (*BASE_PATTERNS, "credential")
MIN_GUESS_COST = 8.0
DICTIONARY_WORDS = 30_000
RAREST_WORD = 1_000_000
REDACTION = "[REDACTED]"

# Fast prefilter: every match of the patterns above contains one of these alternatives.
_PREFILTER_PATTERN = (
    r"(?i:pass|pwd|secret|token|credential|key|bearer)|AKIA|[0-9a-f]{24}|://[^\s/]*@"
)
_SECRETS_SCHEMA = "array<struct<kind:string, start:long, end:long, value_start:long, guess_cost:double>>"


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    guess_cost: float | None = None


def find_secrets(
    docs: DataFrame, wordlist: Sequence[str] = (), min_cost: float = MIN_GUESS_COST
) -> DataFrame:
    """Add a `secrets` column of the spans detected in `text`, sorted by start, then KINDS order.

    Matches of BASE_PATTERNS are always reported. In addition, each value in a credential context is
    scored by its minimum-cost segmentation and reported as 'credential', with its `guess_cost`, if
    it needs at least 10^`min_cost` guesses. This detects real passwords whatever characters they
    use, but skips prose and placeholders. `wordlist` is the attacker's dictionary, in rank order.

    Offsets are in code points, ends are exclusive, and a span's value runs from `value_start` to
    `end`. Null or empty texts have no spans, and texts are not truncated. No shuffle is needed:
    duplicate rows are preserved, and empty input gives empty output. Other columns pass through
    unchanged, including nulls, and an existing `secrets` column is overwritten.
    """
    scan = _build_scanner(docs, wordlist, min_cost)
    secrets_type = to_arrow_type(DataType.fromDDL(_SECRETS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts), secrets_type)

    return docs.withColumn(
        "secrets", make_batch_udf(scan_batch, _SECRETS_SCHEMA)(sanitize_text("text"))
    )


def redact_secrets(
    docs: DataFrame, wordlist: Sequence[str] = (), min_cost: float = MIN_GUESS_COST
) -> DataFrame:
    """Redact every value in `text` that `find_secrets` reports. Null texts stay null."""
    scan = _build_scanner(docs, wordlist, min_cost)

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_redact_text, texts.to_pylist(), scan(texts)), pa.string())

    redacted_text = make_batch_udf(redact_batch, "string")(sanitize_text("text"))
    return docs.withColumn("text", when(col("text").isNotNull(), redacted_text))


def frequent_words(docs: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """Return up to `limit` of the most frequent alphabetic words in the corpus, lowercased.

    Words with a frequency below 1 / RAREST_WORD are unlikely to be in an attacker's dictionary and
    are dropped, so at most RAREST_WORD words are sorted.
    """
    partial_counts = map_batches(
        docs.select(sanitize_text("text")), _tally_words, "word string, n long"
    )
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "words"
    )
    total_words = word_counts.agg(F.sum("n")).first()[0] or 0
    frequent = word_counts.where(col("n") >= total_words / RAREST_WORD)
    return [row.word for row in frequent.orderBy(desc("n"), "word").take(limit)]


def format_spans(secrets: Column) -> Column:
    """Format the spans as comma-separated `kind:start:end` entries."""
    entries = transform(
        secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def find_secrets_in_text(
    text: str, ranks: Mapping[str, int], min_cost: float
) -> list[Secret]:
    def iter_matches(pattern: str) -> Iterator[tuple[int, int, int]]:
        for match in re.finditer(pattern, text, re.ASCII):
            yield match.start(), *match.span(match.lastindex)

    secrets = [
        Secret(kind, start, end, value_start)
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for start, value_start, end in iter_matches(pattern)
        if end - value_start >= min_length
    ]
    for _, start, end in iter_matches(CREDENTIAL_CONTEXT):
        if (cost := guess_cost(text[start:end], ranks)) >= min_cost:
            secrets.append(Secret("credential", start, end, start, cost))
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _build_scanner(docs: DataFrame, wordlist: Sequence[str], min_cost: float):
    unique_words = dict.fromkeys([*COMMON_WORDS, *wordlist])
    ranks = docs.sparkSession.sparkContext.broadcast(
        {w: n for n, w in enumerate(unique_words, 1)}
    )

    def scan(texts: pa.Array) -> list[list[Secret]]:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return [
            (
                find_secrets_in_text(text.as_py(), ranks.value, min_cost)
                if is_candidate
                else []
            )
            for text, is_candidate in zip(texts, candidate_mask)
        ]

    return scan


def _redact_text(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], REDACTION]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _tally_words(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    tokens, counts = (
        pc.ascii_split_whitespace(batch[0]).flatten().value_counts().flatten()
    )
    words = pc.utf8_lower(pc.ascii_trim(tokens, ".,;:!?\"'()"))
    is_valid = pc.match_substring_regex(
        words, rf"^\pL{{{WORD_LENGTHS[0]},{WORD_LENGTHS[-1]}}}$"
    )
    word_counts = pa.table({"word": words, "n": counts}).filter(is_valid)
    totals = word_counts.group_by("word", use_threads=False).aggregate([("n", "sum")])
    return totals.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()
