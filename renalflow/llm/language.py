"""Language identification by rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). An n-gram is one to three
characters of a lower-cased, space-padded word, packed into a long at 21 bits per character.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from renalflow.llm.batches import (
    map_batches,
    make_row_udf,
    broadcast_model,
    sanitize_text,
)
from renalflow.llm.tables import wrap_row_in_struct

UNDETERMINED = "und"
PROFILE_GRAMS = 1000
DOCUMENT_GRAMS = 300
MAX_LANGUAGES = 250

# Below this score, most of a text's n-grams are missing from even the closest profile.
MIN_SCORE = 0.5

_SPACE = ord(" ")
_WINDOW_CHARS = 1 << 16
_PROFILE_SLICES = 256


class LanguageProfiles:
    """The top n-grams of each language, ranked by frequency."""

    def __init__(self, ngrams: Mapping[str, Sequence[int]], size: int = PROFILE_GRAMS):
        self.languages = sorted(ngrams)
        self._size = size
        self._letters = _letter_table()
        self._grams = np.array(sorted({2**63 - 1}.union(*ngrams.values())))
        # The last row is a sentinel that gives out-of-vocabulary n-grams the maximum distance.
        oov_rank = size + DOCUMENT_GRAMS
        self._ranks = np.full(
            (len(self._grams), len(ngrams)), oov_rank, np.min_scalar_type(oov_rank)
        )
        for column, language in enumerate(self.languages):
            rows = np.searchsorted(self._grams, ngrams[language])
            self._ranks[rows, column] = np.arange(len(rows))

    def closest(self, text: str) -> tuple[str, float]:
        """Return the closest language by out-of-place distance and a score from 0 to 1 (best)."""
        ngrams, counts = count_ngrams(text, self._letters)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:DOCUMENT_GRAMS]]
        rows = np.searchsorted(self._grams, top_ngrams)
        ranks = self._ranks[np.where(self._grams[rows] == top_ngrams, rows, -1)]
        distances = np.minimum(
            np.abs(ranks.T - np.arange(len(top_ngrams))), self._size
        ).sum(axis=1)
        best = distances.argmin()
        return self.languages[best], float(
            1 - distances[best] / (len(top_ngrams) * self._size)
        )


def fit_profiles(
    labelled_docs: DataFrame, size: int = PROFILE_GRAMS
) -> LanguageProfiles:
    """Count n-grams in each full `text` and keep the top `size` for each non-null `lang`.

    Frequency ties are broken by length, then by code point. Counts are pre-aggregated in each task,
    and each language's top n-grams are selected per hash partition before being merged. To bound
    the model size, more than MAX_LANGUAGES labels raise ValueError.
    """
    texts = labelled_docs.where("lang IS NOT NULL")
    texts = texts.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts = map_batches(texts, _tally_grams, "lang string, gram long, n long")
    totals = partial_counts.groupBy("lang", "gram").agg((-F.sum("n")).alias("rarity"))
    salted_window = Window.partitionBy(
        "lang", pmod(xxhash64("gram"), lit(_PROFILE_SLICES))
    )
    rank = row_number().over(salted_window.orderBy("rarity", "gram"))
    candidates = totals.withColumn("place", rank).where(col("place") <= size)
    top_ngrams = F.slice(sort_array(collect_list(struct("rarity", "gram"))), 1, size)
    profiles = dict(
        candidates.groupBy("lang").agg(top_ngrams["gram"]).take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(profiles, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` from 0 to 1, using only `text`.

    Texts that are null or have no letters get 'und' with score 0, as do all texts if `profiles` is
    empty. Texts are never truncated. Distance ties go to the language that sorts first. There is no
    shuffle: duplicate rows are preserved, and empty input gives empty output. Other columns pass
    through, including nulls, and existing columns with an output column's name are overwritten.
    """
    get_profiles = broadcast_model(docs.sparkSession, profiles)

    def predict_language(text: str) -> tuple[str, float]:
        return get_profiles().closest(text)

    prediction = make_row_udf(predict_language, "struct<lang:string, score:double>")(
        sanitize_text("text")
    )
    row = col("row").withField("lang_pred", col("found.lang"))
    row = row.withField("score", col("found.score"))
    return (
        wrap_row_in_struct(docs, prediction.alias("found"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose text has letters and scores at least `min_score` in some language."""
    predictions = identify_language(wrap_row_in_struct(docs, "text"), profiles)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.where(is_known).select("row.*")


def count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, with their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = letter_table[code_points]
    after_letter = np.concatenate([[True], is_letter[:-1]])
    chars = np.where(is_letter, code_points, _SPACE)[is_letter | after_letter]
    partial_counts = [
        np.unique(
            _extract_ngrams(chars[start : start + _WINDOW_CHARS + 2]),
            return_counts=True,
        )
        for start in range(0, len(chars), _WINDOW_CHARS)
    ]
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _extract_ngrams(window: np.ndarray) -> np.ndarray:
    """Return the n-grams that start in the first _WINDOW_CHARS characters."""
    window = window.astype(np.int64)
    unigrams = window[:_WINDOW_CHARS]
    bigrams = window[:-1] << 21 | window[1:]
    trigrams = (bigrams[:-1] << 21 | window[2:])[window[1:-1] != _SPACE]
    return np.concatenate(
        [unigrams[unigrams != _SPACE], bigrams[:_WINDOW_CHARS], trigrams]
    )


def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _tally_grams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for language, texts in batch.to_pandas().groupby("lang")["text"]:
        ngrams, counts = count_ngrams(" ".join(texts), letter_table)
        languages = pa.repeat(language, len(ngrams))
        yield pa.record_batch([languages, ngrams, counts], ["lang", "gram", "n"])
