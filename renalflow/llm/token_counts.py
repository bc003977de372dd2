"""Byte-level BPE token counting, with merges vectorised over flat arrays of pre-tokens."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from renalflow.llm.batches import (
    ChunkCache,
    list_offsets,
    sizes_to_offsets,
    make_batch_udf,
    broadcast_model,
    segment_sums,
    sanitize_text,
)

# Byte lookup tables: ASCII whitespace, and possible first bytes of any UTF-8 whitespace character.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_START_SPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add an `n_tokens` column with the byte-level BPE token count of each `text`.

    Counts match the `tokenizers` library with no tokens added; a special token that appears in the
    text counts as one. Null or empty texts have zero tokens, and texts are not truncated. No
    shuffle is needed: duplicate rows are preserved, and empty input gives empty output. Other
    columns pass through unchanged, including nulls, and an existing `n_tokens` column is
    overwritten. The model is broadcast, so executors do not need the tokenizer file.
    """
    config = json.loads(Path(tokenizer_file).read_text("utf-8"))
    get_counter = broadcast_model(docs.sparkSession, TokenCounter(config))

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    return docs.withColumn(
        "n_tokens", make_batch_udf(count_batch, "long")(sanitize_text("text"))
    )


class MergeTable:
    """The merge rules of a BPE model, stored as arrays for vectorised pair lookups."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
        keys = np.array([*keys, np.iinfo(np.int64).max])
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )
        self._unmergeable = len(pairs)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol count of each sequence in a ragged array after applying all merges.

        Sequences must be non-empty. Each pass merges all occurrences of each sequence's
        lowest-ranked pair and drops sequences with nothing left to merge. Ranks are recomputed only
        for pairs adjacent to a merge.
        """
        counts = lengths.copy()
        seq_ids = np.arange(len(lengths))
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        symbols = symbols.astype(np.int64)
        ranks = self._pair_ranks(symbols, is_last, np.arange(len(symbols)))
        while len(seq_ids):
            starts = sizes_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks < self._unmergeable
            keep_mask = np.repeat(is_active, lengths)
            idx = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[idx], is_last[idx], keep_mask[idx + 1] = (
                self._merged[ranks[idx]],
                is_last[idx + 1],
                False,
            )
            lengths = np.add.reduceat(keep_mask, starts)[is_active]
            seq_ids = seq_ids[is_active]
            counts[seq_ids] = lengths
            idx = np.cumsum(keep_mask)[idx] - 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            changed_idx = np.concatenate([idx[idx > 0] - 1, idx])
            ranks[changed_idx] = self._pair_ranks(symbols, is_last, changed_idx)
        return counts

    def _pair_ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        keys = symbols[idx] << 32 | symbols.take(idx + 1, mode="clip")
        key_idx = np.searchsorted(self._keys, keys)
        is_mergeable = (self._keys[key_idx] == keys) & ~is_last[idx]
        return np.where(is_mergeable, self._ranks[key_idx], self._unmergeable)


class TokenCounter:
    """Counts tokens in batches of texts. Workers reuse one instance and its cache across tasks."""

    def __init__(self, config: dict):
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        self._table = MergeTable(vocabulary, config["model"]["merges"])
        special_tokens = (token["content"] for token in config["added_tokens"])
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._symbol_of = np.zeros(max(map(ord, ByteLevel.alphabet())) + 1, np.int64)
        for character in ByteLevel.alphabet():
            self._symbol_of[ord(character)] = vocabulary[character]
        self._memo = ChunkCache(self._count_chunks)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._specials:
            return self._count_ordinary(texts)
        pattern = "|".join(rf"\Q{special}\E" for special in self._specials)
        segments = pc.split_pattern_regex(texts, pattern)
        return (
            segment_sums(
                self._count_ordinary(segments.flatten()) + 1, list_offsets(segments)
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = _split_word_chunks(texts)
        return segment_sums(self._memo(chunks).to_numpy(), offsets)

    def _count_chunks(self, chunks: list[str]) -> pa.Array:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        chunk_splits = [pre_tokenize(chunk) for chunk in chunks]
        pre_tokens = [pre_token for splits in chunk_splits for pre_token, _ in splits]
        characters = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), np.uint16)
        counts = self._table.surviving_symbols(
            self._symbol_of[characters], _lengths(pre_tokens)
        )
        return pa.array(segment_sums(counts, sizes_to_offsets(_lengths(chunk_splits))))


def _split_word_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts just before the whitespace character that precedes each word.

    No pre-token crosses these boundaries. Returns the chunks as a zero-copy view of the texts, and
    the offsets that delimit each text's chunks.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    raw_bytes = np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[raw_bytes[:-1]] & ~_MAY_START_SPACE[raw_bytes[1:]]
    # Do not treat a text's trailing whitespace as preceding the next text's first word.
    is_boundary[text_offsets - text_offsets[0] - 1] = False
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + text_offsets[0]
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return chunks, np.searchsorted(boundaries, text_offsets)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in 'aaaa'), starting with the first."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


def _lengths(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be counted by array merging"
        )
