"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from renalflow.llm.batches import (
    ChunkCache,
    list_offsets,
    sizes_to_offsets,
    make_batch_udf,
    broadcast_model,
    sanitize_text,
)


def token_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id` and split into pieces of at most `max_tokens`.

    Output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `ids` (packed little-endian uint32). Only a document's last piece can be short.
    Null or empty text yields just the EOS id. Duplicate rows yield duplicate pieces, a null
    `doc_id` stays null, and empty input yields no pieces. Other columns are ignored.

    The tokenizer must discard whitespace, so that each distinct word needs encoding only once.
    It is broadcast, so executors do not need a copy of the tokenizer file.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    get_encoder = broadcast_model(
        docs.sparkSession, WordEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    eos_bytes = eos_id.to_bytes(4, "little")
    piece_bytes = 4 * max_tokens

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        encoded_docs = (
            ids[start:stop].tobytes() + eos_bytes for start, stop in pairwise(offsets)
        )
        pieces = [
            [doc[i : i + piece_bytes] for i in range(0, len(doc), piece_bytes)]
            for doc in encoded_docs
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces_col = make_batch_udf(tokenize_and_split, "array<binary>")(
        sanitize_text("text")
    ).alias("pieces")
    pieces_df = docs.select("doc_id", pieces_col).select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    )
    return pieces_df.select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


class WordEncoder:
    """Encodes text batches word by word. Workers reuse one instance and its cache across tasks."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sample_texts = "one two", " one \t\n two\r", "one", "two"
        plain_ids, spaced_ids, first_ids, second_ids = map(self._ids_of, sample_texts)
        if not plain_ids == spaced_ids == first_ids + second_ids:
            raise ValueError("the tokenizer must drop the white space between words")
        self._is_byte_level = "ByteLevel" in repr(self._tokenizer.pre_tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._sizes[[*vocabulary.values()]] = [
            len(t.removesuffix(word_suffix)) for t in vocabulary
        ]
        self._steady: dict[str, bool] = {}
        self._memo = ChunkCache(self._encode_words, step_bytes=2048)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = pc.ascii_split_whitespace(texts)
        ids = self._memo(words.flatten())
        return (
            ids.flatten().to_numpy().astype("<u4"),
            list_offsets(ids)[list_offsets(words)],
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words, joining them into one text for speed if word boundaries are recoverable.

        A byte-level tokenizer represents every input byte. If normalization preserves the byte
        length of each character and of the whole text, byte offsets map tokens back to words.
        """
        text = " ".join(words)
        if (
            self._is_byte_level
            and text.split() == words
            and all(map(self._keeps_size, set(text)))
        ):
            ids = np.array(self._ids_of(text), np.uint32)
            token_offsets = sizes_to_offsets(self._sizes[ids])
            word_offsets = sizes_to_offsets([*map(len, text.encode().split())])
            if token_offsets[-1] == word_offsets[-1]:
                return pa.ListArray.from_arrays(
                    np.searchsorted(token_offsets, word_offsets), ids
                )
        return pa.array(map(self._ids_of, words), pa.list_(pa.uint32()))

    def _keeps_size(self, character: str) -> bool:
        if character not in self._steady:
            normalizer = self._tokenizer.normalizer
            normalized = (
                normalizer.normalize_str(character) if normalizer else character
            )
            self._steady[character] = len(normalized.encode()) == len(
                character.encode()
            )
        return self._steady[character]

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
