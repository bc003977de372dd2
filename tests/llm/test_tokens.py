import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from renalflow.llm.token_counts import (
    MergeTable,
    TokenCounter,
    count_tokens,
    tokenizer_path,
)
from renalflow.llm.token_pieces import WordEncoder, token_pieces
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, get_executed_plan, generate_text, table

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 　́",
    "  ",
    "\n\n",
    "'s",
    "'",
    "aaa",
    "ΟΣ",
]
EDGE_CASE_STRINGS += ["The", "é", "İ", "12", "...", "日本", "😀"]
EDGE_CASE_STRINGS += ["<|endoftext|>", "<|startoftext|>", "<|", "</w>"]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join), min_size=1
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counters():
    tokenizer_config = json.loads(tokenizer_path(BYTE_LEVEL).read_text("utf-8"))
    return TokenCounter(tokenizer_config), load_reference_tokenizer(BYTE_LEVEL)


@pytest.fixture(scope="module")
def encoders():
    return WordEncoder(
        tokenizer_path(WORD_LEVEL).read_text("utf-8")
    ), load_reference_tokenizer(WORD_LEVEL)


def test_merges_lowest_rank_pair_left_to_right_per_sequence():
    vocabulary = {"a": 0, "b": 1, "aa": 2, "ab": 3, "aaaa": 4}
    merges = MergeTable(vocabulary, ["a a", "a b", "aa aa"])
    sequences = ["aaab", "aab", "aaaaa", "a", "ab", "ba"]
    symbols = np.array([vocabulary[symbol] for symbol in "".join(sequences)])
    lengths = np.array([len(sequence) for sequence in sequences])
    assert merges.surviving_symbols(symbols, lengths).tolist() == [2, 2, 2, 1, 1, 2]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS_STRATEGY)
@example(["", "\n\n", "0", "a  <|endoftext|>"])
def test_token_counts_match_reference_tokenizer(counters, texts):
    counter, tokenizer = counters
    counts = counter.count(pa.array(["sliced away", *texts])[1:])
    assert counts.tolist() == [len(encode_token_ids(tokenizer, text)) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS_STRATEGY)
@example(["İİ \u212a1 e\u0301 x<|endoftext|>y <|ENDOFTEXT|> it's"])
@example(["\xa0 p\xa0q"])
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["sliced away", *texts])[1:])
    actual_ids = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual_ids == [encode_token_ids(tokenizer, text) for text in texts]


def test_count_tokens_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "ab" * 20_000,
        generate_text(random.Random(1), 10_000),
    ]
    docs = table(
        spark, "n_tokens string, text string", [("mine", text) for text in texts]
    )
    counts_df = count_tokens(docs, tokenizer_path(BYTE_LEVEL))
    tokenizer = load_reference_tokenizer(BYTE_LEVEL)
    assert_rows_equal(
        counts_df, [(len(encode_token_ids(tokenizer, text)), text) for text in texts]
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_token_pieces_reconstruct_each_document(spark):
    rows = [(1, None), (None, " "), (2, "a " * 7), (3, "a " * 8), (3, "a " * 8)]
    rows.append((4, generate_text(random.Random(2), 300)))
    docs = table(
        spark, "doc_id long, text string, ids int", [(*row, 0) for row in rows]
    )
    tokenizer = load_reference_tokenizer(WORD_LEVEL)
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(tokenizer, text), 1], "<u4")
        for piece_index, piece in enumerate(np.split(ids, range(8, len(ids), 8))):
            expected.append(
                (doc_id, piece_index, 8 * piece_index, len(piece), piece.tobytes())
            )
    assert_rows_equal(token_pieces(docs, tokenizer_path(WORD_LEVEL), 8, 1), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(BYTE_LEVEL)).collect() == []
    )
    assert (
        token_pieces(documents(spark, []), tokenizer_path(WORD_LEVEL), 8, 1).collect()
        == []
    )


def test_rejects_wrong_tokenizer_type(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path(WORD_LEVEL))
    with pytest.raises(ValueError, match="white space"):
        token_pieces(documents(spark, []), tokenizer_path(BYTE_LEVEL), 8, 1)
