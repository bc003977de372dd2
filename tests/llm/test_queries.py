"""Check each query on the sample tables against independently computed expected results."""

import hashlib
import html
import re
import zlib
from collections import Counter
from math import ceil

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from renalflow.definitions import get_query_sql
from renalflow.llm import queries
from tests.comparison import assert_rows_equal
from tests.llm.test_jaccard_join import (
    brute_force_jaccard_join as linked_by_brute_force,
)
from tests.llm.test_packing import group_and_check_sequences
from tests.llm.test_quality import BASE_METRIC_COLUMNS, base_counts
from tests.llm.test_secret_scan import base_spans
from tests.llm.test_tokens import (
    BYTE_LEVEL,
    WORD_LEVEL,
    encode_token_ids,
    load_reference_tokenizer,
)


@pytest.fixture(scope="module")
def docs(sample_tables) -> list[dict]:
    rows = (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [row["doc_id"] for row in rows] == list(range(len(rows)))
    return rows


@pytest.fixture(scope="module")
def texts(docs) -> list[str]:
    return [doc["text"] for doc in docs]


def test_document_secrets(spark, sample_tables, texts):
    expected = []
    for doc_id, spans in enumerate(map(base_spans, texts)):
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [serialised_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    actual = queries.document_secrets(spark, sample_tables).collect()
    assert_rows_equal([row[:5] for row in actual], expected)
    assert all(("credential" in row.spans) == (row.n_assign > 0) for row in actual)


def test_page_main_text(spark, sample_tables):
    expected = []
    for page in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_main_text(spark, sample_tables), expected)


def test_source_mix(spark, sample_tables, docs):
    rows = sorted(queries.source_mix(spark, sample_tables).collect())
    assert [row.size for row in rows] == [
        len(doc["text"].encode().split()) for doc in docs
    ]
    targets = {}
    sampled_words = Counter()
    variance = Counter()
    for doc, row in zip(docs, rows):
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
        fraction = row.target / row.source_size % 1
        targets[doc["source"]] = row.target
        sampled_words[doc["source"]] += row.taken
        variance[doc["source"]] += fraction * (1 - fraction) * row.size**2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(
        abs(sampled_words[source] - target) <= 4 * variance[source] ** 0.5
        for source, target in targets.items()
    )


def test_nearest_embeddings(spark, sample_tables):
    with duckdb.connect() as connection:
        create_view_sql = f"CREATE VIEW embeddings AS FROM read_parquet('{sample_tables}/embeddings.parquet')"
        connection.execute(create_view_sql)
        expected = connection.sql(
            get_query_sql(queries.nearest_embeddings)
        ).to_arrow_table()
    actual = queries.nearest_embeddings(spark, sample_tables).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def test_packed_sequences(spark, sample_tables, texts):
    tokenizer = load_reference_tokenizer(WORD_LEVEL)
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array([*encode_token_ids(tokenizer, text), 1], "<u4")
        for piece_index, piece in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    rows = queries.packed_sequences(spark, sample_tables).collect()
    assert_rows_equal([row[:5] for row in rows], expected)
    assert (
        len(group_and_check_sequences(rows, 4096))
        <= ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_deduplicated_passages(spark, sample_tables, texts):
    rows = sorted(queries.deduplicated_passages(spark, sample_tables).collect())
    ngram_counts = Counter()
    for row, text in zip(rows, texts, strict=True):
        words = text.split()
        ngrams = [tuple(words[i : i + 15]) for i in range(len(words) - 14)]
        ngram_counts.update(ngrams)
        if all(ngram_counts[ngram] == 1 for ngram in ngrams):
            assert row.text == text
        elif len(words) > 50 and text in texts[: row.doc_id]:
            assert row.text == ""


def test_document_languages(spark, sample_tables, docs):
    rows = sorted(queries.document_languages(spark, sample_tables).collect())
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in range(1000)
    ]
    is_correct = [
        row.lang_pred == doc["lang"] for row, doc in zip(rows, docs) if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_near_duplicate_documents(spark, sample_tables, texts):
    actual = queries.near_duplicate_documents(spark, sample_tables)
    assert_rows_equal(actual, linked_by_brute_force(texts))


def test_document_token_counts(spark, sample_tables, texts):
    tokenizer = load_reference_tokenizer(BYTE_LEVEL)
    counts = [len(encode_token_ids(tokenizer, text)) for text in texts]
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in enumerate(counts)
    ]
    assert_rows_equal(queries.document_token_counts(spark, sample_tables), expected)


def test_document_quality(spark, sample_tables, texts):
    rows = sorted(queries.document_quality(spark, sample_tables).collect())
    assert [tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in rows] == list(
        map(base_counts, texts)
    )
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    is_correct = [
        row.kept == bool(quality)
        for row, quality in labelled_rows
        if not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
