import random
from itertools import combinations

import numpy as np
import pytest

from renalflow.llm import jaccard_join
from renalflow.llm.jaccard_join import drop_near_duplicates, near_duplicate_clusters
from renalflow.llm.minhash import SimilarityConfig, jaccard
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, table, words


def brute_force_jaccard_join(texts: list[str | None]) -> list[tuple[int, int, int]]:
    def get_shingles(text: str | None) -> set:
        tokens = (text or "").encode().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = list(map(get_shingles, texts))
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, degrees))


def make_numbered_tokens(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_overlapping_texts() -> list[str | None]:
    rng = random.Random(1)

    def apply_random_edits(original: list[str], num_edits: int) -> str:
        tokens = list(original)
        for word in words(rng, num_edits):
            tokens[rng.randrange(len(tokens))] = word
        return " ".join(tokens)

    base_words = words(rng, 150)
    passage = words(rng, 60)
    large_group = [
        apply_random_edits(base_words, rng.randint(0, 4)) for _ in range(150)
    ]
    originals = [words(rng, 90) for _ in range(20)]
    small_groups = [
        apply_random_edits(original, num_edits)
        for original in originals
        for num_edits in range(3)
    ]
    shared_passage_texts = [
        " ".join(passage + words(rng, rng.randint(5, 40))) for _ in range(40)
    ]
    chained_texts = [make_numbered_tokens("c", 8 * n, 8 * n + 104) for n in range(25)]
    # Sharing 80 of 100 shingles meets the similarity threshold exactly; 79 falls below it.
    boundary_texts = [
        make_numbered_tokens(p, 0, n)
        for p, n in [("a", 104), ("a", 84), ("b", 104), ("b", 83)]
    ]
    texts = (
        large_group
        + small_groups
        + shared_passage_texts
        + chained_texts
        + boundary_texts
    )
    texts += [" ".join(base_words)] * 140 + [
        "one two",
        "one\ntwo ",
        "two one",
        "",
        " ",
        None,
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles in each pass."""
    counts, original_links = [], jaccard_join._links

    def links_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    return counts


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = make_overlapping_texts()
    actual = near_duplicate_clusters(documents(spark, texts), block_documents=32)
    assert_rows_equal(actual, brute_force_jaccard_join(texts))


def test_finds_near_duplicates_across_distant_blocks_of_a_bucket(spark, tile_rows):
    # These texts share most LSH buckets, but only the two in each pair meet the threshold.
    shared_prefix = make_numbered_tokens("s", 0, 150)
    paired_texts = [
        f"{shared_prefix} {make_numbered_tokens(f'{n}-', 0, suffix_length)}"
        for n in range(40)
        for suffix_length in (24, 25)
    ]
    texts = make_overlapping_texts() + paired_texts
    deduplicated_df = drop_near_duplicates(documents(spark, texts), block_documents=8)
    representative_ids = {
        cluster_id for _, cluster_id, _ in brute_force_jaccard_join(texts)
    }
    assert_rows_equal(
        deduplicated_df, [(doc_id, texts[doc_id]) for doc_id in representative_ids]
    )
    assert len(tile_rows) == 2


def test_cost_is_linear_in_near_duplicate_cluster_size(spark, tile_rows):
    texts = [f"{make_numbered_tokens('w', 0, 200)} page{n}" for n in range(1000)]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, texts), block_documents=16),
        [(0, texts[0])],
    )
    assert sum(tile_rows) <= 3.2 * SimilarityConfig().bands * len(texts)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    expected = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig().posterior(24, 32) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("shared, survivors", [(80, range(500, 501)), (45, range(2))])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    config = SimilarityConfig()
    texts = [
        make_numbered_tokens(f"{n}-", 0, num_shingles + 4)
        for n in range(500)
        for num_shingles in (100, shared)
    ]
    signatures = np.stack([config.signature(config.shingles(text)) for text in texts])
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = shared / 100
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / config.values, rel=0.25
    )
    left_indices, _ = config.prune(
        signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2)
    )
    assert len(left_indices) in survivors


def test_computes_exact_jaccard_similarity():
    shingle_sets = [np.arange(0, 3000), np.arange(1000, 4000), np.arange(2500, 2600)]
    actual = jaccard(shingle_sets, np.array([0, 0, 1]), np.array([1, 2, 2]))
    assert actual.tolist() == [0.5, 100 / 3000, 100 / 3000]


def test_keeps_one_row_per_cluster(spark):
    text = make_numbered_tokens("w", 0, 100)
    long_text = make_numbered_tokens("x", 0, 100_000)
    expected = [
        (1, text, 7),
        (None, text, 7),
        (3, None, None),
        (4, "", 7),
        (5, long_text, 7),
    ]
    expected.append((7, long_text[: len(long_text) // 2], 7))
    duplicates = [(1, text, 7), (2, f"{text} more", 7), (6, f"first {long_text}", 7)]
    docs_df = table(
        spark, "doc_id long, text string, class_id int", duplicates + expected
    )
    assert_rows_equal(drop_near_duplicates(docs_df), expected)


def test_handles_empty_input(spark):
    assert near_duplicate_clusters(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_band_config_with_low_recall():
    with pytest.raises(ValueError, match="would miss"):
        SimilarityConfig(threshold=0.5)
