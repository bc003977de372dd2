"""A self-join of documents on the Jaccard similarity of their word shingles.

Pairs are never materialized as rows. Identical shingle sets are deduplicated first. Each MinHash
LSH bucket is then hash-partitioned into blocks of bounded size, and the unit of work is a tile: one
block, or a pair of blocks from the same bucket. A document pair is assigned to the tile of its
first matching band, so it is evaluated exactly once. Tiles are processed in two passes:

1. Prune candidate pairs using signatures only, and emit the ids of the remaining documents.
2. Verify the candidates against their texts. For each member, a tile returns its link count and
   the minimum document id in its connected component within that tile.

Counting links requires every tile. Dropping near duplicates requires only the clusters, so it skips
tiles whose members are already connected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from renalflow.llm.batches import (
    bounded_slices,
    list_offsets,
    map_batches,
    sizes_to_offsets,
    make_row_udf,
    segment_sums,
    sanitize_text,
)
from renalflow.llm.minhash import VALUE_BYTES, SimilarityConfig, jaccard
from renalflow.llm.tables import wrap_row_in_struct, salted_join, stored
from renalflow.operators.components import connected_components

# Target documents per block. Blocks hold fewer if their total would exceed BLOCK_SHINGLES.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1_000_000

_PAIR_BATCH_SIZE = 1 << 18
_BUCKET_KEYS = ["band", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_SKETCH_SCHEMA = "struct<fingerprint:binary, n_shingles:long, signature:binary>"

# Blocks to compare against within a bucket: all, or the block and its binary tree neighbours.
_ALL_BLOCKS = "sequence(0L, blocks - 1)"
_NEIGHBOUR_BLOCKS = (
    "array_distinct(array((block - 1) DIV 2, block, 2 * block + 1, 2 * block + 2))"
)


def near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster documents by their full `text`, returning `class_id` and `n_links` per `doc_id`.

    `n_links` is the number of other similar documents, including exact duplicates. A cluster is a
    connected component of the links, identified by its minimum id. Texts that are null or have no
    words get no links; other texts are compared on all their shingles, without truncation. Rows
    that share an id count as one document, whose text is chosen deterministically. Rows with a null
    id are excluded, empty input gives empty output, and other columns are ignored.
    """
    sketches = stored(_compute_sketches(docs, similarity), "sketches")
    sets = stored(_distinct_shingle_sets(sketches), "shingle-sets")
    entries = _assign_lsh_buckets(sets, similarity, block_documents)
    buckets = stored(_candidate_buckets(entries), "buckets")
    links = _links(
        _replicate_to_tiles(_assign_blocks(entries, buckets), _ALL_BLOCKS),
        sets,
        docs,
        similarity,
    )
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    clusters = (
        sets.join(degrees, "doc_id", "left")
        .join(_cluster_links(links), "doc_id", "left")
        .selectExpr(
            "fingerprint",
            "n_rows",
            "coalesce(group_id, doc_id) AS class_id",
            "coalesce(n_links, 0) + n_rows - 1 AS n_links",
        )
    )
    members = sketches.filter("n_shingles > 0").select("doc_id", "fingerprint")
    members = salted_join(
        members, stored(clusters, "classes"), ["fingerprint"], "doc_id"
    )
    empty_docs = sketches.filter("n_shingles = 0").selectExpr("doc_id", "doc_id", "0L")
    return members.select("doc_id", "class_id", "n_links").union(empty_docs)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep the row with the minimum id in each cluster and all rows with a null id, unchanged.

    The clusters match those of `near_duplicate_clusters`, but the cost is linear rather than
    quadratic in the size of a near-duplicate group. Blocks are first compared only with their tree
    neighbours, which connects such a group. Members still unconnected are then compared with the
    rest of their bucket.
    """
    sketches = stored(_compute_sketches(docs, similarity), "sketches")
    sets = stored(_distinct_shingle_sets(sketches), "shingle-sets")
    entries = _assign_lsh_buckets(sets, similarity, block_documents)
    buckets = stored(_candidate_buckets(entries), "buckets")
    links = _links(
        _replicate_to_tiles(_assign_blocks(entries, buckets), _NEIGHBOUR_BLOCKS),
        sets,
        docs,
        similarity,
    )
    clusters = _cluster_links(links)
    # With only one or two blocks, the tree already covers every tile.
    if not (large_buckets := buckets.filter("blocks > 2")).isEmpty():
        tiles = stored(
            _unresolved_tiles(entries, large_buckets, clusters), "unsettled-tiles"
        )
        if not tiles.isEmpty():
            clusters = _cluster_links(
                links.union(_links(tiles, sets, docs, similarity))
            )

    duplicates = clusters.filter("doc_id != group_id")
    canonical_ids = sets.select("doc_id").join(duplicates, "doc_id", "left_anti")
    canonical_ids = canonical_ids.union(
        sketches.filter("n_shingles = 0").select("doc_id")
    )
    rows = wrap_row_in_struct(
        docs.filter("doc_id IS NOT NULL"), *_document_key_columns()
    )
    rows = rows.groupBy("doc_id").agg(min_by("row", "text_hash").alias("row"))
    deduplicated = rows.join(canonical_ids, "doc_id", "left_semi").select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _document_key_columns() -> list:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketch(text: str) -> tuple[bytes, int, bytes]:
        shingles = similarity.shingles(text)
        signature = similarity.signature(shingles)
        return xxh3_128_digest(shingles.tobytes()), len(shingles), signature.tobytes()

    sketch_col = make_row_udf(compute_sketch, _SKETCH_SCHEMA)(
        sanitize_text("text")
    ).alias("sketch")
    rows = docs.filter("doc_id IS NOT NULL").select(
        *_document_key_columns(), sketch_col
    )
    sketches = rows.groupBy("doc_id").agg(
        F.min(struct("text_hash", "sketch.*")).alias("chosen")
    )
    return sketches.select("doc_id", "chosen.*")


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate by shingle set, keeping the minimum `doc_id` and the count as `n_rows`."""
    first = F.min(struct("doc_id", "text_hash", "n_shingles", "signature")).alias(
        "first"
    )
    grouped = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    return grouped.agg(first, count("*").alias("n_rows")).select(
        "fingerprint", "n_rows", "first.*"
    )


def _assign_lsh_buckets(
    sets: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return each set's bucket in every band, with its `load` as a fraction of block capacity."""
    band_bytes = VALUE_BYTES * similarity.band_values
    buckets = [
        xxhash64(substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    load = greatest(lit(1 / block_documents), col("n_shingles") / BLOCK_SHINGLES)
    band_buckets = posexplode(array(*buckets)).alias(*_BUCKET_KEYS)
    return sets.select("doc_id", load.alias("load"), band_buckets)


def _candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets with more than one member, and the number of `blocks` each needs."""
    sizes = count("*").alias("n_rows"), ceil(F.sum("load")).alias("blocks")
    return entries.groupBy(_BUCKET_KEYS).agg(*sizes).filter("n_rows > 1")


def _assign_blocks(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign each member of `buckets` to a `block` by hashing its id."""
    members = salted_join(entries.drop("load"), buckets, _BUCKET_KEYS, "doc_id")
    return members.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))


def _replicate_to_tiles(members: DataFrame, partner_blocks_expr: str) -> DataFrame:
    """Replicate each member to every tile pairing its block with one in `partner_blocks_expr`."""
    paired = members.withColumn("partner", explode(expr(partner_blocks_expr)))
    return paired.filter("partner < blocks").selectExpr(
        *_BUCKET_KEYS,
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "block > partner AS is_high",
        "doc_id",
    )


def _unresolved_tiles(
    entries: DataFrame, buckets: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Build tiles covering all pairs in `buckets`, except those within a bucket's largest cluster.

    Members outside that cluster go in the first blocks, and only those are paired with all blocks.
    """
    members = salted_join(entries, buckets, _BUCKET_KEYS, "doc_id").join(
        clusters, "doc_id", "left"
    )
    cluster_id = coalesce("group_id", "doc_id").alias("group_id")
    members = stored(
        members.select(*_BUCKET_KEYS, "doc_id", "load", cluster_id), "large-buckets"
    )
    cluster_sizes = members.groupBy(*_BUCKET_KEYS, "group_id").agg(
        count("*").alias("n_rows"), F.sum("load").alias("load")
    )
    layouts = cluster_sizes.groupBy(_BUCKET_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.max(struct("load", "group_id"))["group_id"].alias("largest"),
        ceil(F.max("load")).alias("inside"),
        ceil(F.sum("load") - F.max("load")).alias("outside"),
    )
    layouts = stored(layouts.filter("outside > 0"), "unsettled-buckets")
    id_hash = xxhash64("doc_id")
    block = when(col("group_id") != col("largest"), pmod(id_hash, "outside"))
    block = block.otherwise(col("outside") + pmod(id_hash, "inside"))
    assigned = salted_join(members, layouts, _BUCKET_KEYS, "doc_id")
    assigned = assigned.withColumns(
        {"block": block, "blocks": expr("outside + inside")}
    )
    return _replicate_to_tiles(
        assigned, "sequence(0L, IF(block < outside, blocks, outside) - 1)"
    )


def _links(
    tiles: DataFrame, sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune the pairs in `tiles` by signature and verify the remaining candidates."""
    with_signatures = tiles.join(sets.select("doc_id", "signature"), "doc_id")
    candidates = stored(_prune_candidates(with_signatures, similarity), "candidates")
    return stored(_verify_candidates(candidates, sets, docs, similarity), "links")


def _cluster_links(links: DataFrame) -> DataFrame:
    clusters = connected_components(
        links.selectExpr("doc_id AS member", "least AS link")
    )
    return clusters.withColumnRenamed("member", "doc_id")


def _group_by_tile(tiles: DataFrame, *columns: str) -> DataFrame:
    """Return one row per tile, with low-block members sorted before high-block members."""
    members = sort_array(collect_list(struct("is_high", "doc_id", *columns)))
    return (
        tiles.repartition(*_TILE_KEYS).groupBy(_TILE_KEYS).agg(members.alias("members"))
    )


def _prune_candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the members of each tile that still have a candidate pair in it after pruning."""

    def prune_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        members = batch["members"].flatten()
        signature_bytes = b"".join(
            members.field("signature").to_numpy(zero_copy_only=False)
        )
        signatures = np.frombuffer(signature_bytes, "<u2").reshape(
            -1, similarity.values
        )
        is_candidate = np.zeros(len(members), bool)
        for left, right in _candidate_pairs(batch, signatures, similarity):
            is_candidate[left] = is_candidate[right] = True
        member_rows = batch.select(_TILE_KEYS).take(_member_tile_indices(batch))
        for name in ("is_high", "doc_id"):
            member_rows = member_rows.append_column(name, members.field(name))
        yield member_rows.filter(is_candidate)

    schema = "band int, bucket long, low_block long, high_block long, is_high boolean, doc_id long"
    return map_batches(_group_by_tile(tiles, "signature"), prune_batch, schema)


def _verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return `doc_id`, `n_links` and the minimum connected id (`least`) per linked tile member."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tile_links = [
            _find_tile_links(batch[i : i + 1], similarity) for i in range(len(batch))
        ]
        yield pa.record_batch(
            list(np.hstack(tile_links)), ["doc_id", "n_links", "least"]
        )

    join_keys = ["doc_id", "text_hash"]
    keyed_candidates = candidates.join(sets.select(*join_keys, "n_rows"), "doc_id")
    texts = docs.select(
        *_document_key_columns(), sanitize_text("text").alias("text")
    ).dropDuplicates(join_keys)
    tiles = _group_by_tile(keyed_candidates.join(texts, join_keys), "n_rows", "text")
    return map_batches(tiles, verify_batch, "doc_id long, n_links long, least long")


def _find_tile_links(tile: pa.RecordBatch, similarity: SimilarityConfig) -> np.ndarray:
    members = tile["members"].flatten()
    ids = members.field("doc_id").to_numpy()
    doc_counts = members.field("n_rows").to_numpy()
    sets = [similarity.shingles(text) for text in members.field("text").to_pylist()]
    signatures = np.stack([similarity.signature(shingles) for shingles in sets])
    left, right = map(
        np.concatenate, zip(*_candidate_pairs(tile, signatures, similarity))
    )
    is_similar = jaccard(sets, left, right) >= similarity.threshold
    left, right = left[is_similar], right[is_similar]
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, doc_counts[dst], len(ids)).astype(np.int64)
    component_ids = ids.copy()
    while (component_ids[left] != component_ids[right]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return np.stack([ids, n_links, component_ids])[:, n_links > 0]


def _candidate_pairs(
    tiles: pa.RecordBatch, signatures: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs assigned to these tiles that pass pruning, as indices into `signatures`."""
    keys = similarity.band_keys(signatures)
    bands = tiles["band"].to_numpy()[_member_tile_indices(tiles)]
    for left, right in _iter_pair_batches(tiles):
        for band in range(bands[left].max(initial=0)):
            no_earlier_match = (keys[band][left] != keys[band][right]) | (
                bands[left] <= band
            )
            left = left[no_earlier_match]
            right = right[no_earlier_match]
        yield similarity.prune(signatures, left, right)


def _iter_pair_batches(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the pairs within a tile's single block or across its two blocks."""
    offsets = list_offsets(tiles["members"])
    tile_idx = _member_tile_indices(tiles)
    is_high = tiles["members"].flatten().field("is_high").to_numpy(zero_copy_only=False)
    is_single_block = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    rows = np.arange(len(tile_idx))
    first_partner = np.where(
        is_single_block[tile_idx],
        rows + 1,
        (offsets[1:] - segment_sums(is_high, offsets))[tile_idx],
    )
    pair_counts = np.where(is_high, 0, offsets[1:][tile_idx] - first_partner)
    for chunk in bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        shift = first_partner[chunk] - sizes_to_offsets(pair_counts[chunk])[:-1]
        yield left, np.arange(len(left)) + np.repeat(shift, pair_counts[chunk])


def _member_tile_indices(tiles: pa.RecordBatch) -> np.ndarray:
    return np.repeat(np.arange(len(tiles)), tiles["members"].value_lengths().to_numpy())
