"""Queries that run each operator, with its standard settings, on a full table in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    crc32,
    expr,
    length,
    monotonically_increasing_id,
    sha2,
)

from renalflow.llm.ball_tree import quantise, top_k_by_inner_product
from renalflow.llm.jaccard_join import near_duplicate_clusters
from renalflow.llm.language import fit_profiles, identify_language
from renalflow.llm.mixing import (
    MixConfig,
    resample_rows,
    source_targets,
    with_targets,
    word_count,
)
from renalflow.llm.packing import pack_sequences
from renalflow.llm.quality import score_quality
from renalflow.llm.secret_scan import (
    BASE_PATTERNS,
    find_secrets,
    frequent_words,
    format_spans,
)
from renalflow.llm.sentence_spans import remove_repeated_spans
from renalflow.llm.style_tree import extract_main_text
from renalflow.llm.tables import read_table, stored
from renalflow.llm.token_counts import count_tokens, tokenizer_path
from renalflow.llm.token_pieces import token_pieces

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base pattern counts and span hash, all spans, and max guess cost."""
    docs = read_table(spark, folder, "documents")
    scanned = find_secrets(docs, frequent_words(docs))

    def filter_by_kind(*kinds: str):
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.guess_cost").alias("max_guess_cost"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, source total and target, and sampled word count."""
    docs = read_table(spark, folder, "documents")
    size = word_count("text").alias("size")
    row_id = monotonically_increasing_id().alias("row")
    sizes = stored(docs.select(row_id, "doc_id", "source", size), "sizes")
    sampling_plan = with_targets(sizes, source_targets(sizes, TRAINING_MIX))
    sampled = resample_rows(sampling_plan, TRAINING_MIX.seed)
    sampled_sizes = sampled.groupBy("row").agg(F.sum("size").alias("taken"))
    return sampling_plan.join(sampled_sizes, "row", "left").selectExpr(
        "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding, by quantised inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k_by_inner_product(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(read_table(spark, folder, "documents"))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences, replacing token ids with a checksum to avoid shuffling them."""
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_sequences(pieces, SEQUENCE_TOKENS)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus removal counts."""
    return remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles fitted without the 20% `held_out` split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predictions = identify_language(docs, fit_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_duplicate_clusters(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_table(spark, folder, "documents")
    with_bytes = docs.withColumn(
        "n_bytes", expr("CAST(coalesce(octet_length(text), 0) AS long)")
    )
    with_tokens = count_tokens(with_bytes, tokenizer_path("byte_bpe_50k.json"))
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return with_tokens.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's baseline signals, filter results and quality score."""
    return score_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )
