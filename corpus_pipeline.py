"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns, including extra columns of any name. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from renalflow.llm.jaccard_join import drop_near_duplicates
from renalflow.llm.language import fit_profiles, keep_known_languages
from renalflow.llm.mixing import mix_sources
from renalflow.llm.queries import TRAINING_MIX, sequence_layout
from renalflow.llm.secret_scan import frequent_words, redact_secrets
from renalflow.llm.tables import read_table, stored


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the language profiles fitted on the labelled documents.

    Texts that are null, empty or contain no letters are dropped. A null `lang` only excludes a row
    from fitting. Duplicate rows are either all kept or all dropped.
    """
    return keep_known_languages(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Rows with the same id are deduplicated. Rows with no id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each text and recompute `n_chars`.

    All rows are kept, including duplicates. A null text stays null and gets a null `n_chars`.
    """
    redacted = redact_secrets(docs, frequent_words(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target weight.

    Upsampled copies keep the original id. A null source is treated as its own source, and a null
    or empty text counts as zero words.
    """
    return mix_sources(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy to a training sequence.

    Long documents are split into chunks. A null or empty document yields only its end token.
    """
    return sequence_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, storing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
