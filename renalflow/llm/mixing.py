"""Mix sources to target weights by upsampling and downsampling their documents.

Rows are processed with built-in DataFrame functions only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    sha2,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from renalflow.llm.batches import WORD_PATTERN
from renalflow.llm.tables import wrap_row_in_struct, salted_join, stored
from renalflow.operators.ordered import with_global_row_number

# Broadcast the fixed-width lookup table up to this many sources; above that, use a salted join.
MAX_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for mixing sources.

    `weights` is either a mapping by source, where missing sources default to 0, or a sequence
    assigned round-robin to sources in code point order, nulls last. The sources share `budget`
    times the total word count, and each is capped at `max_repeats` times its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample the rows of `docs` to match the source weights in `config`.

    Size is the word count of the full `text`, or 0 if it is null or empty. Rows with a null
    `source` form one source. Sources with no words produce no rows, nor does empty input. Sampling
    is deterministic in `doc_id` and the seed. Rows with duplicate or null ids are each counted and
    share the same random value. No column is added or modified, regardless of its name.
    """
    targets = source_targets(
        docs.select("source", word_count("text").alias("size")), config
    )
    resampled = resample_rows(
        with_targets(wrap_row_in_struct(docs, "doc_id", "source"), targets), config.seed
    )
    return resampled.select("row.*")


def source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_size`, `target` and `rate` from rows of `source` and `size`."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources = _with_weights(totals, config.weights)
    weight = col("weight")
    cap = col("source_size") * float(config.max_repeats)
    target = least(weight * _solve_water_filling(sources, cap, config.budget), cap)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def with_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join per-source `source_size`, `target` and `rate` onto rows with `doc_id` and `source`."""
    join_key = _source_key(col("source")).alias("source_key")
    df = df.select("*", join_key)
    lookup = targets.select(join_key, "n_rows", "source_size", "target", "rate")
    if lookup.count() <= MAX_BROADCAST_SOURCES:
        joined = df.join(broadcast(lookup), "source_key")
    else:
        joined = salted_join(df, lookup, ["source_key"], "doc_id")
    return joined.drop("source_key", "n_rows")


def resample_rows(df: DataFrame, seed: int) -> DataFrame:
    """Emit each row floor(`rate`) times, plus once more with probability `rate` - floor(`rate`).

    The `copy` column is the zero-based index of each copy.
    """
    random_value = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(2**53)
    base_copies = floor("rate")
    n_copies = (
        base_copies + (random_value < col("rate") - base_copies).cast("long")
    ).cast("int")
    copy_indices = when(n_copies > 0, sequence(lit(0), n_copies - 1))
    return df.withColumn("copy", explode(copy_indices))


def _source_key(source: Column) -> Column:
    """Build a non-null join key of bounded width."""
    return coalesce(sha2(source.cast("string"), 256), lit(""))


def _with_weights(totals: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = array(*(_source_key(lit(source)) for source in weights))
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        weight = coalesce(weight_map[_source_key(col("source"))], lit(0.0))
        return stored(totals.withColumn("weight", weight), "sources")
    weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
    ranked = with_global_row_number(totals, [asc_nulls_last("source")], "place")
    return ranked.withColumn("weight", weight).drop("place")


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the words per unit of weight at which the capped targets exhaust the budget."""
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * level > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return level
        level = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped
