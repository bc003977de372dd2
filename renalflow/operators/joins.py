"""Equi-joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Salting the N most frequent keys leaves no unsalted key with more than 1/N of the rows.
MAX_SALTED_KEYS = 100


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys`, tolerating key skew in `left`.

    Adaptive query execution (AQE) splits a hot key across tasks only if each side has its own
    shuffle and nothing downstream relies on the join's partitioning. That silently fails in the
    most common case: a lookup side just aggregated by the join key. Joining on derived copies of
    the keys meets both conditions. Spark still broadcasts a side that is small at runtime.
    Null keys never match, and duplicate keys multiply rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    join_keys = {f"_{key}": expr(f"IF(`{key}` IS NULL, NULL, `{key}`)") for key in keys}
    lookup = right.withColumns(join_keys).drop(*keys)
    return (
        left.withColumns(join_keys).join(lookup, list(join_keys), how).drop(*join_keys)
    )


def hot_key_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a `skew_join`, salting the hot keys of `left` instead of relying on AQE.

    AQE detects skew by compressed size, so it misses hot keys made up of duplicate rows. Keys are
    therefore counted first, at the cost of an extra scan of the key columns of `left`. Rows with
    the MAX_SALTED_KEYS most frequent keys are salted by input partition id, and matching rows in
    `right` are replicated for every salt.
    """
    key_hash = xxhash64(*keys)
    hot_keys = (
        left.groupBy(key_hash).count().orderBy(desc("count")).take(MAX_SALTED_KEYS)
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = ", ".join(f"{hash_value}L" for hash_value, _ in hot_keys) or "NULL"
    num_salts = expr(
        f"IF(xxhash64({', '.join(keys)}) IN ({hot_hashes}), {num_partitions}, 1)"
    )
    left = left.withColumn("salt", spark_partition_id() % num_salts)
    right = right.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return skew_join(left, right, [*keys, "salt"], how).drop("salt")
