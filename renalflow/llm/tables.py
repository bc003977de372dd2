"""Helpers to read corpus tables, materialise intermediate results and join on skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from renalflow.session import get_scratch_path

# Only keys with over 1 / MAX_HOT_KEYS of all rows are salted, which bounds the number of hot keys.
MAX_HOT_KEYS = 100_000
MIN_SLICE_ROWS = 128

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as a new Parquet table in the shared scratch directory and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately. It
    is deleted when the application exits.
    """
    spark = df.sparkSession
    path = get_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def wrap_row_in_struct(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the full row as a `row` struct plus `columns`, so temporary names cannot collide."""
    return df.select(struct("*").alias("row"), *columns)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to `lookup`, salting hot keys to reduce skew.

    `lookup` is a materialised table with one row per key, whose `n_rows` column is that key's row
    count in `df`. Rows with a hot key are assigned to salt buckets by hashing the `salt_by` column,
    and the lookup row is replicated to each bucket. Only the hot keys are broadcast, and there are
    fewer than `MAX_HOT_KEYS` of them.
    """
    total_rows = lookup.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_bucket = max(MIN_SLICE_ROWS, total_rows / MAX_HOT_KEYS)
    lookup = lookup.withColumn("_slices", ceil(col("n_rows") / rows_per_bucket))
    hot_keys = broadcast(lookup.filter("_slices > 1").select(*keys, "_slices"))
    salt = pmod(xxhash64(salt_by), coalesce("_slices", lit(1)))
    left = df.join(hot_keys, keys, "left").withColumn("_slice", salt).drop("_slices")
    right = lookup.withColumn("_slice", expr("explode(sequence(0L, _slices - 1))"))
    return left.join(right.drop("_slices"), [*keys, "_slice"], how).drop("_slice")
