"""Context managers that keep the data per task bounded as the input grows.

Each overrides a Spark session setting and restores it on exit. The settings do not affect results.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Readings take over 10x more space in a sort or hash table than in a compressed file.
MAX_SCAN_PARTITION_BYTES = 16 * 2**20


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager:
    """Cap partitions at MAX_SCAN_PARTITION_BYTES for scans that sort or aggregate map-side."""
    setting = "spark.sql.files.maxPartitionBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return _override_conf(
        spark,
        setting,
        min(parse_bytes(spark.conf.get(setting)), MAX_SCAN_PARTITION_BYTES),
    )


def ensure_min_shuffle_partitions(scan_df: DataFrame) -> AbstractContextManager:
    """Start shuffles with at least as many partitions as `scan_df`. AQE coalesces small ones."""
    spark = scan_df.sparkSession
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured_partitions = spark.conf.get(setting, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return _override_conf(
        spark,
        setting,
        max(int(configured_partitions), scan_df.rdd.getNumPartitions()),
        configured_partitions,
    )


def disable_file_packing(spark: SparkSession) -> AbstractContextManager:
    """Prevent scans from packing multiple small files into one partition."""
    return _override_conf(spark, "spark.sql.files.openCostInBytes", 2**36)


@contextmanager
def _override_conf(
    spark: SparkSession, setting: str, value: int, default: str | None = None
) -> Iterator[None]:
    """Temporarily override a session setting.

    Only the context that changed the setting restores it, as contexts may overlap across threads.
    """
    original_value = spark.conf.get(setting, None)
    if str(value) == (original_value or default):
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, original_value)
