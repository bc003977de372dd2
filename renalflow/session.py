"""SparkSession setup and runtime helpers shared across jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, spark_partition_id

# Performance and housekeeping settings only; none of them affect results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "renalflow",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_CONF | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then has a temporary folder until it exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="renalflow-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for runs with no output path."""
    return f"{get_shared_folder(spark)}/renalflow/{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize `rows` so that Spark plans joins with accurate size statistics.

    If the data is small, Spark broadcasts it without starting a shuffle of the other side.
    """
    with persisted(rows):
        rows.count()
        yield rows


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Larger inputs are returned unchanged, because they would not benefit from a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 0 < rows.rdd.getNumPartitions() < cores else rows


def avg_group_rows_per_partition(rows: DataFrame, column: str) -> float:
    """Return the average row count per partition and value of `column`. Scans `rows` once."""
    counts_df = rows.select(column).groupBy(spark_partition_id(), column).count()
    return counts_df.select(avg("count")).first()[0] or 0


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to a few items, one thread each, so that their Spark jobs run concurrently."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
