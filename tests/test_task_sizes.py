"""Task count scales with input volume while task size stays bounded."""

from pyspark.sql.functions import spark_partition_id

from renalflow.streaming.deliveries import AVAILABLE_NOW, read_source_stream, run_stream
from tests.ward import append_table_file, rows


def test_backlog_is_split_into_small_tasks(spark, tmp_path, target, set_conf):
    # Spark's file open cost is 4 MB, so these 40 files simulate a 160 MB backlog on one core.
    set_conf({"spark.sql.files.minPartitionNum": "1"})
    for n in range(40):
        append_table_file(tmp_path, "machine_readings", rows("id", (n,)))
    original_conf = spark.conf.getAll
    rows_per_task = []
    plans = []

    def process_batch(batch_df, batch_id):
        counts_df = batch_df.groupBy(spark_partition_id()).count()
        rows_per_task.extend(count for _, count in counts_df.collect())
        plans.append(counts_df._jdf.queryExecution().executedPlan().toString())

    run_stream(
        read_source_stream(spark, tmp_path, "machine_readings", AVAILABLE_NOW),
        process_batch,
        target,
        AVAILABLE_NOW,
    )
    assert rows_per_task == [4] * 10
    assert ", 10), ENSURE_REQUIREMENTS" in plans[0]
    assert spark.conf.getAll == original_conf
