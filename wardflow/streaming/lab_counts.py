"""Abnormal lab counts per stay, maintained from the lab table read as a stream.

The count per stay is Spark's stateful streaming aggregate: the state store keeps one
running count per stay, the checkpoint records which input files and state versions are
done, and ``update`` mode emits only the stays whose count changed in a micro-batch; those
rows are upserted into the result log. No watermark is used, so a result that arrives days
late is still counted. A restart resumes from the checkpoint: committed batches are not
re-read, an interrupted batch is replayed and overwrites its own log folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators.utilization import ABNORMAL_FLAG
from wardflow.plans.common import runs_path
from wardflow.sources.tables import input_state
from wardflow.streaming.upserts import current, stream_source, write_batch

LAB_STREAM_SCHEMA = T.StructType([
    T.StructField("hadm_id", T.LongType()),
    T.StructField("flag", T.StringType()),
])
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    spark: SparkSession, source: str, result_dir: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start the stream over the Parquet files at ``source``; returns the StreamingQuery."""
    # One running count per stay lives in the state store; RocksDB keeps it off-heap.
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, STATE_STORE)
    reader = spark.readStream.schema(LAB_STREAM_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    labs = reader.parquet(stream_source(source))
    counts = (
        labs.where((F.col("flag") == F.lit(ABNORMAL_FLAG)) & F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(F.count(F.lit(1)).alias("num_abnormal_labs"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: write_batch(df, f"{result_dir}/log", bid))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    try:
        return writer.start()
    finally:  # the stream keeps the setting it started with
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)


def result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current counts: one row per stay with at least one abnormal result."""
    return current(spark, f"{result_dir}/log", ["hadm_id"], ["hadm_id", "num_abnormal_labs"])


def stream_abnormal_lab_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over ``root``'s lab table until it has caught up; return the counts."""
    base = runs_path(spark, root, f"stream-abnormal_lab_counts-{input_state(spark, root, ['labevents'])}")
    q = start(spark, f"{root.rstrip('/')}/labevents.parquet", f"{base}/result", f"{base}/checkpoint")
    q.awaitTermination()
    return result(spark, f"{base}/result")
