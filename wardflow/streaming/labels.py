"""Readmission labels kept current as stays arrive as a stream, in any order.

Each micro-batch appends its stays to a stay store, then relabels every stay of the
patients it touches (a new stay can change the label of the stay before it) with the same
sequence operator as the batch job, and upserts those labels by ``hadm_id``. Other
patients are not touched. Both writes go to folders named by the batch id, so replaying a
batch after a restart overwrites its own output and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators.episodes import readmission_labels
from wardflow.plans.common import runs_path
from wardflow.sources.tables import input_state
from wardflow.streaming.upserts import current, stream_source, write_batch

STAY_STREAM_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("admittime", T.TimestampNTZType()),
    T.StructField("dischtime", T.TimestampNTZType()),
])
LABEL_COLUMNS = ["hadm_id", "subject_id", "next_admittime", "days_to_next", "readmitted_30"]


def _relabel(spark: SparkSession, store: str):
    def fn(batch: DataFrame, batch_id: int) -> None:
        stays = batch.where(F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull())
        write_batch(stays, f"{store}/stays", batch_id)
        seen = spark.read.parquet(f"{store}/stays").drop("batch_id")
        touched = stays.select("subject_id").distinct()
        patients = seen.join(touched, "subject_id", "left_semi").dropDuplicates(["hadm_id"])
        write_batch(readmission_labels(patients).select(*LABEL_COLUMNS), f"{store}/labels", batch_id)

    return fn


def start(
    spark: SparkSession, source: str, store: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
):
    reader = spark.readStream.schema(STAY_STREAM_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (
        reader.parquet(stream_source(source)).writeStream.option("checkpointLocation", checkpoint).foreachBatch(_relabel(spark, store))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def result(spark: SparkSession, store: str) -> DataFrame:
    """Current label of every stay seen so far."""
    return current(spark, f"{store}/labels", ["hadm_id"], LABEL_COLUMNS)


def stream_readmission_labels(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over ``root``'s stays until it has caught up; return the labels."""
    base = runs_path(spark, root, f"stream-readmission_labels-{input_state(spark, root, ['admissions'])}")
    q = start(spark, f"{root.rstrip('/')}/admissions.parquet", f"{base}/store", f"{base}/checkpoint")
    q.awaitTermination()
    return result(spark, f"{base}/store")
