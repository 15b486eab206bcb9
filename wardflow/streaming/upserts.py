"""An upsert log: each micro-batch writes its changed rows under ``batch_id=<n>``.

Replaying a batch after a failure overwrites the same folder, so the log is idempotent;
the current table is, per key, the row from the highest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")


def current(spark: SparkSession, log_dir: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Latest row per key across all batches of the log."""
    log = spark.read.parquet(log_dir)
    value_cols = [c for c in columns if c not in key]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("__v")
    )
    return latest.select(*key, *[F.col(f"__v.{c}").alias(c) for c in value_cols]).select(*columns)


def stream_source(path: str) -> str:
    """A streaming file source for ``path``: folders as they are, a single file via a glob
    that matches only it (streaming sources list a folder or a pattern, not one file)."""
    import os

    local = path.replace("file:", "", 1) if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        head, name = os.path.split(path.rstrip("/"))
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path
