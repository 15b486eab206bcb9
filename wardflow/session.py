"""Session helpers: the shared work folder and a local session for tests and scripts."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location (``spark.checkpoint.dir``).

    Staged tables, cohort tables, stream checkpoints and reports default to this folder so
    that every executor sees them and they survive the loss of any one executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder or pass an explicit path"
        )
    return "/".join([base.rstrip("/"), "wardflow", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.setCheckpointDir`` follow ``spark.checkpoint.dir``; return it."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared location."""
    return shared_dir(spark, job, uuid.uuid4().hex[:12])


def run_name() -> str:
    """A new folder name; later runs have names that sort later."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def local_session(checkpoint_dir: str, partitions: int = 8, cpus: str = "*") -> SparkSession:
    """A local session with the settings the library expects (UI off, AQE on)."""
    os.makedirs(checkpoint_dir, exist_ok=True)
    spark = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName("wardflow")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
