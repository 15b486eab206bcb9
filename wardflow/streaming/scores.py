"""Readmission risks kept current as discharged stays arrive as a stream, in any order.

Before the stream starts, a model of earlier patients is stored, with what the tables at rest
say about each stay: its comorbidities and event counts. Each micro-batch then

1. keeps the stays of the patients to be scored, in folders by patient bucket,
2. rebuilds the cohort rows of the patients it touches, as a new stay changes the history of
   the stays after it, reading only these patients' buckets,
3. scores them with the stored model and upserts the scores by ``hadm_id``.

Writes go to folders named by the batch id, so a batch that is replayed after a stop
overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators.cohort import cohort_rows
from wardflow.operators.comorbidity import comorbidity_profile
from wardflow.operators.episodes import STAY_FEATURE_SOURCE
from wardflow.operators.features import fill_missing
from wardflow.operators.training import fit_model, load_model
from wardflow.operators.utilization import event_counts
from wardflow.plans.common import runs_path
from wardflow.plans.validation import by_period
from wardflow.session import run_dir
from wardflow.sources.staging import STUDY_TABLES, study_table
from wardflow.sources.tables import HOSP_SCHEMAS, input_state, path_exists, read_table
from wardflow.streaming.upserts import current, stream_source, write_batch

STAY_SCHEMA = T.StructType([HOSP_SCHEMAS["admissions"][c] for c in STAY_FEATURE_SOURCE])
STORED_SCHEMA = T.StructType([*STAY_SCHEMA, T.StructField("bucket", T.IntegerType())])
SCORE_COLUMNS = ["hadm_id", "subject_id", "score"]
PATIENT_BUCKETS = 64


def prepare(spark: SparkSession, root: str) -> str:
    """Store the model and the facts at rest for scoring the newest period's patients; returns their folder."""
    folder = run_dir(spark, "discharge-scores")
    earlier, newest = by_period(spark, root)
    fit_model(earlier, f"{folder}/train").save(spark, f"{folder}/model")
    period = newest.select("anchor_year_group").first()[0]
    patients = read_table(spark, root, "patients", ["subject_id", "gender", "anchor_age", "anchor_year_group"])
    patients.where(F.col("anchor_year_group") == period).drop("anchor_year_group").write.parquet(f"{folder}/patients")
    diagnoses, procedures, prescriptions, labs = (study_table(spark, root, name) for name in STUDY_TABLES[2:])
    comorbidity_profile(diagnoses, read_table(spark, root, "comorbidity_codes")).write.parquet(f"{folder}/profiles")
    event_counts(procedures, prescriptions, labs).write.parquet(f"{folder}/counts")
    return folder


def _rescore(spark: SparkSession, prepared: str, store: str):
    model = load_model(spark, f"{prepared}/model")
    patients, profiles, counts = (spark.read.parquet(f"{prepared}/{name}") for name in ("patients", "profiles", "counts"))

    def fn(batch: DataFrame, batch_id: int) -> None:
        arrived = f"{store}/stays/batch_id={batch_id}"
        bucket = F.pmod(F.xxhash64("subject_id"), F.lit(PATIENT_BUCKETS)).cast("int")
        stays = batch.where("hadm_id is not null").join(patients.select("subject_id"), "subject_id", "left_semi")
        stays = stays.select(*STAY_FEATURE_SOURCE, bucket.alias("bucket")).hint("rebalance", "bucket")
        stays.write.mode("overwrite").partitionBy("bucket").parquet(arrived)

        touched = spark.read.schema(STORED_SCHEMA).parquet(arrived).select("subject_id", "bucket").distinct()
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        seen = spark.read.schema(STORED_SCHEMA).parquet(f"{store}/stays").where(F.col("bucket").isin(buckets))
        seen = seen.join(touched.select("subject_id"), "subject_id", "left_semi").dropDuplicates(["hadm_id"])
        cohort = cohort_rows(seen, patients, profiles, counts)
        scored = model.score_filled(fill_missing(cohort, ["subject_id"]), ["subject_id"])
        write_batch(scored.select(*SCORE_COLUMNS), f"{store}/scores", batch_id)

    return fn


def start(
    spark: SparkSession, source: str, prepared: str, store: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
):
    """Score the stays that arrive at ``source`` with what :func:`prepare` stored; returns the StreamingQuery."""
    reader = spark.readStream.schema(STAY_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(stream_source(source)).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_rescore(spark, prepared, store))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def result(spark: SparkSession, store: str) -> DataFrame:
    """Current score of every stay seen so far that was survived."""
    return current(spark, f"{store}/scores", ["hadm_id"], SCORE_COLUMNS)


def stream_discharge_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score ``root``'s stays of the newest period's patients as a stream until it has caught up.

    A later call goes on where the last one stopped, with the same stored model.
    """
    base = runs_path(spark, root, f"stream-discharge_scores-{input_state(spark, root, [*STUDY_TABLES, 'comorbidity_codes'])}")
    if not path_exists(spark, f"{base}/prepared/_SUCCESS"):
        spark.createDataFrame([(prepare(spark, root),)], "folder string").write.mode("overwrite").parquet(f"{base}/prepared")
    prepared = spark.read.parquet(f"{base}/prepared").first()["folder"]
    start(spark, f"{root.rstrip('/')}/admissions.parquet", prepared, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    return result(spark, f"{base}/store")
