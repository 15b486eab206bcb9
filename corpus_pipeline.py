"""Turn raw documents into packed training sequences: language, copies, leaks, personal data, packing.

Each stage takes (spark, docs, folder of the input tables) and returns a DataFrame; all but the
last return the columns of the documents. Between stages the documents are written to the
shared folder, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import contamination, language, packing, personal, simhash
from wardflow.llm.columns import free_name
from wardflow.plans.common import write_table
from wardflow.session import run_dir


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key made from id and text, and tell its name: texts that share an id stay apart."""
    key = free_name(docs)
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def _as_input(keyed: DataFrame, key: str) -> DataFrame:
    return keyed.select(F.col(key).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled documents are written in.

    Texts that are null or have no letter go too. Without any labelled document all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    rows = docs.select("text", F.struct("*").alias("row"))  # so that no column of the documents is replaced
    return language.with_language(rows, model).where("not rejected").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of it."""
    keyed, key = _keyed(docs)
    groups = simhash.near_duplicates(_as_input(keyed, key)).select(F.col("doc_id").alias(key), "component_id").distinct()
    members = keyed.select(key, "doc_id").join(groups, key)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", key))[key].alias(key))
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark, re-parameterised ones included."""
    keyed, key = _keyed(docs)
    leaks = contamination.find_contamination(_as_input(keyed, key), spark.read.parquet(f"{root}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; every document stays, ``n_chars`` follows the new text."""
    clean = personal.redact(docs, personal.fit(docs))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed sequences' index."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), f"{folder}/{name}")
    return docs
