"""Exact histogram of encoded document lengths, and what every context limit would keep."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.encoding import share_tokenizer, word_table
from wardflow.operators.sequence import ordered_neighbours


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``n_tokens, documents``: how many documents encode to each length. Null texts have length 0."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_table(shared)
        for batch in batches:
            lengths = pd.Series([len(table.encode(t)) // 4 for t in batch["text"]], dtype="int64")
            counts = lengths.value_counts()
            yield pd.DataFrame({"n_tokens": counts.index, "documents": counts.to_numpy()})

    found = docs.select(F.col("text").cast("string")).mapInPandas(measure, "n_tokens long, documents long")
    return found.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add to each length L what a context limit of L tokens means for the whole corpus.

    documents_longer, tokens_longer   documents above L and their tokens
    tokens_kept                       tokens left when every document is cut at L
    share_within                      share of documents that fit, so the p-quantile of the
                                      length is the smallest L with share_within >= p
    """
    run = ordered_neighbours(
        histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents")), [], ["n_tokens"],
        bucket=F.floor(F.log2(F.col("n_tokens") + 1) * 64), running={"_docs": "documents", "_tokens": "tokens"},
        running_totals=True,
    )
    longer = F.col("_docs_total") - F.col("_docs")
    return run.select(
        "n_tokens", "documents", "tokens", longer.alias("documents_longer"),
        (F.col("_tokens_total") - F.col("_tokens")).alias("tokens_longer"),
        (F.col("_tokens") + F.col("n_tokens") * longer).alias("tokens_kept"),
        (F.col("_docs") / F.col("_docs_total")).alias("share_within"),
    )


def at_limit(sums: DataFrame, limit: int) -> DataFrame:
    """One row for any ``limit``, also one that no document has: documents cut and tokens kept."""
    fits = F.col("n_tokens") <= limit
    cut = F.coalesce(F.sum(F.when(~fits, F.col("documents"))), F.lit(0))
    return sums.agg(
        cut.alias("documents_cut"), (F.coalesce(F.sum(F.when(fits, F.col("tokens"))), F.lit(0)) + cut * limit).alias("tokens_kept")
    )


def length_quantile(sums: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents do not exceed; None without documents."""
    return sums.where(F.col("share_within") >= share - 1e-12).agg(F.min("n_tokens")).first()[0]


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """For each length among the documents under ``root``: totals, shares and truncated totals."""
    return with_suffix_sums(length_histogram(spark.read.parquet(f"{root}/documents.parquet")))
