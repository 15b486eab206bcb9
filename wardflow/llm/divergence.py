"""How far the sources of each language differ in the words that they use."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.common import write_table
from wardflow.session import run_dir

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SHARE_UNITS = 1_000_000_000  # shares of words are whole numbers of billionths
MOST_TERMS = 200_000  # of a source held by a worker before it hands its sums on
TASK_ROWS = 200_000

# ASCII letters in lower case, all other ASCII as a space; the bytes of other characters stay.
TO_TERMS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str) -> list[str]:
    """Runs of letters and non-ASCII characters, A-Z in lower case."""
    return [term for term in text.encode().translate(TO_TERMS).decode().split(" ") if term]


def _sum_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the documents' count vectors per language and source, with the documents that hold each term."""
    for batch in batches:
        sums = defaultdict(lambda: (Counter(), Counter()))
        for text, lang, source in zip(batch["text"], batch["lang"], batch["source"]):
            found = terms(text)
            used, held = sums[lang, source]
            used.update(found)
            held.update(set(found))
            if len(used) > MOST_TERMS:
                yield _as_rows(lang, source, *sums.pop((lang, source)))
        for (lang, source), (used, held) in sums.items():
            if used:
                yield _as_rows(lang, source, used, held)


def _as_rows(lang: str, source: str, used: Counter, held: Counter) -> pd.DataFrame:
    found = pd.DataFrame({"term": list(used), "n": list(used.values()), "documents": [held[term] for term in used]})
    return found.assign(lang=lang, source=source)


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, source, term, n``: occurrences of each language's vocabulary in each of its sources.

    A language's vocabulary is every term that ``least_documents`` of its documents hold, with no
    limit to its size. It stays a table: neither the driver nor any task holds it whole.
    """
    sums = docs.mapInPandas(_sum_vectors, "lang string, source string, term string, n long, documents long")
    # One shuffle serves both sums: a term's sources lie in one partition.
    sums = sums.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = sums.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"))
    kept = kept.where(F.col("documents") >= least_documents).select("lang", "term", F.explode("uses").alias("use"))
    return write_table(kept.select("lang", "use.source", "term", "use.n"), run_dir(docs.sparkSession, "term-counts"))


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_sources(top: int) -> Callable[..., pd.DataFrame]:
    """Compare all sources of one language over one part of its vocabulary.

    A source's share of most terms is that of an absent one. So a pair's sum starts as if both
    lacked every term and is corrected where one or both have it.
    """

    def compare(key: tuple, counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        names, size = sources["source"].to_numpy(), int(sources["vocabulary"].iloc[0])
        n = len(names)
        sums = np.zeros((n, n), dtype=np.int64)
        best = pd.DataFrame({"source": [], "item": [], "value": []})
        if len(counts):
            counts = counts.sort_values("term", ignore_index=True)
            term, of, count = counts["term"].factorize()[0], np.searchsorted(names, counts["source"]), counts["n"].to_numpy()
            whole = sources["words"].to_numpy() + size
            absent = 1 + SHARE_UNITS // whole
            share = 1 + SHARE_UNITS * (count + 1) // whole[of]
            starts = np.flatnonzero(np.diff(term, prepend=-1))
            ends = np.append(starts[1:], len(term))
            common = 1 + SHARE_UNITS * (np.add.reduceat(count, starts) + 1) // (int(sources["words"].sum()) + size)

            more = share > common[term]
            value = _gap(share[more], common[term[more]])
            best = pd.DataFrame({"source": names[of[more]], "item": counts["term"].to_numpy()[more], "value": value})
            best = best.sort_values("value", ascending=False, kind="stable").groupby("source").head(top)

            neither = _gap(absent[:, None], absent[None, :])
            sums += len(starts) * neither
            for a in range(n):
                mine = np.flatnonzero(of == a)
                shares, often = np.unique(share[mine], return_counts=True)
                sums[a] += (often[:, None] * (_gap(shares[:, None], absent[None, :]) - neither[a])).sum(axis=0)
                sums[:, a] += (often[:, None] * (_gap(absent[None, :], shares[:, None]) - neither[:, a])).sum(axis=0)
                lengths = (ends - starts)[term[mine]]
                first = np.repeat(starts[term[mine]] - np.cumsum(lengths) + lengths, lengths)
                other = first + np.arange(len(first))
                p, q, b = np.repeat(share[mine], lengths), share[other], of[other]
                np.add.at(sums[a], b, _gap(p, q) - _gap(p, absent[b]) - _gap(absent[a], q) + neither[a, b])
        a, b = np.nonzero(~np.eye(n, dtype=bool))
        pairs = pd.DataFrame({"source": names[a], "item": names[b], "value": sums[a, b]})
        return pd.concat([pairs.assign(part="pair"), best.assign(part="term")]).assign(lang=key[0])

    return compare


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` over ``docs(text, lang, source)``.

    Part ``pair`` sets each source of a language against each other one, part ``term`` lists the
    ``top`` terms that a source uses more than its language does. A term's share of a source is
    1 + floor(10^9 * (occurrences + 1) / (all occurrences + vocabulary)); two shares p and q differ
    by floor((p - q)^2 / q), and a pair by the sum over the vocabulary. Rank 1 is the largest
    value, ties go by item. Null text, lang and source count as empty ones; a language without
    vocabulary has pairs of value 0. All sums are whole numbers, so results are exact.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = term_counts(docs, least_documents)
    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("vocabulary"))
    sources = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(sizes, "lang", "left")
    parts = max(1, -(-counts.count() // TASK_ROWS))
    everywhere = sources.fillna(0).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = counts.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    found = dealt.groupBy("lang", "slice").cogroup(everywhere.groupBy("lang", "slice")).applyInPandas(
        _compare_sources(top), "lang string, source string, part string, item string, value long"
    )
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = found.withColumn(
        "rank", F.expr("row_number() over (partition by lang, source, part order by value desc, item)")
    )
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of each language of the documents under ``root``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
