"""Near-duplicate documents by SimHash fingerprints, paired through vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components, local_roots
from wardflow.llm.hot_keys import spread_join
from wardflow.plans.common import write_table
from wardflow.session import run_dir

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
SAMPLE_ROWS = 50_000  # fingerprints that the shared top of the tree is fitted on
SHARD_ROWS = 100_000
LEAF_ROWS = 400


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: a bit is set when over half of the shingle hashes have it set.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found])
    last = ends[words - 1 :].tolist() or [len(line) + 1]
    hashes = np.array([xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip([0, *ends.tolist()], last)], dtype=">u8")
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        set_in += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": [fingerprint(t, words) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(compute, "doc_id long, print long")


def _bits(prints: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((prints ^ other).view(np.uint64)).astype(np.int64)


def plant(sample: np.ndarray, depth: int) -> tuple | None:
    """Vantage-point tree of ``depth`` levels: (vantage, radius, inside, outside); None is a shard."""
    if not depth or len(sample) < 2:
        return None
    away = _bits(sample, sample[0])
    radius = int(np.median(away))
    return sample[0], radius, plant(sample[away <= radius][1:], depth - 1), plant(sample[away > radius], depth - 1)


def _split(prints: np.ndarray, home: np.ndarray, vantage: np.int64, radius: int, reach: int):
    """Who goes inside and who outside: masks, and who is at home there.

    By the triangle bound two fingerprints within ``reach`` bits differ by at most ``reach`` in
    their distance to the vantage. A fingerprint is at home on one side; one just outside
    also visits the inside, so a pair that the boundary parts still meets once.
    """
    away = _bits(prints, vantage)
    inside = away <= radius
    return (away <= radius + reach, home & inside), (~inside | (~home & (away > radius - reach)), home & ~inside)


def route(tree: tuple | None, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, rows, at home) for every shard of the tree that some of ``prints`` belong to or visit."""
    todo = [(tree, 1, np.arange(len(prints)), np.ones(len(prints), dtype=bool))]
    while todo:
        node, name, rows, home = todo.pop()
        if node is None:
            yield name, rows, home
            continue
        sides = _split(prints[rows], home, node[0], node[1], reach)
        todo += [(below, 2 * name + k, rows[there], at_home[there]) for k, (below, (there, at_home)) in enumerate(zip(node[2:], sides)) if there.any()]


def near_pairs(prints: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs at most ``reach`` bits apart, of which at least one is at home in this shard."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    todo = [(np.arange(len(prints)), home)]
    while todo:
        rows, here = todo.pop()
        own = rows[here]
        if len(rows) > LEAF_ROWS and len(own):
            radius = int(np.median(_bits(prints[own], prints[own[0]])))
            sides = _split(prints[rows], here, prints[own[0]], radius, reach)
            if max(there.sum() for there, _ in sides) < 0.95 * len(rows):
                todo += [(rows[there], at_home[there]) for there, at_home in sides]
                continue
        for at in range(0, len(own), 512):  # a leaf, or a cluster that no vantage point can part
            a, b = np.nonzero(_bits(prints[own[at : at + 512], None], prints[rows]) <= reach)
            a, b = own[at + a], rows[b]
            left.append(a[a != b])
            right.append(b[a != b])
    return np.concatenate(left), np.concatenate(right)


def _links(reach: int):
    """Join each shard's near pairs into local groups and link every member to its group's smallest id."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        ids = rows["doc_id"].to_numpy()
        root = local_roots(len(ids), *near_pairs(rows["print"].to_numpy(), rows["home"].to_numpy(), reach))
        member = root != np.arange(len(ids))
        return pd.DataFrame({"src": ids[member], "dst": ids[root[member]]})

    return link


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, reach: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs``.

    Fingerprints at most ``reach`` bits apart link; component_id is the smallest doc_id that
    links lead to, the row's own included. Equal fingerprints are compared once. Empty and
    null texts share fingerprint 0. A row without doc_id takes the group of its exact
    fingerprint, or null; repeated rows are returned as often as they occur.
    """
    spark = docs.sparkSession
    found = write_table(fingerprints(docs, words), run_dir(spark, "fingerprints"))
    distinct = found.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    distinct = write_table(distinct, run_dir(spark, "distinct-fingerprints"))

    levels = max(0, math.ceil(math.log2(max(1, distinct.count()) / SHARD_ROWS)))
    sample = distinct.orderBy(F.xxhash64("print")).limit(SAMPLE_ROWS).toPandas() if levels else None
    tree = plant(sample["print"].to_numpy(), levels) if levels else None

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, rows, home in route(tree, batch["print"].to_numpy(), reach):
                yield batch.iloc[rows].assign(shard=shard, home=home)

    dealt = distinct.mapInPandas(deal, "print long, doc_id long, shard long, home boolean")
    links = dealt.groupBy("shard").applyInPandas(_links(reach), "src long, dst long")
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    labels = distinct.join(groups, "doc_id", "left").select("print", F.coalesce("component", "doc_id").alias("component_id"))
    return spread_join(found, labels, "print", spread_by="doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
