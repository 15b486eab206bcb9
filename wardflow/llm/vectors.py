"""Near-duplicate embeddings through a forest of random-projection trees with overlapping splits."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components, local_roots
from wardflow.llm.hot_keys import spread_join
from wardflow.plans.common import write_table
from wardflow.session import run_dir

SIMILAR = 0.9
TREES = 6  # and one more for every two levels, which keeps recall above 0.95 inside dense clusters of any depth
LEAF_ROWS = 1_000
MOST_LEVELS = 13  # 8,192 leaves a tree; beyond about 8 million vectors the leaves grow instead
SAMPLE_ROWS = 50_000  # vectors that the split points are fitted on
BLOCK_ROWS = 4_000


class Forest:
    """Trees that split at the median along one random direction per level.

    A vector within ``spill`` of a split point goes to both sides, so a close pair is parted
    only if it straddles the whole margin; several trees make that unlikely for all of them.
    """

    def __init__(self, sample: np.ndarray, levels: int, spill: float, trees: int = TREES, seed: int = 7):
        axes = np.random.default_rng(seed).standard_normal((trees, levels, sample.shape[1]))
        self.axes = axes / np.linalg.norm(axes, axis=2, keepdims=True)
        self.spill, self.levels = spill, levels
        self.splits = np.zeros((trees, 1 << levels))  # heap order, the root at 1
        for tree in range(trees):
            at = np.ones(len(sample), dtype=np.int64)
            for level in range(levels):
                along = sample @ self.axes[tree, level]
                middle = pd.Series(along).groupby(at).median()
                self.splits[tree, middle.index] = middle
                at = 2 * at + (along > self.splits[tree, at])

    def cells(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for every leaf of every tree that a vector lies in; cells number all trees' leaves."""
        found = []
        for tree in range(len(self.axes)):
            row, at = np.arange(len(unit)), np.ones(len(unit), dtype=np.int64)
            for level in range(self.levels):
                side = (unit @ self.axes[tree, level])[row] - self.splits[tree, at]
                low, high = side <= self.spill, side > -self.spill
                row, at = np.concatenate([row[low], row[high]]), np.concatenate([2 * at[low], 2 * at[high] + 1])
            found.append((row, at + (tree << (self.levels + 1))))
        return np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found])


def _unit(vectors: pd.Series) -> np.ndarray:
    whole = np.stack(vectors.to_numpy()).astype(np.float64)
    scaled = whole / np.abs(whole).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _met_before(a: pd.Series, b: pd.Series, cell: int) -> np.ndarray:
    """Whether rows of ``a`` and ``b`` share a cell numbered below ``cell``, where their pair was already counted."""
    earlier = sorted({c for cells in (*a, *b) for c in cells if c < cell})
    place = {c: i for i, c in enumerate(earlier)}
    marks = []
    for side in (a, b):
        mark = np.zeros((len(side), len(earlier)), dtype=np.float32)
        for row, cells in enumerate(side):
            mark[row, [place[c] for c in cells if c < cell]] = 1
        marks.append(mark)
    return marks[0] @ marks[1].T > 0


def _compare(similar: float):
    """Links among the rows of one cell, or between two of its blocks: counts and local groups, not pairs."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, low, high = (int(k) for k in key)
        rows = rows.sort_values("vec_id", ignore_index=True)
        block = rows["block"].to_numpy()
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        unit, copies, cells = _unit(rows["embedding"]), rows["copies"].to_numpy(), rows["cells"]
        counts, left, right = np.zeros(len(rows), dtype=np.int64), [], []
        for at in range(0, len(a), 1_000):
            part = a[at : at + 1_000]
            near = unit[part] @ unit[b].T >= similar
            near &= part[:, None] < b if low == high else True
            i, j = np.nonzero(near)
            if not len(i):
                continue
            left.append(part[i])
            right.append(b[j])
            some_a, some_b = np.unique(i), np.unique(j)
            new = near[np.ix_(some_a, some_b)] & ~_met_before(cells.iloc[part[some_a]], cells.iloc[b[some_b]], cell)
            counts[part[some_a]] += new @ copies[b[some_b]]
            counts[b[some_b]] += copies[part[some_a]] @ new
        if not left:
            return pd.DataFrame({"vec_id": [], "links": [], "low": []}, dtype="int64")
        ids = rows["vec_id"].to_numpy()
        root = local_roots(len(rows), np.concatenate(left), np.concatenate(right))
        linked = (counts > 0) | (root != np.arange(len(rows)))
        return pd.DataFrame({"vec_id": ids[linked], "links": counts[linked], "low": ids[root[linked]]})

    return compare


def tree_count(levels: int) -> int:
    return TREES + levels // 2


def similar_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors(vec_id, embedding)``.

    Every link is checked by its cosine in double precision. Equal vectors are compared once
    and counted as often as they occur. Vectors that are null, zero, hold null or non-finite
    components, or have no vec_id link with nothing, and vectors only with others of their length.
    """
    spark = vectors.sparkSession
    # Single-precision vectors travel as such; cosines are always taken in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(sound & F.col("vec_id").isNotNull())
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = write_table(distinct, run_dir(spark, "distinct-vectors"))

    lengths = distinct.groupBy(F.size("embedding").alias("length")).count().where("count > 1").collect()
    found = spark.createDataFrame([], "vec_id long, links long, low long")
    for length, count in lengths:
        found = found.unionByName(_links(distinct.where(F.size("embedding") == length), length, count, similar, kind))

    groups = connected_components(found.select(F.col("vec_id").alias("src"), F.col("low").alias("dst")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    labels = distinct.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    linked = spread_join(rows.withColumn("embedding", F.when(F.col("vec_id").isNotNull(), F.col("embedding"))), labels, "embedding", spread_by="vec_id")
    component = F.coalesce("component_id", "vec_id")
    return linked.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _links(distinct: DataFrame, dims: int, count: int, similar: float, kind: str) -> DataFrame:
    """``vec_id, links, low``: links found in each cell by ``count`` different vectors of ``dims`` components."""
    spark = distinct.sparkSession
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(count / LEAF_ROWS))))
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    spill = 0.4 * math.sqrt((2 - 2 * similar) / dims)  # of a barely similar pair's typical distance along an axis
    shared = spark.sparkContext.broadcast(Forest(_unit(sample), levels, spill, tree_count(levels)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, cell = shared.value.cells(_unit(batch["embedding"]))
            yield batch.assign(cells=pd.Series(cell).groupby(row).agg(list).to_numpy())

    dealt = write_table(
        distinct.mapInPandas(deal, f"embedding {kind}, vec_id long, copies long, cells array<long>"), run_dir(spark, "cells")
    )
    placed = dealt.withColumn("cell", F.explode("cells"))
    # A crowded cell is cut into blocks, and each pair of blocks is a task of its own.
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = placed.groupBy("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        _compare(similar), "vec_id long, links long, low long"
    )
    return write_table(found, run_dir(spark, "vector-links"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings under ``root`` at a cosine of 0.9."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
