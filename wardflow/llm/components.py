"""Connected components: within one task with NumPy, and over a whole edge table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.hot_keys import spread_join
from wardflow.plans.common import write_table
from wardflow.session import run_dir


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by the edges (a[i], b[i]): the smallest node each one reaches."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if np.array_equal(low, root):
            return root
        root = low


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(src, dst)``; component is its smallest reachable node.

    Alternating star contraction: each round hangs a node's larger neighbours under its
    smallest neighbour, then its smaller ones, until every edge points at a root. The rounds
    grow with the logarithm of the longest chain. Each round's edges are a written table, so
    lost executors repeat one round at most. Repeated edges and self-edges change nothing.
    """
    folder = run_dir(edges.sparkSession, "components")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low")
    ).distinct()
    links, before = write_table(links, f"{folder}/0"), None
    for step in range(1, 100):
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        wide = _hang(both).where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        narrow = _hang(wide.distinct())
        links = narrow.select(F.explode(F.array("low", "node")).alias("node"), F.col("least").alias("low"))
        links = write_table(links.where("node <> low").distinct(), f"{folder}/{step}")
    return nodes.join(links.groupBy("node").agg(F.min("low").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _hang(links: DataFrame) -> DataFrame:
    """Each link with ``least``, the smallest of its node and all the node's neighbours."""
    least = links.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
    return spread_join(links, least, "node", spread_by="low")
