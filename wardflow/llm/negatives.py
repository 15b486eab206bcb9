"""Hard negatives: rows of another label that score just below an anchor's nearest rows of its own."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.hot_keys import spread_join
from wardflow.plans.common import write_table
from wardflow.session import run_dir

POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90  # per cent of the positive's score that a negative's must reach and may not exceed
SCALE = 256
LARGEST = 2.0**26  # of a scaled component, so that scores of up to 2,048 dimensions fit into a long
BLOCK_ROWS, BLOCK_ANCHORS, BATCH = 20_000, 10_000, 256
THRESHOLDS = 6  # steps from the best possible score to the lowest wanted one
ANY_SCORE = 1 << 62


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    whole = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        whole[row, : len(vector)] = vector
    return whole


def _remaining(squares: np.ndarray) -> np.ndarray:
    """For each row and dimension: the norm of the row from that dimension on."""
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])


class RowIndex:
    """Rows and anchors by dimension, strongest first; the weak last dimensions are left out of the index.

    What the left-out dimensions can add to a score is bounded by the norms there, so they are
    read only for rows that can still reach an anchor's threshold.
    """

    def __init__(self, anchors: np.ndarray, rows: np.ndarray, thresholds: np.ndarray):
        order = np.argsort(-(anchors**2).sum(axis=0) * (rows**2).sum(axis=0))
        anchors, rows = anchors[:, order], rows[:, order]
        anchor_norms, row_norms = (np.pad(_remaining(m**2), ((0, 0), (0, 1))) for m in (anchors, rows))
        covered = anchor_norms.max(axis=0) * row_norms.max(axis=0) < max(thresholds.min(), 1)
        self.indexed = int(np.argmax(covered))  # from here on no row can reach a threshold by itself
        exact = np.float64 if anchor_norms[:, 0].max() * row_norms[:, 0].max() < 2**52 else np.int64
        self.anchors, self.rows = anchors.astype(exact), rows.astype(exact)
        self.anchor_rest, self.row_rest = anchor_norms[:, self.indexed], row_norms[:, self.indexed]

    def partial_scores(self, anchors: slice) -> np.ndarray:
        return self.anchors[anchors, : self.indexed] @ self.rows[:, : self.indexed].T

    def most(self, anchor: int, partial: np.ndarray) -> np.ndarray:
        """The highest score each row can have, given its partial one."""
        rest = self.anchor_rest[anchor] * self.row_rest
        return partial + rest + 1e-9 * (np.abs(partial) + rest) + 1e-6

    def scores(self, anchor: int, partial: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return partial[rows] + self.rows[rows, self.indexed :] @ self.anchors[anchor, self.indexed :]


def _fill(same_label: bool, wanted: int) -> Callable[..., pd.DataFrame]:
    """The best ``wanted`` rows of one block for each window of each anchor."""

    def fill(key: tuple, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = {"anchor_id": [], "positive_id": [], "vec_id": [], "score": []}
        if not len(anchors) or not len(rows):
            return pd.DataFrame(found, dtype="int64")
        rows = rows.sort_values("vec_id", ignore_index=True)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
        a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
        best = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1).max()
        high = np.minimum(best, [max(w["high"] for w in windows) for windows in anchors["windows"]])
        low = np.maximum(-best - 1, [min(w["low"] for w in windows) for windows in anchors["windows"]])
        steps = np.linspace(high, np.minimum(low, high), THRESHOLDS + 1)[1:]
        index = RowIndex(a, b, steps[0])
        for at, (anchor, label, windows) in enumerate(zip(anchors["anchor_id"], anchors["label"], anchors["windows"])):
            if at % BATCH == 0:
                batch = index.partial_scores(slice(at, at + BATCH))
            partial = batch[at % BATCH]
            most = np.where((labels == label) == same_label, index.most(at, partial), -np.inf)
            most[ids == anchor] = -np.inf
            for threshold in steps[:, at]:
                able = np.flatnonzero(most >= threshold)
                score = index.scores(at, partial, able)
                inside = [np.flatnonzero((score >= max(w["low"], threshold)) & (score <= w["high"])) for w in windows]
                if all(len(some) >= wanted or threshold <= w["low"] for some, w in zip(inside, windows)):
                    break
            for window, some in zip(windows, inside):
                some = some[np.argsort(-score[some], kind="stable")[:wanted]]
                found["anchor_id"] += [anchor] * len(some)
                found["positive_id"] += [window["positive_id"]] * len(some)
                found["vec_id"] += ids[able[some]].tolist()
                found["score"] += score[some].astype(np.int64).tolist()
        return pd.DataFrame(found, dtype="int64")

    return fill


def _search(anchors: DataFrame, rows: DataFrame, pieces: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """Set every block of anchors against every block of rows on its shelf.

    ``pieces(shelf, piece, block)`` lists the pairs of blocks; all three tables share ``shelf``.
    """
    placed = anchors.join(pieces, ["shelf", "block"])
    dealt = rows.join(pieces, ["shelf", "piece"])
    keys = ["shelf", "piece", "block"]
    return placed.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
        _fill(same_label, wanted), "anchor_id long, positive_id long, vec_id long, score long"
    )


def _best(found: DataFrame, wanted: int) -> DataFrame:
    ranked = found.withColumn(
        "rank", F.expr("row_number() over (partition by anchor_id, positive_id order by score desc, vec_id)")
    )
    return ranked.where(F.col("rank") <= wanted)


def fill_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, wanted: int, folder: str) -> DataFrame:
    """``anchor_id, positive_id, vec_id, score, rank``: the best ``wanted`` rows for each window of each anchor.

    ``anchors(anchor_id, label, vector, windows)`` has windows (positive_id, low, high) of scores.
    The first block of rows is searched first. A window that it fills need not look below its
    worst find in the other blocks, so each of them returns few rows.
    """
    shelf = F.col("label") if same_label else F.lit(0).cast("long")
    anchors, rows = anchors.withColumn("shelf", shelf), rows.withColumn("shelf", shelf)
    sizes = write_table(
        rows.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("pieces")).join(
            anchors.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("blocks")), "shelf"
        ), f"{folder}/blocks",
    )

    def deal(table: DataFrame, key: str, count: str, name: str) -> DataFrame:
        counted = spread_join(table, sizes.select("shelf", count), "shelf", spread_by=key).where(F.col(count).isNotNull())
        return counted.withColumn(name, F.pmod(F.xxhash64(key), F.col(count))).drop(count)

    anchors = write_table(deal(anchors, "anchor_id", "blocks", "block"), f"{folder}/anchors")
    rows = write_table(deal(rows, "vec_id", "pieces", "piece"), f"{folder}/rows")
    last = F.lit(1).cast("long")
    pieces = sizes.select("shelf", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - last)).alias("piece"))
    pieces = pieces.select("shelf", "piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - last)).alias("block"))

    first = write_table(_search(anchors, rows, pieces.where("piece = 0"), same_label, wanted), f"{folder}/first")
    worst = first.groupBy("anchor_id", "positive_id").agg(F.min("score").alias("worst"), F.count("*").alias("n")).where(F.col("n") == wanted)
    known = worst.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("positive_id", "worst"))).alias("worst"))
    raised = F.transform("windows", lambda w: F.struct(
        w["positive_id"].alias("positive_id"),
        F.greatest(w["low"], F.col("worst")[w["positive_id"]]).alias("low"), w["high"].alias("high"),
    ))
    bounded = anchors.join(known, "anchor_id", "left").withColumn("windows", raised).drop("worst")
    rest = _search(bounded, rows, pieces.where("piece > 0"), same_label, wanted)
    return write_table(_best(first.unionByName(rest), wanted), f"{folder}/best")


def _window(positive: Column, low: Column, high: Column) -> Column:
    return F.struct(positive.cast("long").alias("positive_id"), low.cast("long").alias("low"), high.cast("long").alias("high"))


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors(vec_id, label, embedding)`` are scaled to whole numbers, and a score is the inner
    product with the anchor. An anchor is a row for which ``anchor`` holds. Its positives are the
    best other rows of its label; for each, the negatives are the best rows of other labels that
    score ``low`` to ``high`` per cent of the positive's score. Ties go to the smaller vec_id.

    Rows take no part when vec_id, label or embedding is null, or a component is null, not finite
    or too large for exact scores. Of rows that share a vec_id one counts, the smallest. Short
    vectors count as filled up with zeros. Other columns are left out.
    """
    folder = run_dir(vectors.sparkSession, "hard-negatives")
    numbers = F.col("embedding").cast("array<double>")
    scaled = F.transform(numbers, lambda x: F.floor(x * SCALE).cast("double"))
    rows = vectors.where(F.forall(numbers, lambda x: F.abs(x) <= LARGEST / SCALE)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")
    ).dropna()
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    rows = write_table(rows, f"{folder}/vectors")
    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    rows = rows.select("vec_id", "label", "vector")

    anything = F.array(_window(F.lit(-1), F.lit(-ANY_SCORE), F.lit(ANY_SCORE)))
    near = fill_windows(anchors.withColumn("windows", anything), rows, True, positives, f"{folder}/positives")
    near = near.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole-number bounds: low per cent rounded up, high per cent rounded down.
    window = _window(F.col("positive_id"), F.expr(f"({low} * positive_score + 99) div 100"), F.expr(f"({high} * positive_score) div 100"))
    windows = near.groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    found = fill_windows(anchors.join(windows, "anchor_id"), rows, False, negatives, f"{folder}/negatives")
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
