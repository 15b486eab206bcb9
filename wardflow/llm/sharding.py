"""Cut a corpus into shards of near equal size that keep equal texts together, with SQL functions only."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.sequence import hash_bucket, ordered_neighbours
from wardflow.plans.common import write_table
from wardflow.session import run_dir

SHARDS = 16
FIRST_BITS, MORE_BITS = 16, 8  # the running totals are first known in 65,536 steps, each refined 256-fold on demand
SLOT_PARTS = 1_024  # rows of a shard are numbered in so many parts at once


class RunningTotals:
    """Running totals of a table too long for the driver, known in detail only where they are asked for.

    They are held as steps ``(lowest, highest, how many, shift)``; a step's totals agree in all but
    their last ``shift`` bits. A question that falls inside a step gets a bound and is noted;
    :meth:`learn` then reads all noted steps in detail with one Spark job.
    """

    def __init__(self, ends: DataFrame, total: int):
        self.ends, self.steps = ends, []
        whole = total.bit_length()
        self.unclear = {(whole, 0, max(0, whole - FIRST_BITS))}
        self.learn()

    def learn(self) -> None:
        found = None
        for shift, finer in {(s, f) for s, _, f in self.unclear}:
            inside = F.shiftright("upto", shift).isin([step for s, step, f in self.unclear if (s, f) == (shift, finer)])
            steps = self.ends.where(inside).groupBy(F.shiftright("upto", finer)).agg(F.min("upto"), F.max("upto"), F.count("*"))
            steps = steps.drop(steps.columns[0]).withColumn("shift", F.lit(finer))
            found = steps if found is None else found.union(steps)
        replaced = {(s, step) for s, step, _ in self.unclear}
        kept = [s for s in self.steps if (s[3], s[0] >> s[3]) not in replaced]
        self.steps = sorted(kept + [tuple(row) for row in found.collect()])
        self.lows, self.highs = [s[0] for s in self.steps], [s[1] for s in self.steps]
        self.unclear = set()

    def _note(self, low: int, shift: int) -> None:
        self.unclear.add((shift, low >> shift, max(0, shift - MORE_BITS)))

    def upto(self, x: int) -> int:
        """The largest total that is at most ``x``, 0 when there is none."""
        at = bisect_right(self.lows, x) - 1
        if at < 0:
            return 0
        low, high, count, shift = self.steps[at]
        if x < high and count > 2:
            self._note(low, shift)
        return high if x >= high else low

    def onward(self, x: int) -> int:
        """The smallest total that is at least ``x``, 0 when ``x`` is not positive."""
        if x <= 0:
            return 0
        low, high, count, shift = self.steps[bisect_left(self.highs, x)]
        if low < x and count > 2:
            self._note(low, shift)
        return low if low >= x else high


def smallest_capacity(totals: RunningTotals, total: int, largest: int, shards: int) -> int:
    """The least capacity with which filling one shard after the other places everything."""

    def fits(capacity: int) -> bool:
        filled = 0
        for _ in range(shards):
            filled = totals.upto(filled + capacity)
        return filled >= total

    low, high = max(largest, -(-total // shards)) - 1, total // shards + largest + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def even_cuts(totals: RunningTotals, total: int, capacity: int, shards: int) -> list[int]:
    """Running totals at which shards end: none exceeds ``capacity``, and each is as near to an even share as that allows."""
    least = [total]  # where each shard must end at the earliest for the rest to fit
    for _ in range(shards - 1):
        least.insert(0, totals.onward(least[0] - capacity))
    cuts, start = [], 0
    for left, earliest in zip(range(shards, 1, -1), least):
        even = start + (total - start) // left
        below, above = totals.upto(even), totals.onward(even)
        near = below if even - below <= above - even else above
        start = min(max(near, earliest), totals.upto(start + capacity))
        cuts.append(start)
    return cuts


def contiguous_shards(groups: DataFrame, shards: int = SHARDS) -> tuple[list[int], list[int]]:
    """Cut ``groups(key, size)``, in order of ``key``, into runs whose largest total is as small as can be.

    Returns the last key of each run but the final one, and the keys of groups as large as a
    whole even share: those get a shard of their own, so that the others stay even.
    """
    total, largest = groups.agg(F.sum("size"), F.max("size")).first()
    alone, left = [], total or 0
    for key, size in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if size * (shards - len(alone)) < left or size == left:
            largest = size
            break
        alone.append(key)
        left -= size
    runs = shards - len(alone)
    if not left or runs == 1:
        return [], alone
    rest = groups.where(~F.col("key").isin(alone)) if alone else groups
    ends = ordered_neighbours(rest, [], ["key"], bucket=hash_bucket(F.col("key")), running={"upto": "size"})
    ends = write_table(ends.select("key", "upto"), run_dir(groups.sparkSession, "shard-totals"))
    totals = RunningTotals(ends, left)
    while True:
        cuts = even_cuts(totals, left, smallest_capacity(totals, left, largest, runs), runs)
        if not totals.unclear:
            break
        totals.learn()
    keys = dict(ends.where(F.col("upto").isin(cuts)).select("upto", "key").collect())
    return [keys.get(cut, -(1 << 63)) for cut in cuts], alone


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, text, shard, slot`` for every row of ``docs(doc_id, text)``.

    Equal texts form a group that no cut divides; null counts as the empty text. Groups lie in
    the order of their text's hash, so shards are random mixes of the corpus, and a later copy of
    a text belongs to the same shard. A text weighs its UTF-8 bytes plus 1. The largest shard is
    as light as whole groups allow. ``slot`` numbers a shard's rows from 0 without gaps. Other
    columns are left out; repeated rows and rows without a doc_id are placed like any other.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).cast("int")
    weighed = rows.select(key.alias("key"), part.alias("part"), text_size("text").alias("size"))
    weighed = write_table(weighed, run_dir(spark, "document-sizes"))
    groups = write_table(weighed.groupBy("key").agg(F.sum("size").alias("size")), run_dir(spark, "text-sizes"))
    cuts, alone = contiguous_shards(groups, shards)

    def shard(key):
        run = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda cut: cut < key))
        own = F.array_position(F.lit(alone).cast("array<long>"), key).cast("int")
        return F.when(own > 0, len(cuts) + own).otherwise(run) if alone else run

    # At most shards x SLOT_PARTS counts, whatever the corpus size.
    counts = weighed.groupBy(shard(F.col("key")).alias("shard"), "part").count()
    before = F.expr("sum(count) over (partition by shard order by part rows between unbounded preceding and 1 preceding)")
    starts = counts.select("shard", "part", F.coalesce(before, F.lit(0)).alias("start"))
    placed = rows.select("*", key.alias("key"), part.alias("part")).withColumn("shard", shard(F.col("key")))
    numbered = placed.withColumn("row", F.expr("row_number() over (partition by shard, part order by doc_id, key)"))
    return numbered.join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "text", "shard", (F.col("start") + F.col("row") - 1).alias("slot")
    )


def text_size(text: str):
    """UTF-8 bytes of a text plus 1, so that empty texts weigh something too; null has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document under ``root``, with the text's size and checksum."""
    placed = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select(
        "doc_id", text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
