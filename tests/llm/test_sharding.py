from bisect import bisect_right

import numpy as np
import pytest

from tests.llm.texts import prose
from wardflow.llm import sharding


def least_capacity(sizes: list[int], shards: int) -> int:
    ends = np.cumsum(sizes).tolist()
    capacity = max(sizes)
    while True:
        filled = 0
        for _ in range(shards):
            filled = ends[bisect_right(ends, filled + capacity) - 1]
        if filled == ends[-1]:
            return capacity
        capacity += 1


@pytest.mark.parametrize(("count", "shards"), [(400, 7), (30, 16), (5, 8), (1, 3)])
def test_the_largest_run_is_as_small_as_can_be(spark, monkeypatch, count, shards):
    monkeypatch.setattr(sharding, "FIRST_BITS", 4)  # so that totals are refined several times
    monkeypatch.setattr(sharding, "MORE_BITS", 2)
    draw = np.random.default_rng(count)
    keys = sorted(int(k) for k in draw.integers(-(1 << 63), (1 << 63) - 1, count))
    sizes = [int(s) for s in draw.integers(1, 900, count)]
    cuts, alone = sharding.contiguous_shards(spark.createDataFrame(list(zip(keys, sizes)), "key long, size long"), shards)
    rest = [(k, s) for k, s in zip(keys, sizes) if k not in alone]
    runs = np.zeros(shards, dtype=int)
    for key, size in rest:
        runs[sum(cut < key for cut in cuts)] += size
    assert len(cuts) + len(alone) < shards
    if rest:
        assert runs.max() == least_capacity([s for _, s in rest], shards - len(alone))
    for size in (s for k, s in zip(keys, sizes) if k in alone):
        assert size >= sum(sizes) / shards or size >= sum(s for _, s in rest) / (shards - len(alone))


def place(spark, rows, shards):
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, key int")
    placed = sharding.shard_documents(docs, shards).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.text or "") for r in placed) == sorted((r[0] is None, r[0], r[1] or "") for r in rows)
    for shard in {r.shard for r in placed}:
        assert 0 <= shard < shards
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    for text in {r.text or "" for r in placed}:
        assert len({r.shard for r in placed if (r.text or "") == text}) == 1
    return placed


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [prose(5 + n % 40, n) for n in range(600)] + [prose(8, 1)] * 30 + ["", None, None, "ÄÖ 漢字"] + [prose(9_000, 2)]
    rows = [(n, text, "own", 1) for n, text in enumerate(texts)] + [(3, texts[3], "own", 1)] * 2
    weight = {}
    for r in place(spark, rows, 4):
        weight[r.shard] = weight.get(r.shard, 0) + len((r.text or "").encode()) + 1
    assert len(weight) == 4
    even = sorted(weight.values())[:3]  # the very long text has a shard of its own
    assert max(even) < 1.03 * min(even)


def test_a_text_that_holds_most_rows_has_its_own_shard(spark):
    placed = place(spark, [(n, "same" if n % 3 else prose(6, n), "own", 1) for n in range(300)], 5)
    own = {r.shard for r in placed if r.text == "same"}
    assert {r.text for r in placed if r.shard in own} == {"same"}
    assert len({r.shard for r in placed}) == 5


def test_few_or_no_documents(spark):
    assert place(spark, [(None, None, None, None)], 16)[0].slot == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_documents(docs).count() == 0
