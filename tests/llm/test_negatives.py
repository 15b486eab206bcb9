import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import negatives


def brute_force(rows):
    usable = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows
              if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for anchor, (label, a) in usable.items():
        if anchor % 5:
            continue
        scores = sorted((-int(a[: len(v)] @ v[: len(a)]), i, of) for i, (of, v) in usable.items() if i != anchor)
        for positive, i in [(-s, i) for s, i, of in scores if of == label][:5]:
            window = [(j, -s) for s, j, of in scores if of != label and 30 * positive <= -100 * s <= 90 * positive]
            found += [(anchor, i, rank, j, positive, s) for rank, (j, s) in enumerate(window[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize(("rows", "anchors"), [(20_000, 10_000), (40, 15)])
def test_matches_brute_force(spark, monkeypatch, rows, anchors):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", rows)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", anchors)
    monkeypatch.setattr(negatives, "BATCH", 8)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 12)) / 4
    table = [(n, (centres[n % 6] + draw.standard_normal(12) / 6).tolist(), int(draw.integers(0, 4)) if n % 3 else 1) for n in range(260)]
    table += [(300 + n, table[5][1], n % 3) for n in range(30)]  # ties
    table += [(n, v, 1) for n, v in zip(range(400, 440, 5), [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12, [], [0.5] * 3, [1e4] * 12])]
    table += [(None, [0.1] * 12, 1), (500, [0.1] * 12, None), (505, [0.3] * 12, 77)]
    frame = spark.createDataFrame([(*r, 1.5, "own") for r in [*table, table[0]]], "vec_id long, embedding array<double>, label int, score double, windows string")
    got = negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(table)


def test_no_vectors(spark):
    frame = spark.createDataFrame([(5, None, 1)], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(frame, F.lit(True)).count() == 0
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
