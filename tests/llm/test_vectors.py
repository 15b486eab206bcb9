import numpy as np
import pytest

from wardflow.llm import vectors


def brute_force(rows):
    ids = [i for i, _ in rows]
    usable = [v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    unit = np.array([np.array(v) / np.linalg.norm(v) if ok else np.zeros(16) for (_, v), ok in zip(rows, usable)])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    low = np.array(ids)
    while True:
        new = np.minimum(low, np.where(near, low[None, :], 1 << 40).min(axis=1))
        if (new == low).all():
            return sorted((i, int(n), int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(axis=1), low))
        low = new


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF_ROWS", 100)  # so that the trees split
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 60)
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((120, 16))
    some = [c + draw.standard_normal(16) * draw.choice([0.05, 0.2]) for c in centres for _ in range(4)]
    some += [some[0]] * 40 + [some[1] * 1e200, some[2] * 1e-200]
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(3 * i + 1, v if v is None or isinstance(v, list) else v.tolist()) for i, v in enumerate([*some, *odd])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cell string")
    got = sorted(tuple(r) for r in vectors.similar_vectors(frame).collect())
    with np.errstate(all="ignore"):
        expected = brute_force([(i, [x / max(map(abs, v)) for x in v] if v and None not in v and any(v) else v) for i, v in rows])
    links, found = sum(r[1] for r in expected), sum(r[1] for r in got)
    assert [r[0] for r in got] == [r[0] for r in expected]
    assert all(a[1] <= b[1] for a, b in zip(got, expected)) and found >= 0.97 * links


@pytest.mark.parametrize("levels", [6, 10, 12])
def test_pairs_of_a_dense_cluster_meet_at_any_depth(levels):
    draw = np.random.default_rng(levels)
    points = draw.standard_normal(64) / 8 + 0.3 * draw.standard_normal((20_000, 64)) / 8
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    some = points[:400]
    a, b = np.nonzero(np.triu(some @ some.T >= 0.9, 1))
    row, cell = vectors.Forest(points, levels, 0.4 * (0.2 / 64) ** 0.5, vectors.tree_count(levels)).cells(some)
    cells = [set() for _ in some]
    for r, c in zip(row.tolist(), cell.tolist()):
        cells[r].add(c)
    assert np.mean([not cells[i].isdisjoint(cells[j]) for i, j in zip(a[::50], b[::50])]) >= 0.93


def test_vectors_link_with_others_of_their_length(spark):
    rows = [(1, [1.0, 0.1]), (2, [1.0, 0.0]), (3, [1.0, 0.1, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(r.component_id for r in vectors.similar_vectors(frame).collect()) == [1, 1, 3, 3, 5]


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vectors.similar_vectors(frame).collect()] == [(1, 0, 1, True)]
    assert vectors.similar_vectors(frame.limit(0)).count() == 0
