import pytest

from tests.conftest import data_root
from wardflow.plans import tuning
from wardflow.plans.cohort import cohort_table


def auc(labels, scores):
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(scores, labels) if x for b, y in zip(scores, labels) if not y]
    return sum(pairs) / len(pairs)


def test_penalty_search(spark):
    rows = tuning.tune_readmission_model(spark, data_root("sf0.1")).orderBy("c").collect()
    best = max(rows, key=lambda r: r.mean_auc)
    assert [r.c for r in rows] == [0.001, 0.01, 0.1, 1.0, 10.0]
    assert [r.chosen for r in rows] == [int(r is best) for r in rows]
    assert [r.test_auc is None for r in rows] == [r is not best for r in rows] and best.test_auc > 0.6
