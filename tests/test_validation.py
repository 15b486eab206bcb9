import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardflow.operators import features as fx
from wardflow.plans import validation
from wardflow.plans.cohort import cohort_table


def newton_scores(train, test):
    """The study's logistic regression from its definition: balanced weights, scaled inputs, C = 1."""
    x, y = np.array([r.features.toArray() for r in train]), np.array([r.label for r in train])
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = 1
    a = np.c_[(x - mean) / spread, np.ones(len(x))]
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    penalty, beta = np.append(np.ones(x.shape[1]), 0), np.zeros(a.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ beta))
        beta -= np.linalg.solve(a.T @ (a * (weight * p * (1 - p))[:, None]) + np.diag(penalty), a.T @ (weight * (p - y)) + penalty * beta)
    b = (np.array([r.features.toArray() for r in test]) - mean) / spread
    return {r.hadm_id: 1 / (1 + math.exp(-s)) for r, s in zip(test, np.c_[b, np.ones(len(b))] @ beta)}


def test_exchanges_use_every_value_once(spark, sf001):
    test = fx.fill_missing(cohort_table(spark, sf001))
    rows = validation.exchanged_inputs(test, 3)
    for exchange in (1, 3):
        some = rows.where(F.col("exchange") == exchange)
        assert some.where("inputs <> other").count() > 0.9 * test.count()
        assert some.select("inputs").exceptAll(some.select("other")).count() == 0 and some.count() == test.count()
