import math

import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from wardflow.operators import features as fx
from wardflow.plans import audits
from wardflow.plans.cohort import cohort_table
from wardflow.plans.validation import by_period, temporal_validation


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_match_reference_sql(spark, name):
    root = data_root(name)
    assert_same(audits.prediction_subgroup_audit(spark, root), root, audits.PREDICTION_SUBGROUP_AUDIT_SQL, ["attribute", "group_value"])


def test_expected_readmissions_add_up(spark, sf001):
    rows, cohort = audits.provider_readmission_ratio(spark, sf001).collect(), cohort_table(spark, sf001)
    readmissions = cohort.where("readmitted_30 = 1").count()
    assert sum(r.stays for r in rows) == cohort.count() and sum(r.readmissions for r in rows) == readmissions
    assert sum(r.expected for r in rows) == pytest.approx(readmissions, rel=1e-4)


def test_risks_are_the_best_rising_fit(spark, sf001):
    rows = sorted((r.score, r.label, r.risk) for r in audits.calibrated_risk(spark, sf001).collect())
    blocks = []  # pool neighbours until their means rise
    for score in sorted({s for s, _, _ in rows}):
        labels = [label for s, label, _ in rows if s == score]
        blocks.append([sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n]
    assert np.allclose([r[2] for r in rows], [t / n for t, n in blocks for _ in range(n)])


def test_effects_add_up_to_the_score(spark, sf001):
    effects, ranks = {}, {}
    for r in audits.prediction_reasons(spark, sf001).collect():
        effects.setdefault(r.hadm_id, []).append(r.effect)
        ranks.setdefault(r.hadm_id, []).append((r.reason_rank, -r.effect, r.input))
    rest = []
    for r in temporal_validation(spark, sf001).collect():
        rest.append(math.log(r.score / (1 - r.score)) - sum(effects[r.hadm_id]))
        assert len(effects[r.hadm_id]) == 43 and sorted(ranks[r.hadm_id]) == [(i, *x[1:]) for i, x in enumerate(sorted(ranks[r.hadm_id], key=lambda x: x[1:]), 1)]
    assert len(rest) == len(effects) and max(rest) - min(rest) < 1e-3  # the intercept


def test_drift_matches_brute_force(spark, sf001):
    old, new = (fx.fill_missing(part).toPandas() for part in by_period(spark, sf001))
    found = {r.input: r for r in audits.input_drift(spark, sf001).collect()}
    assert set(found) == {*fx.NUMERIC, *fx.CATEGORICAL}
    for name in fx.NUMERIC:
        values = np.unique([*old[name], *new[name]])
        shares = [np.searchsorted(np.sort(side[name]), values, side="right") / len(side) for side in (old, new)]
        assert found[name].drift == pytest.approx(np.abs(shares[0] - shares[1]).max())
        assert found[name].new_mean == pytest.approx(new[name].mean())
    for name in fx.CATEGORICAL:
        a, b = (side[name].fillna("?").value_counts(normalize=True) for side in (old, new))
        assert found[name].drift == pytest.approx(a.sub(b, fill_value=0).abs().sum() / 2)
    assert {r.drift for r in audits.drift(*[fx.fill_missing(cohort_table(spark, sf001))] * 2).collect()} == {0.0}
