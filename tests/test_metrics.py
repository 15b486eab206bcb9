import numpy as np
import pytest
from wardflow.plans import evaluation as evj
from tests.compare import assert_same

CASES = [
    ("confusion_matrix", evj.CONFUSION_MATRIX_SQL, ["label", "prediction"]),
    ("roc_auc", evj.ROC_AUC_SQL, None),
    ("roc_curve", evj.ROC_CURVE_SQL, ["point"]),
    ("classification_report", evj.CLASSIFICATION_REPORT_SQL, ["row_name"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(evj, name)(spark, root), root, sql, key)


def _brute_auc(labels, scores):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))
