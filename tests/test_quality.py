import pytest

from wardflow.plans import events as evj
from wardflow.plans import quality as qj
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_report(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(qj.input_quality_report(spark, root), root, qj.INPUT_QUALITY_REPORT_SQL, ["check_name"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dedupe_diagnoses(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(evj.dedupe_diagnoses(spark, root), root, evj.DEDUPE_DIAGNOSES_SQL, ["hadm_id", "seq_num"])
