import pytest

from wardflow.plans import cohort as cj
from tests.compare import assert_same

CASES = [
    ("load_admissions", cj.LOAD_ADMISSIONS_SQL, None),
    ("load_patients", cj.LOAD_PATIENTS_SQL, ["subject_id"]),
    ("load_diagnoses", cj.LOAD_DIAGNOSES_SQL, None),
    ("load_procedures", cj.LOAD_PROCEDURES_SQL, None),
    ("load_prescriptions", cj.LOAD_PRESCRIPTIONS_SQL, None),
    ("stage_hosp_tables", cj.STAGE_HOSP_TABLES_SQL, ["table_name"]),
    ("build_cohort", cj.BUILD_COHORT_SQL, ["hadm_id"]),
    ("stays_with_demographics", cj.STAYS_WITH_DEMOGRAPHICS_SQL, ["hadm_id"]),
    ("readmission_rate_by_age_band", cj.READMISSION_RATE_BY_AGE_BAND_SQL, ["age_band"]),
    ("cohort_drift_by_year", cj.COHORT_DRIFT_BY_YEAR_SQL, ["anchor_year_group"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(cj, name)(spark, root), root, sql, key)


def test_cohort_plan_has_no_python_or_cartesian(spark, sf001):
    plan = cj.cohort_plan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_drift_by_year_group_small_rows(spark):
    from wardflow.operators.cohort import drift_by_year_group

    cohort = spark.createDataFrame(
        [(1, 1, 3), (1, 0, None), (1, 1, 5), (2, 0, -2), (3, 1, None), (4, 0, 0)],
        "subject_id long, readmitted_30 int, comorbidity_score int",
    )
    # Subject 4 has no patient row; subject 9 has a row but no stays.
    patients = spark.createDataFrame(
        [(1, "2008 - 2010"), (2, "2008 - 2010"), (3, "2014 - 2016"), (9, "2017 - 2019")],
        "subject_id long, anchor_year_group string",
    )
    got = {r.anchor_year_group: r for r in drift_by_year_group(cohort, patients).collect()}
    assert set(got) == {"2008 - 2010", "2014 - 2016", "unknown"}
    a = got["2008 - 2010"]
    assert (a.stays, a.readmissions, a.scored_stays) == (4, 2, 3)
    assert a.rate == 0.5 and a.mean_comorbidity_score == 2.0
    b = got["2014 - 2016"]
    assert (b.stays, b.readmissions, b.scored_stays, b.mean_comorbidity_score) == (1, 1, 0, None)
    u = got["unknown"]
    assert (u.stays, u.readmissions, u.rate, u.scored_stays, u.mean_comorbidity_score) == (1, 0, 0.0, 1, 0.0)
