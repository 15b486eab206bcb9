import pytest

from wardflow.plans import comorbidity as cmj
from wardflow.plans import events as evj
from tests.compare import assert_same

CASES = [
    (evj, "abnormal_lab_counts", evj.ABNORMAL_LAB_COUNTS_SQL, ["hadm_id"]),
    (evj, "procedure_counts", evj.PROCEDURE_COUNTS_SQL, ["hadm_id"]),
    (evj, "medication_counts", evj.MEDICATION_COUNTS_SQL, ["hadm_id"]),
    (evj, "stay_event_counts", evj.STAY_EVENT_COUNTS_SQL, ["hadm_id"]),
    (evj, "utilization_history", evj.UTILIZATION_HISTORY_SQL, ["hadm_id"]),
    (evj, "abnormal_lab_rate_by_item", evj.ABNORMAL_LAB_RATE_BY_ITEM_SQL, ["itemid"]),
    (evj, "top_abnormal_lab_items", evj.TOP_ABNORMAL_LAB_ITEMS_SQL, ["rank"]),
    (evj, "dedupe_labevents", evj.DEDUPE_LABEVENTS_SQL, ["labevent_id"]),
    (evj, "lab_turnaround_by_item", evj.LAB_TURNAROUND_BY_ITEM_SQL, ["itemid"]),
    (evj, "abnormal_labs_last_day", evj.ABNORMAL_LABS_LAST_DAY_SQL, ["hadm_id"]),
    (evj, "readmission_rate_by_last_day_labs", evj.READMISSION_RATE_BY_LAST_DAY_LABS_SQL, ["last_day_abnormal_labs"]),
    (evj, "medication_burden_by_readmission", evj.MEDICATION_BURDEN_BY_READMISSION_SQL, ["medication_orders"]),
    (cmj, "elixhauser_flags_icd9", cmj.ELIXHAUSER_FLAGS_ICD9_SQL, ["hadm_id"]),
    (cmj, "elixhauser_flags_icd10", cmj.ELIXHAUSER_FLAGS_ICD10_SQL, ["hadm_id"]),
    (cmj, "van_walraven_scores", cmj.VAN_WALRAVEN_SCORES_SQL, ["hadm_id", "icd_version"]),
    (cmj, "comorbidity_profile", cmj.COMORBIDITY_PROFILE_SQL, ["hadm_id"]),
    (cmj, "condition_prevalence", cmj.CONDITION_PREVALENCE_SQL, ["condition"]),
    (cmj, "readmission_rate_by_condition", cmj.READMISSION_RATE_BY_CONDITION_SQL, ["condition"]),
    (cmj, "readmission_rate_by_score_band", cmj.READMISSION_RATE_BY_SCORE_BAND_SQL, ["score_band"]),
    (cmj, "readmission_rate_by_comorbidity_count", cmj.READMISSION_RATE_BY_COMORBIDITY_COUNT_SQL, ["condition_count"]),
    (cmj, "unmatched_diagnosis_codes", cmj.UNMATCHED_DIAGNOSIS_CODES_SQL, ["icd_version", "code"]),
]


@pytest.mark.parametrize("mod,name,sql,key", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, mod, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(mod, name)(spark, root), root, sql, key)


def test_patients_per_item_within_bound(spark, sf001):
    from tests.conftest import duck

    got = {r.itemid: r for r in evj.approx_patients_per_lab_item(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT itemid, count(*) AS results, count(DISTINCT subject_id) AS patients FROM labevents GROUP BY itemid"
    ).fetchall()
    assert len(got) == len(exact)
    for itemid, results, patients in exact:
        assert got[itemid].results == results
        assert abs(got[itemid].patients_estimate - patients) <= 0.05 * patients


def test_turnaround_by_item_small_rows(spark):
    import datetime as dt

    from wardflow.operators.labs import dedupe_labevents, turnaround_by_item, turnaround_hours

    t0 = dt.datetime(2150, 1, 1, 8, 0)

    def h(n):
        return t0 + dt.timedelta(hours=n)

    rows = [
        (1, 10, t0, h(1)),
        (1, 10, t0, h(1)),  # re-delivered copy
        (2, 10, t0, h(30)),
        (3, 10, t0, h(2)),
        (4, 10, t0, None),
        (5, 10, h(5), h(4)),  # stored before the draw time
        (6, 20, t0, None),
        (7, 30, t0, h(24)),  # exactly one day is not late
        (8, 30, t0, h(25)),
    ]
    labs = spark.createDataFrame(rows, "labevent_id long, itemid int, charttime timestamp, storetime timestamp")
    items = spark.createDataFrame([(10, "Creatinine", "Blood"), (20, None, "Urine")], "itemid int, label string, fluid string")
    got = {r.itemid: r for r in turnaround_by_item(turnaround_hours(dedupe_labevents(labs)), items).collect()}
    a = got[10]
    assert (a.label, a.results, a.stored, a.late) == ("Creatinine", 5, 4, 1)
    # stored turnarounds -1, 1, 2, 30: the nearest-rank median is the 2nd value
    assert a.median_hours == 1.0 and a.late_share == 0.25
    b = got[20]
    assert (b.label, b.fluid, b.results, b.stored, b.median_hours, b.late, b.late_share) == (None, "Urine", 1, 0, None, 0, None)
    c = got[30]
    assert (c.label, c.results, c.stored, c.median_hours, c.late, c.late_share) == (None, 2, 2, 24.0, 1, 0.5)


def test_abnormal_before_discharge_small_rows(spark):
    import datetime as dt

    from wardflow.operators.labs import abnormal_before_discharge

    out = dt.datetime(2150, 3, 2, 12, 0)
    stays = spark.createDataFrame(
        [(1, 100, out), (2, 100, out), (3, 200, out)], "hadm_id long, subject_id long, dischtime timestamp"
    )
    day = dt.timedelta(hours=24)
    labs = spark.createDataFrame(
        [
            (1, 1, out, "abnormal"),  # at discharge: counts
            (2, 1, out - day, "abnormal"),  # exactly 24 hours before: counts
            (2, 1, out - day, "abnormal"),  # re-delivered copy
            (3, 1, out - day - dt.timedelta(seconds=1), "abnormal"),  # just outside
            (4, 1, out + dt.timedelta(minutes=5), "abnormal"),  # after discharge
            (5, 1, out, "ABNORMAL"),  # variant spelling does not count
            (6, 1, out, None),
            (7, 2, out - dt.timedelta(hours=2), "abnormal"),
            (8, None, out, "abnormal"),  # outpatient draw
            (9, 9, out, "abnormal"),  # stay not in the input
        ],
        "labevent_id long, hadm_id long, charttime timestamp, flag string",
    )
    got = {r.hadm_id: (r.subject_id, r.abnormal_labs_last_day) for r in abnormal_before_discharge(labs, stays).collect()}
    assert got == {1: (100, 2), 2: (100, 1), 3: (200, 0)}
