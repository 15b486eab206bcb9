import pytest

from wardflow.plans import episodes as jobs
from tests.compare import assert_same

CASES = [
    ("readmission_labels", jobs.READMISSION_LABELS_SQL, ["hadm_id"]),
    ("exclude_deaths", jobs.EXCLUDE_DEATHS_SQL, ["hadm_id"]),
    ("length_of_stay", jobs.LENGTH_OF_STAY_SQL, ["hadm_id"]),
    ("previous_length", jobs.PREVIOUS_LENGTH_SQL, ["hadm_id"]),
    ("prior_admission_count", jobs.PRIOR_ADMISSION_COUNT_SQL, ["hadm_id"]),
    ("days_since_last", jobs.DAYS_SINCE_LAST_SQL, ["hadm_id"]),
    ("stay_features", jobs.STAY_FEATURES_SQL, ["hadm_id"]),
    ("readmission_rate_by_admission_type", jobs.READMISSION_RATE_BY_ADMISSION_TYPE_SQL, ["admission_type"]),
    ("readmission_rate_by_month", jobs.READMISSION_RATE_BY_MONTH_SQL, ["admit_year", "admit_month"]),
    ("readmission_rate_by_insurance", jobs.READMISSION_RATE_BY_INSURANCE_SQL, ["insurance"]),
    ("patient_stay_summary", jobs.PATIENT_STAY_SUMMARY_SQL, ["subject_id"]),
    ("readmission_episodes", jobs.READMISSION_EPISODES_SQL, ["subject_id", "episode_no"]),
    ("frequent_readmitters", jobs.FREQUENT_READMITTERS_SQL, ["rank"]),
    ("length_of_stay_by_admission_type", jobs.LENGTH_OF_STAY_BY_ADMISSION_TYPE_SQL, ["admission_type"]),
    ("length_of_stay_quantiles", jobs.LENGTH_OF_STAY_QUANTILES_SQL, ["admission_type"]),
    ("readmission_rate_by_discharge_location", jobs.READMISSION_RATE_BY_DISCHARGE_LOCATION_SQL, ["discharge_location"]),
    ("readmission_rate_by_prior_admissions", jobs.READMISSION_RATE_BY_PRIOR_ADMISSIONS_SQL, ["prior_admissions"]),
    ("days_to_readmission", jobs.DAYS_TO_READMISSION_SQL, ["days_to_next"]),
    ("readmission_rate_by_length_band", jobs.READMISSION_RATE_BY_LENGTH_BAND_SQL, ["length_band"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), root, sql, key)


def test_readmission_delay_histogram_small_rows(spark):
    from wardflow.operators.episodes import readmission_delay_histogram

    labelled = spark.createDataFrame(
        [(3, 1), (3, 1), (-4, 1), (-1, 1), (30, 1), (31, 0), (None, 0), (0, 1)],
        "days_to_next long, readmitted_30 int",
    )
    got = [tuple(r) for r in readmission_delay_histogram(labelled).orderBy("days_to_next").collect()]
    assert got == [(-1, 2, 2 / 6, 2 / 6), (0, 1, 1 / 6, 3 / 6), (3, 2, 2 / 6, 5 / 6), (30, 1, 1 / 6, 1.0)]


def test_length_band_edges(spark):
    from wardflow.operators.episodes import length_band

    df = spark.createDataFrame([(-0.5,), (0.0,), (0.99,), (1.0,), (2.5,), (3.0,), (7.0,), (13.9,), (14.0,), (90.0,)], "length double")
    got = [r.band for r in df.select(length_band("length").alias("band")).collect()]
    assert got == ["<1", "<1", "<1", "1-3", "1-3", "3-7", "7-14", "7-14", "14+", "14+"]
