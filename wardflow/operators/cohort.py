"""The study cohort: one labelled row per surviving stay.

Labels come from all stays, history from surviving stays, utilisation history from all
stays (so its previous stay may differ from the one behind ``prev_length``), demographics
from the patient table and comorbidity from the stay's own diagnoses. No imputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.comorbidity import PROFILE_COLUMNS, comorbidity_profile
from wardflow.operators.episodes import STAY_FEATURE_COLUMNS, exclude_deaths, stay_features
from wardflow.operators.utilization import COUNT_COLUMNS, attach_previous_counts, event_counts

COHORT_COLUMNS = (
    STAY_FEATURE_COLUMNS
    + ["gender", "anchor_age"]
    + PROFILE_COLUMNS
    + [f"prev_{c}" for c in COUNT_COLUMNS]
)


def attach_demographics(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``gender`` and ``anchor_age``; stays without a patient row keep NULLs."""
    return stays.join(patients.select("subject_id", "gender", "anchor_age"), "subject_id", "left")


def build_cohort(
    stays: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    codes: DataFrame,
    procedures: DataFrame,
    prescriptions: DataFrame,
    labs: DataFrame,
) -> DataFrame:
    """One plan: one sequence pass over the stays (labels, previous stay and history), then
    key joins of demographics, the stay's own comorbidity profile and the previous stay's
    event counts."""
    return cohort_rows(stays, patients, comorbidity_profile(diagnoses, codes), event_counts(procedures, prescriptions, labs))


def cohort_rows(stays: DataFrame, patients: DataFrame, profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """The cohort from stays, patients and what is already known of each stay's diagnoses and events."""
    features = stay_features(stays, with_previous_stay=True)
    profiled = attach_demographics(features, patients).join(profiles, "hadm_id", "left")
    return attach_previous_counts(profiled, counts).select(*COHORT_COLUMNS)


def surviving_demographics(stays: DataFrame, patients: DataFrame) -> DataFrame:
    return attach_demographics(exclude_deaths(stays), patients).select("hadm_id", "subject_id", "gender", "anchor_age")


def age_band(age) -> F.Column:
    """Ten-year age bands: '18-29', '30-39', ..., '80-89', '90+'; 'unknown' when missing."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull(), F.lit("unknown")).when(a < 30, F.lit("18-29"))
    for lo in range(30, 90, 10):
        expr = expr.when(a < lo + 10, F.lit(f"{lo}-{lo + 9}"))
    return expr.otherwise(F.lit("90+"))


def drift_by_year_group(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Per anchor year group ('unknown' for stays without a patient row): cohort stays,
    30-day readmissions and rate, stays with a comorbidity score and the mean score.

    The cohort is first summed per patient (map-side combine, so a patient with very many
    stays costs one row per task), then joined to the one-row-per-patient table and summed
    again per year group.
    """
    per_patient = cohort.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("readmitted_30").cast("bigint").alias("readmissions"),
        F.count("comorbidity_score").alias("scored_stays"),
        F.sum("comorbidity_score").cast("bigint").alias("score_sum"),
    )
    joined = per_patient.join(patients.select("subject_id", "anchor_year_group"), "subject_id", "left")
    group = F.coalesce(F.col("anchor_year_group"), F.lit("unknown")).alias("anchor_year_group")
    out = joined.groupBy(group).agg(
        F.sum("stays").cast("bigint").alias("stays"),
        F.sum("readmissions").cast("bigint").alias("readmissions"),
        F.sum("scored_stays").cast("bigint").alias("scored_stays"),
        F.sum("score_sum").cast("bigint").alias("score_sum"),
    )
    return out.select(
        "anchor_year_group", "stays", "readmissions",
        F.try_divide(F.col("readmissions").cast("double"), F.col("stays").cast("double")).alias("rate"),
        "scored_stays",
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored_stays").cast("double")).alias("mean_comorbidity_score"),
    )
