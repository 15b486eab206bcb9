"""Elixhauser comorbidity flags and van Walraven scores from coded diagnoses.

A diagnosis code matches a row of the code table (same ICD version) when the normalised
code starts with the row's ``code_prefix``. The table's prefixes have a few lengths only, so
each diagnosis row looks up its own prefix of each length: hash joins against a small lookup
table, which neither multiply nor move the diagnosis rows.

Everything for one stay is computed in a single aggregation keyed by ``hadm_id``: the
matched conditions are OR-ed into a 31-bit mask per ICD version, so the profile, the
per-version flags and the per-version scores all come from one shuffle of small rows; the
flags and the weighted score are then plain column arithmetic on the masks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.codes import normalize_code

# The 31 Elixhauser conditions, in the column order the outputs use.
CONDITIONS = [
    "chf", "carit", "valv", "pcd", "pvd", "hypunc", "hypc", "para", "ond", "cpd",
    "diabunc", "diabc", "hypothy", "rf", "ld", "pud", "aids", "lymph", "metacanc",
    "solidtum", "rheumd", "coag", "obes", "wloss", "fed", "blane", "dane", "alcohol",
    "drug", "psycho", "depre",
]

# Severity hierarchy for the score: when the key condition is set, the value's weight is
# dropped (metastatic cancer over solid tumour, complicated over uncomplicated diabetes and
# hypertension). Flags themselves are reported unmasked.
SCORE_HIERARCHY = {"metacanc": "solidtum", "diabc": "diabunc", "hypc": "hypunc"}

VERSIONS = (9, 10)


def code_prefixes(code: Column) -> Column:
    """All non-empty prefixes of ``code`` (NULL or empty code: none)."""
    return F.when(
        F.length(code) > 0,
        F.transform(F.sequence(F.lit(1), F.length(code)), lambda n: F.substring(code, 1, n)),
    )


def _with_conditions(dx: DataFrame, codes: DataFrame, versions: Sequence[int]) -> DataFrame:
    """(hadm_id, icd_version, mask) per diagnosis row; ``mask`` has bit n set when the code
    belongs to condition n of CONDITIONS, and is 0 when it belongs to none."""
    rows = dx.where(F.col("hadm_id").isNotNull() & F.col("icd_version").isin(*versions)).select(
        "hadm_id", "icd_version", normalize_code("icd_code").alias("code")
    )
    names = ", ".join(f"'{c}'" for c in CONDITIONS)
    position = f"(array_position(array({names}), condition) - 1)"
    bit = F.expr(f"CASE WHEN {position} >= 0 THEN shiftleft(CAST(1 AS BIGINT), CAST({position} AS INT)) END")
    table = codes.where(F.col("icd_version").isin(*versions) & (F.length("code_prefix") > 0)).select(
        "icd_version", "code_prefix", bit.alias("bit")
    )
    lengths = [r[0] for r in table.select(F.length("code_prefix")).distinct().collect()]
    mask = F.lit(0).cast("bigint")
    for n in sorted(lengths):
        of_length = table.where(F.length("code_prefix") == n).groupBy("icd_version", F.col("code_prefix").alias(f"__p{n}"))
        prefix = F.when(F.length("code") >= n, F.substring("code", 1, n))
        rows = rows.withColumn(f"__p{n}", prefix).join(
            of_length.agg(F.bit_or("bit").alias(f"__m{n}")), ["icd_version", f"__p{n}"], "left"
        )
        mask = mask.bitwiseOR(F.coalesce(f"__m{n}", F.lit(0).cast("bigint")))
    return rows.select("hadm_id", "icd_version", mask.alias("mask"))


def condition_weights(codes: DataFrame) -> dict[str, int]:
    """Weight of each condition, read from the code table (31 rows reach the driver)."""
    rows = codes.groupBy("condition").agg(F.max("weight").alias("w")).collect()
    return {r.condition: int(r.w) for r in rows}


def condition_summary(dx: DataFrame, codes: DataFrame, versions: Sequence[int] = VERSIONS) -> DataFrame:
    """One row per stay with diagnoses of the given versions: a 31-bit condition mask and a
    presence flag per version. Four aggregate expressions, partially aggregated map-side."""
    m = _with_conditions(dx, codes, versions)
    aggs = []
    for v in versions:
        aggs.append(F.max(F.when(F.col("icd_version") == v, 1).otherwise(0)).alias(f"__has{v}"))
        aggs.append(
            F.coalesce(F.bit_or(F.when(F.col("icd_version") == v, F.col("mask"))), F.lit(0).cast("long")).alias(f"__m{v}")
        )
    return m.groupBy("hadm_id").agg(*aggs)


def _flag_of(mask: Column, c: str) -> Column:
    return (F.shiftright(mask, CONDITIONS.index(c)).bitwiseAND(F.lit(1))).cast("int")


def _score(mask: Column, weights: dict[str, int]) -> Column:
    masked = {low: high for high, low in SCORE_HIERARCHY.items()}
    total = F.lit(0)
    for c in CONDITIONS:
        on = _flag_of(mask, c) == 1
        if c in masked:
            on = on & (_flag_of(mask, masked[c]) == 0)
        total = total + F.when(on, F.lit(int(weights.get(c, 0)))).otherwise(0)
    return total.cast("int")


def flags_for_version(dx: DataFrame, codes: DataFrame, version: int) -> DataFrame:
    """The 31 flags per stay from the stay's codes of one ICD version."""
    s = condition_summary(dx, codes, [version])
    mask = F.col(f"__m{version}")
    return s.select("hadm_id", *[_flag_of(mask, c).alias(c) for c in CONDITIONS])


def scores_by_version(dx: DataFrame, codes: DataFrame, versions: Sequence[int] = VERSIONS) -> DataFrame:
    """van Walraven score per (stay, ICD version present), hierarchy applied, negatives kept."""
    weights = condition_weights(codes)
    s = condition_summary(dx, codes, versions)
    per_version = F.array(
        *[F.when(F.col(f"__has{v}") == 1, F.struct(F.lit(v).alias("icd_version"), _score(F.col(f"__m{v}"), weights).alias("score")))
          for v in versions]
    )
    return s.select("hadm_id", F.explode(F.filter(per_version, lambda x: x.isNotNull())).alias("__s")).select(
        "hadm_id", F.col("__s.icd_version").cast("int").alias("icd_version"), F.col("__s.score").alias("score")
    )


PROFILE_COLUMNS = CONDITIONS + ["comorbidity_score"]


def comorbidity_profile(dx: DataFrame, codes: DataFrame, versions: Sequence[int] = VERSIONS) -> DataFrame:
    """Per stay: each flag is the maximum over versions; the score is the maximum of the
    per-version scores (not a rescoring of the merged flags)."""
    weights = condition_weights(codes)
    s = condition_summary(dx, codes, versions)
    merged = reduce(lambda a, b: a.bitwiseOR(b), [F.col(f"__m{v}") for v in versions])
    scores = [F.when(F.col(f"__has{v}") == 1, _score(F.col(f"__m{v}"), weights)) for v in versions]
    score = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return s.select("hadm_id", *[_flag_of(merged, c).alias(c) for c in CONDITIONS], score.cast("int").alias("comorbidity_score"))


def unmatched_codes(dx: DataFrame, codes: DataFrame, versions: Sequence[int] = VERSIONS) -> DataFrame:
    """Normalised codes that match no prefix of their version, with row and stay counts."""
    rows = dx.where(F.col("icd_version").isin(*versions) & F.col("icd_code").isNotNull()).select(
        "icd_version", normalize_code("icd_code").alias("code"), "hadm_id"
    )
    per_code = rows.groupBy("icd_version", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("hadm_id").alias("stays")
    )
    table = codes.where(F.col("icd_version").isin(*versions)).select(
        F.col("icd_version").alias("__v"), "code_prefix"
    )
    expanded = per_code.select("icd_version", "code", F.explode(code_prefixes(F.col("code"))).alias("prefix"))
    matched = expanded.join(
        table, (F.col("icd_version") == F.col("__v")) & (F.col("prefix") == F.col("code_prefix")), "left_semi"
    ).select("icd_version", "code")
    return per_code.join(matched, ["icd_version", "code"], "left_anti").select(
        F.col("icd_version").cast("int"), "code", "rows", "stays"
    )
