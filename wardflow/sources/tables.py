"""Declared schemas and by-name readers for the hospital tables.

Tables live in one folder as ``<name>.parquet`` (file or folder), ``<name>.csv.gz`` or
``<name>.csv``. Columns are always taken by *name* and cast to the declared type, never by
position, so extra or reordered source columns do not matter. CSV is read as text first
(so ``042`` stays ``042``), fields that mean "missing" become NULL, then values are cast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.session import run_name, shared_dir

_L, _I, _S, _D, _TS, _DT = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HOSP_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", _L), ("gender", _S), ("anchor_age", _I), ("anchor_year", _I),
        ("anchor_year_group", _S), ("dod", _DT),
    ),
    "admissions": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("admittime", _TS), ("dischtime", _TS),
        ("deathtime", _TS), ("admission_type", _S), ("admit_provider_id", _S),
        ("admission_location", _S), ("discharge_location", _S), ("insurance", _S),
        ("language", _S), ("marital_status", _S), ("race", _S), ("edregtime", _TS),
        ("edouttime", _TS), ("hospital_expire_flag", _I),
    ),
    "diagnoses_icd": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("icd_code", _S), ("icd_version", _I),
    ),
    "procedures_icd": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("chartdate", _DT),
        ("icd_code", _S), ("icd_version", _I),
    ),
    "prescriptions": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("pharmacy_id", _L), ("poe_id", _S), ("poe_seq", _I),
        ("starttime", _TS), ("stoptime", _TS), ("drug_type", _S), ("drug", _S),
        ("prod_strength", _S), ("ndc", _S), ("dose_val_rx", _S), ("dose_unit_rx", _S),
        ("doses_per_24_hrs", _D), ("route", _S),
    ),
    "labevents": _schema(
        ("labevent_id", _L), ("subject_id", _L), ("hadm_id", _L), ("specimen_id", _L),
        ("itemid", _I), ("charttime", _TS), ("storetime", _TS), ("value", _S), ("valuenum", _D),
        ("valueuom", _S), ("ref_range_lower", _D), ("ref_range_upper", _D), ("flag", _S),
        ("priority", _S), ("comments", _S),
    ),
    "d_labitems": _schema(("itemid", _I), ("label", _S), ("fluid", _S), ("category", _S)),
    "comorbidity_codes": _schema(
        ("condition", _S), ("icd_version", _I), ("code_prefix", _S), ("weight", _I),
    ),
}

# The columns the readmission study keeps from each input, and the key that must be set.
STUDY_COLUMNS: dict[str, tuple[list[str], list[str]]] = {
    "admissions": (
        ["subject_id", "hadm_id", "admittime", "dischtime", "admission_type",
         "admission_location", "discharge_location", "insurance"],
        ["subject_id", "hadm_id"],
    ),
    "patients": (["subject_id", "gender", "anchor_age"], ["subject_id"]),
    "diagnoses_icd": (["hadm_id", "icd_code", "icd_version"], ["hadm_id"]),
    "procedures_icd": (["hadm_id", "seq_num", "icd_code"], ["hadm_id"]),
    "prescriptions": (["hadm_id", "poe_id"], ["hadm_id"]),
    "labevents": (["hadm_id", "flag"], ["hadm_id"]),
}

# Fields of CSV exports that mean "missing", quoted or not.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def newest_run(spark: SparkSession, folder: str) -> str | None:
    """The completely written run of a job that was started last, None without any."""
    if not path_exists(spark, folder):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    runs = sorted((f"{folder}/{status.getPath().getName()}" for status in found), reverse=True)
    return next((run for run in runs if path_exists(spark, f"{run}/_SUCCESS")), None)


def _locate(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = root.rstrip("/")
    for ext, fmt in ((".parquet", "parquet"), (".csv.gz", "csv"), (".csv", "csv")):
        if path_exists(spark, path := f"{base}/{name}{ext}"):
            return path, fmt
    return f"{base}/{name}.parquet", "parquet"


def input_state(spark: SparkSession, root: str, names: Iterable[str]) -> str:
    """Fingerprint of the files of some tables: it changes with any path, size or modification time."""
    paths = [_locate(spark, root, name)[0] for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{(row[1] or 0) & (2**64 - 1):016x}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: list[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read table ``name`` under ``root``, selecting ``columns`` by name with declared types.

    CSV text stays as it is, line breaks inside quotes included, unless the whole field means
    "missing". A field that its declared type can't hold fails the job.
    """
    schema = schema or HOSP_SCHEMAS.get(name)
    path, fmt = _locate(spark, root, name)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("inferSchema", False)
            .csv(path)
        )
    if schema is None:
        return df.select(*columns) if columns else df
    wanted = columns or schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    present = set(df.columns)
    cols = []
    for c in wanted:
        t = types.get(c, T.StringType())
        if c not in present:
            raise ValueError(f"table {name} at {path} has no column {c}")
        src = F.col(c)
        if fmt == "csv":
            src = F.when(src.isin(NULL_TOKENS), F.lit(None)).otherwise(src)
            unread = F.raise_error(F.concat(F.lit(f"{name}.{c} can't be read as {t.simpleString()}: "), src))
            src = F.when(src.isNull() | src.try_cast(t).isNotNull(), src.try_cast(t)).otherwise(unread.cast(t))
        cols.append(src.cast(t).alias(c))
    return df.select(*cols)


def staged_path(spark: SparkSession, root: str, name: str, base: str | None = None) -> str:
    """Where a new staged copy of ``name`` from ``root`` goes; earlier copies stay readable."""
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    if base:
        return f"{base.rstrip('/')}/{name}"
    return shared_dir(spark, "staged", tag, name, run_name())
