import os
import tempfile

import duckdb
import pytest

from wardflow.session import local_session

HOSP_TABLES = [
    "patients", "admissions", "diagnoses_icd", "procedures_icd", "prescriptions",
    "labevents", "d_labitems", "comorbidity_codes",
]


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="wardflow-ckpt-")
    session = local_session(ckpt, partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


_DUCK = {}


def duck(root: str):
    if root not in _DUCK:
        con = duckdb.connect()
        for t in HOSP_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        _DUCK[root] = con
    return _DUCK[root]
