"""Diagnosis-code normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(code) -> Column:
    """Trim white space, upper-case and drop dots, so ``' 428.0 '`` and ``'4280'`` compare equal.

    NULL stays NULL. Leading zeros are kept: codes are text.
    """
    c = F.col(code) if isinstance(code, str) else code
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(stripped), r"\.", "")
