"""Column expressions shared by the operators."""

from wardflow.functions.time import (
    day_bucket,
    fractional_days,
    seconds_between,
    whole_days,
)
from wardflow.functions.codes import normalize_code

__all__ = ["day_bucket", "fractional_days", "seconds_between", "whole_days", "normalize_code"]
