"""Column expressions shared by the operators; all are built-in Spark SQL."""

from .columns import (
    group_summary,
    null_if_nan,
    prefixed_summary,
    rms_distance,
    safe_ratio,
    strip_marker,
    sum_or_null,
)

__all__ = [
    "group_summary",
    "null_if_nan",
    "prefixed_summary",
    "rms_distance",
    "safe_ratio",
    "strip_marker",
    "sum_or_null",
]
