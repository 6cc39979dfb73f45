"""Scalar and aggregate Column builders.

Everything here stays inside the JVM: no Python UDF is involved, so the
expressions take part in whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_marker(col: Column | str, marker: str = "*") -> Column:
    """Remove every occurrence of ``marker`` (the Hall of Fame star in names)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(marker), F.lit(""))


def null_if_nan(col: Column | str) -> Column:
    """NaN becomes NULL, so aggregates skip it instead of being poisoned."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is zero or NULL."""
    return F.try_divide(num, den)


def sum_or_null(cols: list[Column | str]) -> Column:
    """Left-to-right sum that is NULL as soon as one addend is NULL."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return reduce(lambda a, b: a + b, parts)


def group_summary(value: Column | str, prefix: str) -> list[Column]:
    """count (long), mean, population stdev, max and min of non-NULL values.

    With no values the count is 0 and the other four are NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.count(v).alias(f"{prefix}_count"),
        F.avg(v).alias(f"{prefix}_mean"),
        F.stddev_pop(v).alias(f"{prefix}_stdev"),
        F.max(v).alias(f"{prefix}_max"),
        F.min(v).alias(f"{prefix}_min"),
    ]


def prefixed_summary(values: dict[str, Column | str]) -> list[Column]:
    """:func:`group_summary` for several named values at once."""
    return [agg for name, v in values.items() for agg in group_summary(v, name)]


def rms_distance(left: Column | str, right: Column | str) -> Column:
    """``sqrt(sum((a_i - b_i)^2)) / sqrt(n)`` over two arrays of equal length.

    A NULL element anywhere makes the distance NULL.
    """
    a = F.col(left) if isinstance(left, str) else left
    b = F.col(right) if isinstance(right, str) else right
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(total) / F.sqrt(F.size(a).cast("double"))
