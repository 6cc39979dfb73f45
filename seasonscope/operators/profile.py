"""Per-group profiles of measures and scores.

Profiles aggregate in wide form (one row per group, a handful of statistics
per measure) and unpivot only that small result, so the rows are never
multiplied by the number of measures before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import null_if_nan
from ..spec import TYPED, PanelSpec
from . import scoring
from .lookup import lookup_join


def _wide_stats(value: Column, tag: str) -> list[Column]:
    return [
        F.count(value).alias(f"_n_{tag}"),
        F.avg(value).alias(f"_mean_{tag}"),
        F.stddev_pop(value).alias(f"_stdev_{tag}"),
        F.max(value).alias(f"_max_{tag}"),
        F.min(value).alias(f"_min_{tag}"),
    ]


def _long(wide: DataFrame, group: list[str], labels: dict[str, str], label_col: str,
          extra: dict[str, Column] | None = None) -> DataFrame:
    """Unpivot ``_<stat>_<tag>`` columns of a wide profile into rows."""
    def entry(label: str, tag: str) -> Column:
        fields = [F.lit(label).alias(label_col), F.col(f"_n_{tag}").alias("n")]
        for name, expr in (extra or {}).items():
            fields.append(expr(tag).alias(name) if callable(expr) else expr.alias(name))
        fields += [F.col(f"_{s}_{tag}").alias(s) for s in ("mean", "stdev", "max", "min")]
        return F.struct(*fields)
    entries = F.array(*[entry(label, tag) for label, tag in labels.items()])
    return wide.select(*group, F.inline(entries))


def measure_profile(df: DataFrame, group: list[str], measures: list[str]) -> DataFrame:
    """Per group and measure: n (non-NULL, non-NaN values), missing (the other
    rows), mean, population stdev, max and min of the counted values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, m in enumerate(measures):
        aggs += _wide_stats(null_if_nan(m), str(i))
    wide = df.groupBy(*group).agg(*aggs)
    labels = {m: str(i) for i, m in enumerate(measures)}
    return _long(wide, group, labels, "measure",
                 {"missing": lambda tag: F.col("_rows") - F.col(f"_n_{tag}")})


def score_profile(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Per group and category: n, mean, stdev, max, min of the intermediate
    scores: raw impacts for the shooting categories, z for the others."""
    rows = scoring.with_impacts(scoring.with_group_moments(df, spec), spec)
    values = {}
    for c in spec.categories:
        if c.volume:
            values[c.name] = F.col(scoring.impact_column(c))
        else:
            values[c.name] = scoring._standardise(F.col(c.column), c.name, c.inverted)
    aggs = [a for i, (name, v) in enumerate(values.items()) for a in _wide_stats(v, str(i))]
    wide = rows.groupBy(*spec.group).agg(*aggs)
    labels = {name.upper(): str(i) for i, name in enumerate(values)}
    return _long(wide, list(spec.group), labels, "category")


def attach_group_statistics(df: DataFrame, group: list[str], keys: list[str],
                            measures: list[str]) -> DataFrame:
    """One row per input row and measure with the row's value and its group's
    row count, mean, population stdev, max and min of that measure."""
    aggs = [F.count(F.lit(1)).alias("group_rows")]
    for i, m in enumerate(measures):
        aggs += [F.avg(m).alias(f"_mean_{i}"), F.stddev_pop(m).alias(f"_stdev_{i}"),
                 F.max(m).alias(f"_max_{i}"), F.min(m).alias(f"_min_{i}")]
    stats = df.groupBy(*group).agg(*aggs)
    rows = lookup_join(df.select(*keys, *measures), stats, group)
    entries = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"),
                 F.col("group_rows"),
                 F.col(f"_mean_{i}").alias("group_mean"), F.col(f"_stdev_{i}").alias("group_stdev"),
                 F.col(f"_max_{i}").alias("group_max"), F.col(f"_min_{i}").alias("group_min"))
        for i, m in enumerate(measures)])
    return rows.select(*keys, F.inline(entries))
