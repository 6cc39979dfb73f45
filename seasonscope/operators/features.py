"""Forecasting features: previous-year values, next-season placeholders and
the lag table.

"Previous" here means exactly one year earlier: a season after a gap has no
previous value.  Lags are a window over the player ordered by year, which
equals the self-join on ``year = year - 1`` because a player has one row per
year; it needs one shuffle on the player key instead of two join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import LAG_MEASURES, TYPED, PanelSpec


def last_period(df: DataFrame, spec: PanelSpec = TYPED) -> int:
    """Largest period present (a single scalar)."""
    return df.agg(F.max(spec.period)).first()[0]


def _year_window(spec: PanelSpec):
    return Window.partitionBy(*spec.entity).orderBy(F.col(spec.period))


def previous_period_changes(df: DataFrame, measures: list[str] = LAG_MEASURES,
                            spec: PanelSpec = TYPED, fill_missing: bool = False,
                            carry: list[str] | None = None) -> DataFrame:
    """Rows whose player has a row exactly one period earlier, with ``m0``
    (previous value), ``m`` and ``mdiff = m - m0`` for each measure.  With
    ``fill_missing`` NULL ``m0`` and ``mdiff`` become 0."""
    w = _year_window(spec)
    period = F.col(spec.period)
    lagged = df.withColumn("_prev_period", F.lag(period).over(w))
    cols = []
    for m in measures:
        prev = F.lag(m).over(w)
        diff = F.col(m) - prev
        if fill_missing:
            prev, diff = F.coalesce(prev, F.lit(0.0)), F.coalesce(diff, F.lit(0.0))
        cols += [prev.alias(f"{m}0"), F.col(m), diff.alias(f"{m}diff")]
    keys = [*spec.entity, spec.period]
    out = lagged.select(*keys, *(carry or []), "_prev_period", *cols)
    return out.where(F.col("_prev_period") == period - 1).drop("_prev_period")


def future_placeholders(df: DataFrame, horizon: int | None = None, spec: PanelSpec = TYPED) -> DataFrame:
    """One next-season row per player active in ``horizon - 1``."""
    if horizon is None:
        horizon = last_period(df, spec) + 1
    return (df.where(F.col(spec.period) == horizon - 1)
            .select(*spec.entity, F.lit(horizon).cast("int").alias(spec.period),
                    (F.col(spec.age) + 1).alias(spec.age), (F.col("exp") + 1).alias("exp"))
            .distinct())


def append_future(df: DataFrame, placeholders: DataFrame) -> DataFrame:
    """The panel plus placeholder rows whose other columns are NULL.

    Panel keys are unique and placeholder rows have NULL games, so no row of
    one can equal a row of the other: the union needs no distinct.
    """
    return df.unionByName(placeholders, allowMissingColumns=True).select(*df.columns)


def lag_features(with_future: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """The forecasting table over a panel with placeholders."""
    carry = [spec.age, "exp", "team", "gp", "gs", "mp"]
    return previous_period_changes(with_future, LAG_MEASURES, spec, fill_missing=True, carry=carry)
