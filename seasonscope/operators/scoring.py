"""Group-relative scoring of player seasons.

Each player season is scored against its peer group (league season):

* counting categories: ``z = (x - mean) / stdev`` (population deviation),
  negated for turnovers so that higher is always better;
* shooting categories: the impact ``(ratio - mean ratio) * attempts`` is
  standardised the same way (``zfg``, ``zft``);
* ``n = z / max |z|`` rescales each category to [-1, 1] within the group;
* ``ztot`` and ``ntot`` add up the nine z and the nine n.

A category whose input is constant within a group has no z (NULL), and the
NULL carries into both totals.

The plan uses two aggregate passes instead of a window over the group: the
first gathers mean, deviation and extremes of every counting measure and the
mean of each shooting ratio; the second gathers the same of the impacts.  The
extremes give ``max |z|`` directly, since z is monotone in its input.  Both
group tables are small and are broadcast back onto the rows, so a league
season of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import sum_or_null
from ..session import saved
from ..spec import TYPED, Category, PanelSpec, scored_cols
from .lookup import lookup_join


def _moments(value: Column, tag: str) -> list[Column]:
    return [
        F.avg(value).alias(f"_mu_{tag}"),
        F.stddev_pop(value).alias(f"_sd_{tag}"),
        F.max(value).alias(f"_hi_{tag}"),
        F.min(value).alias(f"_lo_{tag}"),
    ]


def _standardise(value: Column, tag: str, inverted: bool = False) -> Column:
    """z of ``value`` from the attached moments; NULL for a constant group."""
    z = F.try_divide(value - F.col(f"_mu_{tag}"), F.col(f"_sd_{tag}"))
    if inverted:
        z = -z
    return F.when(F.col(f"_hi_{tag}") != F.col(f"_lo_{tag}"), z)


def _max_abs_z(tag: str) -> Column:
    """Largest |z| of the group, from the extremes of the input."""
    mu, sd = F.col(f"_mu_{tag}"), F.col(f"_sd_{tag}")
    return F.greatest(F.abs(F.try_divide(F.col(f"_hi_{tag}") - mu, sd)),
                      F.abs(F.try_divide(F.col(f"_lo_{tag}") - mu, sd)))


def _plain(spec: PanelSpec) -> list[Category]:
    return [c for c in spec.categories if c.volume is None]


def _shooting(spec: PanelSpec) -> list[Category]:
    return [c for c in spec.categories if c.volume is not None]


def _attach_moments(df: DataFrame, aggs: list[Column], spec: PanelSpec) -> DataFrame:
    """Attach aggregates of each group to its rows.  They are saved first: Spark then knows
    their size before it plans the join, and does not shuffle the rows for a small table."""
    stats = saved(df.groupBy(*spec.group).agg(*aggs), "moments")
    return lookup_join(df, stats, list(spec.group))


def with_group_moments(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Pass 1: attach each group's moments of the counting measures and the
    mean and extremes of each shooting ratio.  The rows are saved first, since
    both passes use them."""
    df = saved(df, "panel")
    aggs = [a.alias(f"_{tag}_{c.column}") for c in _shooting(spec)
            for tag, a in (("mu", F.avg(c.column)), ("hi", F.max(c.column)), ("lo", F.min(c.column)))]
    for c in _plain(spec):
        aggs += _moments(F.col(c.column), c.name)
    return _attach_moments(df, aggs, spec)


def impact_column(c: Category) -> str:
    return f"{c.name}_impact"


def with_impacts(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Add ``<c>_impact = (ratio - group mean ratio) * volume`` (needs pass 1).
    A ratio that is the same in the whole group has no edge over its mean, even
    where the mean differs from it in the last bit."""
    def edge(c: Category) -> Column:
        constant = F.col(f"_hi_{c.column}") == F.col(f"_lo_{c.column}")
        return F.when(constant & F.col(c.column).isNotNull(), 0.0).otherwise(F.col(c.column) - F.col(f"_mu_{c.column}"))
    return df.withColumns({impact_column(c): edge(c) * F.col(c.volume) for c in _shooting(spec)})


def with_impact_moments(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Pass 2: attach each group's moments of the impacts."""
    aggs = [a for c in _shooting(spec) for a in _moments(F.col(impact_column(c)), c.name)]
    return _attach_moments(df, aggs, spec)


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def counting_zscores(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Rows with the z of every counting category (turnovers inverted)."""
    rows = with_group_moments(df, spec)
    zs = {c.z: _standardise(F.col(c.column), c.name, c.inverted) for c in _plain(spec)}
    return _drop_internal(rows.withColumns(zs))


def ratio_impacts(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Rows with the attempt-weighted shooting impacts."""
    return _drop_internal(with_impacts(with_group_moments(df, spec), spec))


def impact_zscores(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Rows with the standardised shooting impacts ``zfg`` and ``zft``."""
    rows = with_impact_moments(with_impacts(with_group_moments(df, spec), spec), spec)
    zs = {c.z: _standardise(F.col(impact_column(c)), c.name) for c in _shooting(spec)}
    return _drop_internal(rows.withColumns(zs))


def score_panel(df: DataFrame, spec: PanelSpec = TYPED, keep_impacts: bool = False,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """The whole scoring pass: nine z, nine n and both totals per row, after the
    columns of ``df`` named in ``carry``."""
    rows = with_impact_moments(with_impacts(with_group_moments(df, spec), spec), spec)
    zs, ns = {}, {}
    for c in spec.categories:
        value = F.col(impact_column(c)) if c.volume else F.col(c.column)
        zs[c.z] = _standardise(value, c.name, c.inverted)
        ns[c.n] = F.try_divide(F.col(c.z), _max_abs_z(c.name))
    rows = rows.withColumns(zs).withColumns(ns).withColumns({
        "ztot": sum_or_null(spec.z_cols),
        "ntot": sum_or_null(spec.n_cols),
    })
    cols = [*carry, *scored_cols(spec)]
    if keep_impacts:
        cols += [impact_column(c) for c in _shooting(spec)]
    return rows.select(*cols)
