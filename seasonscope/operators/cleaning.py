"""Cleaning of season records: names, duplicates, late corrections, blanks.

Deduplication keeps one row per key by a total order of preference.  It is
written as ``min(struct(order..., payload...))`` per key: an aggregate with a
partial (map-side) step, so a key repeated millions of times never gathers in
one task, and the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import strip_marker
from ..spec import DESCRIPTIVE, TOTAL_TEAM, TYPED, PanelSpec


def strip_name_marker(df: DataFrame, col: str = "name", marker: str = "*") -> DataFrame:
    """Remove every ``marker`` from the name column, nothing else changed."""
    return df.withColumn(col, strip_marker(col, marker))


def keep_first_by(df: DataFrame, keys: list[str], order: list[Column | str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest.

    NULL sorts first within every element of ``order``.  ``payload`` columns
    of the winning row are returned next to the keys.  A column that ``order``
    gives by name is moved once, for both.
    """
    order_fields = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*order_fields, *[F.col(c) for c in payload if c not in
                                           {o for o in order if isinstance(o, str)}])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def _latest_first(col: str) -> Column:
    """Order element that puts the latest timestamp first (zone-free micros)."""
    return -F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def _descending(col: str) -> list[Column]:
    """Order elements that put the largest value first and NULL last."""
    return [F.col(col).isNull(), -F.col(col)]


def fill_blanks(df: DataFrame, int_cols: list[str], double_cols: list[str]) -> DataFrame:
    """NULL counts become 0 and NULL measures 0.0; other columns keep NULL."""
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in int_cols}
    fills.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in double_cols})
    return df.withColumns(fills)


RECORD_COLS = [*TYPED.keys, *DESCRIPTIVE]


def preferred_records(stats: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """The preferred raw record per player season (league, year and name) of the
    typed feed, with all its fields (``rk`` and ``loaded_at`` included).

    Preference: the whole-season ``TOT`` row; else most games; then team
    code; then the latest arrival; then the smallest values in column order.
    Because this is a minimum under a total order, it can be applied to a
    previous result plus new records and gives the same rows as applying it
    to all records at once.
    """
    measures = list(spec.measures)
    tiebreak = ["rk", "position", "age", "gs", "mp", *measures]
    order = [
        (F.col("team") != F.lit(TOTAL_TEAM)),
        *_descending("gp"),
        "team",
        _latest_first("loaded_at"),
        *tiebreak,
    ]
    payload = [*DESCRIPTIVE, *measures, "rk", "loaded_at"]
    kept = keep_first_by(strip_name_marker(stats), spec.keys, order, payload)
    return kept.select(*spec.row_cols, "rk", "loaded_at")


def dedup_season_stats(stats: DataFrame, spec: PanelSpec = TYPED, fill: bool = True) -> DataFrame:
    """One row per (league, year, name) of the typed feed (see
    :func:`preferred_records`); blanks filled unless ``fill`` is false."""
    return finish_records(preferred_records(stats, spec), spec, fill)


def finish_records(kept: DataFrame, spec: PanelSpec = TYPED, fill: bool = True) -> DataFrame:
    """Panel rows from preferred records: NULL gs becomes 0, NULL mp and
    measures 0.0 (position and age keep NULL)."""
    if fill:
        kept = fill_blanks(kept, ["gs"], ["mp", *spec.measures])
    return kept.select(*spec.row_cols)


def current_records(stats: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """One current record per (league, year, name, team) of the typed feed.

    The latest arrival wins; then most games; then the smallest values in
    column order.  NULLs are kept.  Because the choice is a minimum under a
    total order, applying records in any order or batching, or twice, gives
    the same table.
    """
    measures = list(spec.measures)
    tiebreak = ["rk", "position", "age", "gs", "mp", *measures]
    order = [
        _latest_first("loaded_at"),
        *_descending("gp"),
        *tiebreak,
    ]
    keys = ["league", "year", "name", "team"]
    payload = ["position", "age", "gp", "gs", "mp", *measures, "rk", "loaded_at"]
    kept = keep_first_by(strip_name_marker(stats), keys, order, payload)
    return kept.select("league", "year", "name", "position", "age", "team", "gp", "gs", "mp",
                       *measures, "rk", "loaded_at")


def merge_current(target: DataFrame, updates: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Upsert ``updates`` into a current-record table by key."""
    return current_records(target.unionByName(updates), spec)


def preferred_lines(lines: DataFrame, spec: PanelSpec) -> DataFrame:
    """One season-file line per (league, year, name), with the player's age.
    Preference: the ``TOT`` row; else most games (NULL last); then team code;
    then the line text (with ``*`` removed) that sorts first.  Sheets and
    re-delivered copies of a season compete together.  Lines are shorter than
    their parsed numbers, so those who need all fields parse the kept lines."""
    order = [
        F.coalesce(F.col("team") != F.lit(TOTAL_TEAM), F.lit(True)),
        *_descending("gp"),
        "team",
        strip_marker("line"),
        "position",
    ]
    return keep_first_by(lines, list(spec.keys), order, ["age", "line"])


def fill_records(records: DataFrame, spec: PanelSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Panel rows of parsed records after the columns ``carry``, with blank counts and measures filled."""
    return fill_blanks(records, ["gs"], ["mp", *spec.measures]).select(*carry, *spec.row_cols)
