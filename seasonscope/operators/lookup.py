"""Joining small per-group tables back onto rows.

Group statistics (one row per league season, per league, ...) are computed
with a partial aggregate, which stays correct and fast when one group holds a
large share of all rows.  They are then attached to the rows by a join.  Spark
chooses it from the table's size in bytes when the query runs: a small table is
broadcast, and a larger one is joined by a shuffle that splits skewed keys.
Nothing is cached, so a query always sees the current source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Attach ``table`` to ``rows`` on ``keys``."""
    return rows.join(table, on=keys, how=how)
