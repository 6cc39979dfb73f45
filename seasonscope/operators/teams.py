"""Team seasons, from the records of their players.

A traded player has one record per team, so games count for the team they were
played for.  Whole-season TOT records belong to no team and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import sum_or_null
from ..spec import TOTAL_TEAM, PanelSpec
from . import scoring

TEAMS = PanelSpec(entity=("league", "team"))
SHOOTING = {"fgp": ("fg", "fga"), "ftp": ("ft", "fta")}
TOTALS = ["fg", "fga", "fg3", "ft", "fta", "trb", "ast", "stl", "blk", "tov", "pts"]


def team_totals(records: DataFrame) -> DataFrame:
    """Per league, year and team: number of players, season totals (games times the
    per-game value, unknown values counting as 0) and both shooting ratios."""
    def total(measure: str) -> Column:
        return F.sum(F.coalesce(F.col("gp") * F.col(measure), F.lit(0.0))).alias(measure)

    totals = (records.where(F.col("team") != F.lit(TOTAL_TEAM)).groupBy("league", "year", "team")
              .agg(F.count(F.lit(1)).alias("players"), *map(total, TOTALS)))
    return totals.withColumns({ratio: F.coalesce(F.try_divide(made, tried), F.lit(0.0))
                               for ratio, (made, tried) in SHOOTING.items()})


def team_scores(records: DataFrame) -> DataFrame:
    """Team totals with the nine category z-scores among the league season's teams,
    and their sum.  A category that does not vary has no score, nor has the sum."""
    scored = scoring.counting_zscores(scoring.impact_zscores(team_totals(records), TEAMS), TEAMS)
    return scored.select("league", "year", "team", "players", "fg", "fga", "fgp", "fg3", "ft", "fta", "ftp",
                         *TOTALS[5:], *TEAMS.z_cols, sum_or_null(TEAMS.z_cols).alias("ztot"))
