"""Forecasts from similar careers: what did the players do next whose careers had
gone most alike so far?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from ..spec import TYPED, PanelSpec
from .careers import career_window
from .neighbours import BLOCK_ROWS, closest_candidates, keep_closest
from .similarity import prefix_vectors


def forecast_by_similar_careers(players: DataFrame, last_year: int, k_top: int = 5, spec: PanelSpec = TYPED,
                                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Next season's total score of every player active in ``last_year``: the current
    one plus the mean change that the ``k_top`` most similar careers of the league saw
    in their following season.

    Careers are compared over the seasons the player has had, seasons of unknown
    experience first.  Only players with a scored following season are candidates.  The
    prediction is NULL, and ``similar_players`` empty, where no career can be compared.
    Only the closest candidates of each player leave a task, never all pairs.
    """
    league, name = spec.entity
    change = F.lead("ztot").over(career_window(spec, unknown_first=True)) - F.col("ztot")
    careers = saved(prefix_vectors(players, spec, unknown_first=True, carry=[F.col("ztot"), change.alias("change")]), "careers")
    active = careers.where(F.col("year") == last_year)
    reached = active.select(league, "k").distinct()
    candidates = careers.where(F.col("change").isNotNull()).join(reached, [league, "k"], "left_semi")
    found = keep_closest(closest_candidates(active, candidates, [league, "k"], name, "vector", k_top, block_rows),
                         [league, "k"], name, k_top)
    changes = candidates.select(league, "k", F.col(name).alias("similar_player"), "change")
    forecasts = found.join(changes, [league, "k", "similar_player"]).groupBy(*spec.entity).agg(
        F.avg("change").alias("_change"), F.sort_array(F.collect_list(F.struct("rank", "similar_player"))).alias("_similar"))
    return active.join(forecasts, list(spec.entity), "left").select(
        *spec.entity, (F.col("year") + 1).alias("year"), (F.col("ztot") + F.col("_change")).alias("prediction"),
        F.coalesce(F.col("_similar.similar_player"), F.array().cast("array<string>")).alias("similar_players"))
