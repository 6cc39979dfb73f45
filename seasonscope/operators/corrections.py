"""How late records moved the scores of a season."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved
from ..spec import TYPED, PanelSpec
from . import cleaning, scoring
from .lookup import lookup_join


def correction_impact(stats: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Every player season with its totals as first reported and as they stand now,
    and whether a record of the player came late.

    A record is late if an earlier one exists for the same league, year, name and
    team.  A league season with late records is scored twice, side by side: once from
    its first reports and once from all records.  Other seasons are scored once, as
    both versions are the same.
    """
    stats = saved(cleaning.strip_name_marker(stats).withColumn("_team", F.coalesce("team", F.lit(""))), "records")
    arrivals = saved(stats.groupBy(*spec.keys, "_team").agg(
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")), "arrivals")
    late = F.col("_last") > F.col("_first")
    corrected = arrivals.groupBy(*spec.group).agg(F.max(late).alias("_corrected"))
    marked = lookup_join(stats.join(arrivals, [*spec.keys, "_team"]), corrected, list(spec.group))
    version = F.when(F.col("_corrected") & (F.col("loaded_at") == F.col("_first")), F.array(F.lit("first"), F.lit("now")))
    versions = marked.withColumn("version", F.explode(F.coalesce(version, F.array(F.lit("now")))))

    side_by_side = replace(spec, group=("version", *spec.group), entity=("version", *spec.entity))
    scored = scoring.score_panel(cleaning.dedup_season_stats(versions, side_by_side), side_by_side)
    totals = [F.max(F.when(F.col("version") == v, F.col(t))).alias(f"_{v}_{t}") for t in ("ztot", "ntot") for v in ("first", "now")]
    players = scored.groupBy(*spec.keys).agg(F.max(F.col("version") == "first").alias("_twice"), *totals)
    flags = arrivals.groupBy(*spec.keys).agg(F.max(late).alias("late_record"))
    columns = []
    for total in ("ztot", "ntot"):
        now = F.col(f"_now_{total}")
        columns += [F.when(F.col("_twice"), F.col(f"_first_{total}")).otherwise(now).alias(f"first_{total}"), now.alias(total)]
    return players.join(flags, spec.keys).select(*spec.keys, "late_record", *columns)
