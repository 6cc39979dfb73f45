"""Data checks and season reports: totals of traded players, namesakes,
column coverage, constant categories, leaders, quantiles and player counts.

Per-group reports are aggregates with a partial step, and "best in group"
reports use a ranked window filter that Spark limits before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..spec import TOTAL_TEAM, TYPED, PanelSpec
from .lookup import lookup_join


def traded_player_reconciliation(records: DataFrame) -> DataFrame:
    """Per league, year and name with a TOT row: does TOT's gp equal the sum
    of the per-team rows' gp?"""
    is_tot = F.col("team") == F.lit(TOTAL_TEAM)
    out = (records.groupBy("league", "year", "name").agg(
        F.max(is_tot).alias("_has_tot"),
        F.max(F.when(is_tot, F.col("gp"))).alias("tot_gp"),
        F.count(F.when(~is_tot, F.lit(1))).alias("team_rows"),
        F.sum(F.when(~is_tot, F.col("gp"))).cast("long").alias("team_gp"))
        .where("_has_tot"))
    consistent = (F.col("team_rows") > 0) & F.coalesce(F.col("tot_gp") == F.col("team_gp"), F.lit(False))
    return out.select("league", "year", "name", "tot_gp", "team_rows", "team_gp", consistent.alias("consistent"))


def suspected_namesakes(records: DataFrame) -> DataFrame:
    """League seasons where one name has two or more team rows and no TOT row."""
    is_tot = F.col("team") == F.lit(TOTAL_TEAM)
    return (records.groupBy("league", "year", "name").agg(
        F.max(is_tot).alias("_has_tot"),
        F.count(F.lit(1)).alias("team_rows"),
        F.countDistinct("age").alias("ages"),
        F.sort_array(F.collect_set("team")).alias("teams"))
        .where(~F.col("_has_tot") & (F.col("team_rows") >= 2))
        .select("league", "year", "name", "team_rows", "ages", "teams"))


def column_coverage(df: DataFrame, group: list[str], cols: list[str]) -> DataFrame:
    """Per group: rows, NULL cells among ``cols`` and the columns NULL in every row."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count(c).alias(f"_filled_{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(*group).agg(*aggs)
    nulls = sum((F.col("rows") - F.col(f"_filled_{i}") for i in range(len(cols))), F.lit(0).cast("long"))
    empty = F.filter(F.array(*[F.when(F.col(f"_filled_{i}") == 0, F.lit(c)) for i, c in enumerate(cols)]),
                     lambda x: x.isNotNull())
    return wide.select(*group, "rows", nulls.alias("null_values"), empty.alias("empty_columns"))


def constant_inputs(df: DataFrame, group: list[str], inputs: list[str]) -> DataFrame:
    """Per group with at least one constant input: rows and the names of the
    inputs whose values are all equal, in the given order."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(inputs):
        aggs.append(((F.max(c) == F.min(c)) | F.max(c).isNull()).alias(f"_c{i}"))
    wide = df.groupBy(*group).agg(*aggs)
    names = F.filter(F.array(*[F.when(F.col(f"_c{i}"), F.lit(c)) for i, c in enumerate(inputs)]),
                     lambda x: x.isNotNull())
    return wide.select(*group, "rows", names.alias("constant")).where(F.size("constant") > 0)


def top_in_group(df: DataFrame, group: list[str], order: Column, cols: list[str]) -> DataFrame:
    """Rows that rank first in their group under ``order``; ties all kept."""
    w = Window.partitionBy(*group).orderBy(order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).select(*cols)


def season_leaders(panel: DataFrame, measures: list[str], spec: PanelSpec = TYPED) -> DataFrame:
    """Per league season and measure, the players with the largest value.

    All players of a season can tie, so the largest values are an aggregate that
    is joined back; no task gathers a season."""
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    long_rows = panel.select(*spec.group, "name", "team", F.inline(entries))
    keys = [*spec.group, "measure"]
    best = long_rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max("value").alias("_value"))
    return (long_rows.join(best, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, "value"]])
            .select(*keys, "name", "team", "value"))


def score_quantiles(scored: DataFrame, value: str = "ztot", spec: PanelSpec = TYPED,
                    probabilities: tuple[float, ...] = tuple(i / 10 for i in range(1, 10)),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group from a mergeable sketch;
    each returned value is one of the group's values."""
    qs = F.array(*[F.lit(p) for p in probabilities])
    sketch = F.percentile_approx(value, qs, accuracy).alias("_values")
    per_group = scored.where(F.col(value).isNotNull()).groupBy(*spec.group).agg(sketch)
    return per_group.select(*spec.group, F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))))


def distinct_players(stats: DataFrame, spec: PanelSpec = TYPED, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct names per league season from HyperLogLog sketches,
    which are small, mergeable and exact for small counts."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("name"), lg_config_k))
    return stats.groupBy(*spec.group).agg(sketch.cast("long").alias("players"))


#: How far sums of per-game values with one decimal can lie from the true sum by rounding alone.
POINTS_ROUNDING, REBOUNDS_ROUNDING = 0.35, 0.15


def audit_box_scores(records: DataFrame, leagues: DataFrame) -> DataFrame:
    """File records whose numbers cannot be true, with the rules they break:

    ``made`` more shots made than tried; ``points`` and ``rebounds`` differ from the sum of
    their parts; ``games`` more starts than games, or more games than the league plays;
    ``season`` the league is unknown or did not play that year.  Unknown values break no rule.
    """
    c = F.col
    rules = {
        "made": (c("fg") > c("fga")) | (c("3p") > c("3pa")) | (c("2p") > c("2pa")) | (c("ft") > c("fta")),
        "points": F.abs(c("pts") - (2 * c("2p") + 3 * c("3p") + c("ft"))) > POINTS_ROUNDING,
        "rebounds": F.abs(c("trb") - (c("orb") + c("drb"))) > REBOUNDS_ROUNDING,
        "games": (c("gs") > c("gp")) | (c("gp") > c("season_games")),
        "season": c("first_season").isNull() | ~c("year").between(c("first_season"), c("last_season")),
    }
    broken = F.filter(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]), lambda x: x.isNotNull())
    known = leagues.select(c("league_code").alias("league"), "first_season", "last_season", "season_games")
    return (lookup_join(records, known, ["league"], "left")
            .select("file_name", "line_no", "league", "year", "name", "team", broken.alias("broken"))
            .where(F.size("broken") > 0))
