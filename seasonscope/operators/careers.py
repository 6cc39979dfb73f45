"""Careers: experience, cohorts, ordered histories, deltas and summaries.

A career is the rows of one player ``(league, name)``.  After deduplication a
player has at most one row per year, so windows partitioned by player are
bounded by the number of seasons, and consecutive career windows share one
shuffle on the player key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import TOTAL_TEAM, TYPED, PanelSpec
from .lookup import lookup_join


def career_window(spec: PanelSpec = TYPED, unknown_first: bool = False):
    """Career order: experience ascending, then year.  Seasons of unknown
    experience come last, or first with ``unknown_first``."""
    exp = F.col("exp").asc_nulls_first() if unknown_first else F.col("exp").asc_nulls_last()
    return Window.partitionBy(*spec.entity).orderBy(exp, F.col(spec.period))


def youngest_age(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Each player's smallest non-NULL age."""
    return df.groupBy(*spec.entity).agg(F.min(spec.age).alias("min_age"))


def add_experience(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Prepend ``exp = age - youngest age of the player`` (years off count)."""
    youngest = F.min(spec.age).over(Window.partitionBy(*spec.entity))
    return df.select((F.col(spec.age) - youngest).alias("exp"), *df.columns)


def first_season_cohort(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Players with a row in their league's earliest year present."""
    league = spec.group[0]
    first = df.groupBy(league).agg(F.min(spec.period).alias(spec.period))
    return lookup_join(df.select(league, spec.period, *spec.entity[1:]), first,
                       [league, spec.period]).select(*spec.entity).distinct()


def exclude_players(df: DataFrame, players: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Drop every row of the listed players (exact match on the player key)."""
    return df.join(players, on=list(spec.entity), how="left_anti").select(*df.columns)


def exclude_first_cohort(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    return exclude_players(df, first_season_cohort(df, spec), spec)


def career_history(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """One ordered list of seasons per player: exp, year, age, totals, z vector."""
    z = F.array(*[F.col(c) for c in spec.z_cols])
    item = F.struct(F.col("exp").isNull().alias("_late"), F.col("exp"), F.col(spec.period).alias("year"),
                    F.col(spec.age).alias("age"), F.col("ztot"), F.col("ntot"), z.alias("z"))
    ordered = F.sort_array(F.collect_list(item))
    seasons = F.transform(ordered, lambda s: F.struct(
        s["exp"].alias("exp"), s["year"].alias("year"), s["age"].alias("age"),
        s["ztot"].alias("ztot"), s["ntot"].alias("ntot"), s["z"].alias("z")))
    return df.groupBy(*spec.entity).agg(seasons.alias("seasons"))


def with_successive_deltas(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Add ``deltaz``/``deltan``: change of the totals since the previous
    recorded season in career order, across gaps."""
    w = career_window(spec)
    return df.withColumns({
        "deltaz": F.col("ztot") - F.lag("ztot").over(w),
        "deltan": F.col("ntot") - F.lag("ntot").over(w),
    })


def with_ordinal(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Add ``ordinal``: zero-based count of the player's earlier seasons."""
    return df.withColumn("ordinal", (F.row_number().over(career_window(spec)) - 1).cast("int"))


def career_gaps(df: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Seasons played, span, seasons missed and the longest run of missed years."""
    year = F.col(spec.period)
    gap = year - F.lag(year).over(Window.partitionBy(*spec.entity).orderBy(year)) - 1
    return (df.withColumn("_gap", gap)
            .groupBy(*spec.entity)
            .agg(F.count(F.lit(1)).alias("seasons"), F.min(year).alias("first_year"),
                 F.max(year).alias("last_year"), F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"))
            .select(*spec.entity, "seasons", "first_year", "last_year",
                    (F.col("last_year") - F.col("first_year") + 1 - F.col("seasons")).cast("int").alias("missed"),
                    F.col("longest_gap").cast("int").alias("longest_gap")))


def career_summary(players: DataFrame, records: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Per player: seasons, span, largest exp, distinct teams (TOT excluded,
    from the current records), mean ztot and best ntot."""
    teams = (records.where(F.col("team") != F.lit(TOTAL_TEAM))
             .groupBy(*spec.entity).agg(F.countDistinct("team").alias("teams")))
    summary = players.groupBy(*spec.entity).agg(
        F.count(F.lit(1)).alias("seasons"), F.min(spec.period).alias("first_year"),
        F.max(spec.period).alias("last_year"), F.max("exp").alias("max_exp"),
        F.avg("ztot").alias("mean_ztot"), F.max("ntot").alias("best_ntot"))
    return (summary.join(teams, on=list(spec.entity), how="left")
            .select(*spec.entity, "seasons", "first_year", "last_year", "max_exp",
                    F.coalesce("teams", F.lit(0)).cast("long").alias("teams"), "mean_ztot", "best_ntot"))


def career_best_season(players: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Each player's season with the largest ztot, earliest year on ties."""
    w = Window.partitionBy(*spec.entity).orderBy(F.col("ztot").desc(), F.col(spec.period))
    return (players.where(F.col("ztot").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*spec.entity, spec.period, spec.age, "exp", "ztot", "ntot"))


def career_survival(players: DataFrame, spec: PanelSpec = TYPED) -> DataFrame:
    """Per league and career year: careers that lasted so long, careers that ended
    there, and the share of careers that last beyond it.

    A player seen in the league's latest year may go on, so that career counts for the
    years it has shown but never as ended (the Kaplan-Meier estimate).  Players of the
    league's first season are left out, since their earlier years are unknown.
    """
    league, year = spec.group[0], F.col(spec.period)
    latest = players.groupBy(league).agg(F.max(year).alias("_latest"))
    spans = exclude_first_cohort(players, spec).groupBy(*spec.entity).agg(
        (F.max(year) - F.min(year) + 1).alias("career_year"), F.max(year).alias("_last"))
    lengths = lookup_join(spans, latest, [league]).groupBy(league, "career_year").agg(
        F.count(F.lit(1)).alias("_careers"), F.count_if(F.col("_last") < F.col("_latest")).alias("ended"))
    # One row per league and year from here on: as many as the longest career has years.
    every_year = lengths.groupBy(league).agg(F.max("career_year").alias("_longest")).select(
        league, F.explode(F.sequence(F.lit(1), F.col("_longest"))).alias("career_year"))
    by_year = Window.partitionBy(league).orderBy("career_year")
    at_risk = F.sum(F.coalesce("_careers", F.lit(0))).over(by_year.rowsBetween(0, Window.unboundedFollowing))
    return (every_year.join(lengths, [league, "career_year"], "left")
            .select(league, "career_year", at_risk.alias("at_risk"), F.coalesce("ended", F.lit(0)).alias("ended"))
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_year)))
