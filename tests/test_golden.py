"""Small invented tables with answers worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from seasonscope.operators import careers, cleaning, features, scoring
from seasonscope.spec import TYPED, TYPED_MEASURES, Category, PanelSpec

STATS_COLS = ["league", "year", "rk", "name", "position", "age", "team", "gp", "gs", "mp", *TYPED_MEASURES, "loaded_at"]
T0 = dt.datetime(2001, 1, 1)


def stats_row(name, year, team, gp, league="L", age=25, loaded=T0, **measures):
    values = {m: measures.get(m, 1.0) for m in TYPED_MEASURES}
    return (league, year, 1, name, "SF", age, team, gp, None, 10.0, *values.values(), loaded)


def stats_df(spark, rows):
    schema = ", ".join(
        [f"{c} string" for c in ["league"]] + ["year int", "rk int", "name string", "position string", "age int",
                                                "team string", "gp int", "gs int", "mp double"]
        + [f"{m} double" for m in TYPED_MEASURES] + ["loaded_at timestamp_ntz"])
    return spark.createDataFrame(rows, schema)


def test_dedup_prefers_total_then_games(spark):
    rows = [
        stats_row("A", 2000, "TOT", 70), stats_row("A", 2000, "XXX", 40), stats_row("A*", 2000, "YYY", 30),
        stats_row("B", 2000, "XXX", 19), stats_row("B", 2000, "YYY", 56), stats_row("A", 2001, "YYY", 80),
    ]
    out = cleaning.dedup_season_stats(stats_df(spark, rows)).select("name", "year", "team", "gp", "gs").collect()
    assert sorted((r.name, r.year, r.team, r.gp, r.gs) for r in out) == [
        ("A", 2000, "TOT", 70, 0), ("A", 2001, "YYY", 80, 0), ("B", 2000, "YYY", 56, 0)]


def test_dedup_is_idempotent(spark):
    rows = [stats_row("A", 2000, "XXX", 40), stats_row("A*", 2000, "XXX", 40, loaded=T0 + dt.timedelta(days=3), pts=9.0),
            stats_row("A", 2000, "XXX", 40)]
    once = cleaning.dedup_season_stats(stats_df(spark, rows))
    again = cleaning.dedup_season_stats(once.withColumn("rk", F.lit(1)).withColumn("loaded_at", F.lit(T0)))
    assert once.collect() == again.select(*once.columns).collect()
    assert once.first().pts == 9.0


def test_late_correction_wins_and_repeats_collapse(spark):
    late = T0 + dt.timedelta(days=400)
    rows = [stats_row("A", 2000, "XXX", 40, pts=5.0), stats_row("A", 2000, "XXX", 41, loaded=late, pts=7.0),
            stats_row("A", 2000, "XXX", 40, pts=5.0)]
    out = cleaning.current_records(stats_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].pts == 7.0 and out[0].gp == 41


SPEC = PanelSpec(categories=(Category("fg", "fgp", volume="fga"), Category("tov", "tov", inverted=True),
                             Category("pts", "pts")))

# Scores worked out by hand for one league season with four players.
EXPECTED = {
    "A": (-1.147079, 1, -0.577350, -0.724429, -0.714286, 1, -0.333333, -0.047619),
    "B": (1.605910, -1, -0.577350, 0.028560, 1, -1, -0.333333, -0.333333),
    "C": (-0.229416, 1, -0.577350, 0.193234, -0.142857, 1, -0.333333, 0.523810),
    "D": (-0.229416, -1, 1.732051, 0.502635, -0.142857, -1, 1, -0.142857),
}


def test_scoring_matches_hand_computed_values(spark):
    rows = [("L", 2000, "A", 0.4, 10.0, 1.0, 10.0), ("L", 2000, "B", 0.6, 20.0, 3.0, 10.0),
            ("L", 2000, "C", 0.5, 5.0, 1.0, 10.0), ("L", 2000, "D", 0.5, 8.0, 3.0, 30.0),
            ("L", 2001, "E", 0.5, 8.0, 3.0, 30.0)]
    df = spark.createDataFrame(rows, "league string, year int, name string, fgp double, fga double, tov double, pts double")
    for c in ["position", "team"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ["age", "gp", "gs"]:
        df = df.withColumn(c, F.lit(1))
    for c in [m for m in TYPED_MEASURES if m not in df.columns] + ["mp"]:
        df = df.withColumn(c, F.lit(0.0))
    out = {r.name: r for r in scoring.score_panel(df, SPEC).collect()}
    for name, want in EXPECTED.items():
        r = out[name]
        got = (r.zfg, r.ztov, r.zpts, r.ztot, r.nfg, r.ntov, r.npts, r.ntot)
        assert all(math.isclose(g, w, abs_tol=1e-6) for g, w in zip(got, want)), (name, got)
    lone = out["E"]
    assert lone.zfg is None and lone.ztot is None and lone.ntot is None


CAREERS = [("A", 2000, 22, 1.0), ("A", 2001, 23, 2.0), ("A", 2003, 25, 5.0), ("B", 2001, 20, 0.0),
           ("B", 2002, 21, 1.0), ("B", 2003, 22, 3.0), ("C", 2001, 24, 3.0), ("C", 2003, 26, 5.0)]


@pytest.fixture()
def career_panel(spark):
    df = spark.createDataFrame(CAREERS, "name string, year int, age int, ztot double")
    df = df.withColumn("league", F.lit("L")).withColumn("ntot", F.col("ztot"))
    df = df.withColumn("team", F.lit("XXX")).withColumn("gp", F.lit(50)).withColumn("gs", F.lit(0))
    df = df.withColumn("mp", F.lit(20.0))
    for z in TYPED.z_cols:
        df = df.withColumn(z, F.col("ztot"))
    return careers.add_experience(df)


def test_experience_ordinals_and_deltas(career_panel):
    rows = careers.with_ordinal(careers.with_successive_deltas(career_panel)).collect()
    got = sorted((r.name, r.year, r.exp, r.ordinal, r.deltaz) for r in rows)
    assert got == [("A", 2000, 0, 0, None), ("A", 2001, 1, 1, 1.0), ("A", 2003, 3, 2, 3.0),
                   ("B", 2001, 0, 0, None), ("B", 2002, 1, 1, 1.0), ("B", 2003, 2, 2, 2.0),
                   ("C", 2001, 0, 0, None), ("C", 2003, 2, 1, 2.0)]


def test_lag_features_with_horizon(career_panel):
    future = features.future_placeholders(career_panel, 2004)
    table = features.lag_features(features.append_future(career_panel, future))
    got = sorted((r.name, r.year, r.ztot0, r.ztot, r.ztotdiff) for r in table.collect())
    assert got == [("A", 2001, 1.0, 2.0, 1.0), ("A", 2004, 5.0, None, 0.0), ("B", 2002, 0.0, 1.0, 1.0),
                   ("B", 2003, 1.0, 3.0, 2.0), ("B", 2004, 3.0, None, 0.0), ("C", 2004, 5.0, None, 0.0)]
