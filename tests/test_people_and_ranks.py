"""Ranks, people, corrections and similar-career forecasts worked out by hand.
All names and numbers are made up for the tests."""

import datetime as dt

import pytest
from test_golden import T0, stats_df, stats_row

from seasonscope.operators import analogues, corrections, identity, ranks
from seasonscope.spec import TYPED


def test_percentile_ranks_with_ties_and_missing_values(spark):
    rows = [("A", 1, 5.0), ("A", 2, 7.0), ("A", 3, 7.0), ("A", 4, 9.0), ("A", 5, None), ("B", 6, -1.0), ("C", 7, None)]
    df = spark.createDataFrame(rows, "league string, id int, ztot double")
    found = {r.id: r.percentile for r in ranks.percentile_ranks(df, ["league"], "ztot").collect()}
    assert found == {1: 0.0, 2: pytest.approx(1 / 3), 3: pytest.approx(1 / 3), 4: 1.0, 5: None, 6: 0.0, 7: None}
    assert ranks.percentile_ranks(df.limit(0), ["league"], "ztot").count() == 0


def test_ranks_of_a_large_group_are_spread_over_ranges(spark):
    df = spark.range(20_000).selectExpr("'A' AS league", "CAST(id * 7919 % 5000 AS double) AS ztot")
    below = ranks.values_below(df, ["league"], "ztot").collect()
    assert {r.ztot: r.below for r in below} == {float(v): 4 * v for v in range(5000)}
    assert {r.peers for r in below} == {20_000}


def test_people_are_told_apart_by_year_of_birth(spark):
    schema = "league string, name string, year int, age int, team string"
    feed = spark.createDataFrame([
        ("L", "Ann*", 2000, 20, "XXX"), ("L", "Ann", 2000, 20, "TOT"), ("L", "Ann", 2001, 21, "AAA"),
        ("L", "Ann", 2001, 21, "AAA"), ("L", "Ann", 2001, 35, "XXX"), ("L", "Ann", 2005, None, None),
        ("M", "Ann", 2001, 21, "XXX"), ("L", None, 2001, 21, "XXX")], schema)
    other = spark.createDataFrame([("L", "Ann", 2003, 23, "BBB"), ("L", "ann", 2003, 23, "TOT")], schema)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in identity.person_registry(feed, other).collect()}
    assert found == {
        ("L", "Ann", 1980): (2000, 2003, 3, ["AAA", "BBB", "XXX"], 1), ("L", "Ann", 1966): (2001, 2001, 1, ["XXX"], 1),
        ("L", "Ann", None): (2005, 2005, 1, [], 2), ("M", "Ann", 1980): (2001, 2001, 1, ["XXX"], 0),
        ("L", "ann", 1980): (2003, 2003, 1, [], 0)}


def test_a_late_record_moves_the_whole_season(spark):
    def season(year, pts):
        return [stats_row(name, year, "XXX", 40, **{m: value * k for k, m in enumerate(TYPED.measures, 1)} | {"pts": p})
                for name, value, p in zip("ABC", (1.0, 2.0, 4.0), pts)]

    late = T0 + dt.timedelta(days=90)
    corrected = stats_row("A*", 2000, "XXX", 41, loaded=late, **{m: 1.0 * k for k, m in enumerate(TYPED.measures, 1)} | {"pts": 9.0})
    rows = season(2000, (1.0, 2.0, 3.0)) + season(2001, (1.0, 2.0, 3.0)) + [corrected, corrected]
    found = {(r.year, r.name): r for r in corrections.correction_impact(stats_df(spark, rows)).collect()}
    assert {k for k, r in found.items() if r.late_record} == {(2000, "A")} and len(found) == 6
    assert all(found[2001, n].ztot == found[2001, n].first_ztot == pytest.approx(found[2000, n].first_ztot) for n in "ABC")
    # Points 9, 2, 3 instead of 1, 2, 3; the other eight categories are the same.
    before, now = (1.0, 2.0, 3.0), (9.0, 2.0, 3.0)
    def z(values, i):
        mean = sum(values) / 3
        return (values[i] - mean) / (sum((v - mean)**2 for v in values) / 3)**0.5
    for i, name in enumerate("ABC"):
        r = found[2000, name]
        assert r.ztot - r.first_ztot == pytest.approx(z(now, i) - z(before, i))


def test_forecast_from_the_next_season_of_similar_careers(spark):
    def career(name, scores, first=2000, league="L"):
        return [(league, name, first + i, 20 + i, i, *[s] * 9, 9.0 * s if s is not None else None) for i, s in enumerate(scores)]

    rows = (career("now", [1.0, 2.0], 2004) + career("near", [1.0, 2.1, 3.0]) + career("next", [1.0, 1.0, 0.5])
            + career("far", [9.0, 9.0, 0.0]) + career("short", [1.0, 2.0]) + career("gap", [1.0, None, 5.0])
            + career("alone", [1.0], 2005, "M"))
    schema = "league string, name string, year int, age int, exp int, " + ", ".join(f"{z} double" for z in [*TYPED.z_cols, "ztot"])
    players = spark.createDataFrame(rows, schema)
    found = {r.name: r for r in analogues.forecast_by_similar_careers(players, 2005, k_top=2).collect()}
    assert found.keys() == {"now", "alone"} and found["now"].year == 2006
    assert found["now"].similar_players == ["near", "next"]
    assert found["now"].prediction == pytest.approx(18 + (9 * 0.9 - 9 * 0.5) / 2)
    assert found["alone"].prediction is None and found["alone"].similar_players == []
