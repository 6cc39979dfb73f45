"""Team scores, career survival, projections and the line audit on small invented rows."""

from pytest import approx
from test_golden import stats_df, stats_row

from seasonscope.operators import careers, quality, teams


def test_traded_players_count_for_the_team_they_played_for(spark):
    rows = [stats_row("A", 2000, "TOT", 30, pts=99.0), stats_row("A", 2000, "XXX", 10, pts=9.0, fg=4.0, fga=8.0),
            stats_row("A", 2000, "YYY", 20, pts=6.0, fg=0.0, fga=0.0), stats_row("B", 2000, "YYY", 10, pts=None, fg=0.0, fga=0.0),
            stats_row("C", 2000, "TOT", 50)]
    found = {r.team: r for r in teams.team_scores(stats_df(spark, rows)).collect()}
    assert found.keys() == {"XXX", "YYY"}
    x, y = found["XXX"], found["YYY"]
    assert (x.players, x.pts, x.fgp) == (1, 90.0, 0.5) and (y.players, y.pts, y.fgp) == (2, 120.0, 0.0)
    assert (x.zpts, y.zpts, x.ztov, y.ztov) == (-1, 1, 1, -1)  # fewer turnovers are better
    assert x.zft is None and x.ztot is None  # both teams make every free throw


def test_running_careers_do_not_count_as_ended(spark):
    seasons = {"first": [2000, 2001], "one": [2001], "gap": [2001, 2003], "running": [2004, 2005], "two": [2002, 2003]}
    rows = spark.createDataFrame([("L", name, year) for name, years in seasons.items() for year in years],
                                 "league string, name string, year int")
    found = sorted(tuple(r) for r in careers.career_survival(rows).collect())
    assert found == [("L", 1, 4, 1, approx(3 / 4)), ("L", 2, 3, 1, approx(3 / 4 * 2 / 3)), ("L", 3, 1, 1, approx(0))]
    assert careers.career_survival(rows.limit(0)).count() == 0


def test_audit_names_the_broken_rules(spark):
    good = {"fg": 5.0, "fga": 9.0, "3p": 1.0, "3pa": 2.0, "2p": 4.0, "2pa": 7.0, "ft": 2.0, "fta": 2.0, "pts": 13.3,
            "orb": 1.0, "drb": 2.0, "trb": 3.1, "gp": 70, "gs": 70, "league": "L", "year": 2000}
    changes = [{}, {"fg": 9.1}, {"pts": 13.4}, {"trb": 3.2}, {"gs": 71}, {"gp": 83}, {"year": 1990}, {"league": "M"},
               {"pts": None, "trb": None, "gs": None}, {"ft": 2.5, "gp": 69}]
    records = spark.createDataFrame(
        [tuple({**good, **change}.values()) + ("f", i, "n", "T") for i, change in enumerate(changes)],
        ", ".join(f"`{c}` " + {"gp": "int", "gs": "int", "year": "int", "league": "string"}.get(c, "double") for c in good)
        + ", file_name string, line_no int, name string, team string")
    leagues = spark.createDataFrame([("L", 1995, 2005, 82)],
                                    "league_code string, first_season int, last_season int, season_games int")
    found = {r.line_no: r.broken for r in quality.audit_box_scores(records, leagues).collect()}
    assert found == {1: ["made"], 2: ["points"], 3: ["rebounds"], 4: ["games"], 5: ["games"], 6: ["season"],
                     7: ["season"], 9: ["made", "games"]}
