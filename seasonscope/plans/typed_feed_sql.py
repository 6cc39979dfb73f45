"""Reference SQL (DuckDB dialect) for the typed-feed jobs.

Each constant states what one job returns, written directly over the source
tables registered as views (``season_stats``, ``leagues``).  The statements use
window functions over the peer group, an independent formulation of what the
Spark jobs compute with aggregates and lookups; tests compare the two.
"""

from __future__ import annotations

from ..spec import TYPED_MEASURES

_M = TYPED_MEASURES
_TIEBREAK = ", ".join(f"{c} NULLS FIRST" for c in ["rk", "position", "age", "gs", "mp", *_M])
_FILLED = ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in _M)
_RAW = ", ".join(_M)

# Kept row per (league, year, name without '*'), before the zero fill.
DEDUP_RAW_CTE = f"""
dedup_pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY league, year, replace(name, '*', '')
    ORDER BY (team <> 'TOT'), gp DESC NULLS LAST, team, loaded_at DESC, {_TIEBREAK}) AS pick
  FROM season_stats),
dedup_raw AS (
  SELECT league, year, replace(name, '*', '') AS name, position, age, team, gp, gs, mp, {_RAW}
  FROM dedup_pick WHERE pick = 1)"""

DEDUP_CTE = DEDUP_RAW_CTE + f""",
dedup AS (
  SELECT league, year, name, position, age, team, gp, coalesce(gs, 0) AS gs,
         coalesce(mp, 0.0) AS mp, {_FILLED}
  FROM dedup_raw)"""

DEDUP_SEASON_STATS = "WITH" + DEDUP_CTE + "\nSELECT * FROM dedup"

UPSERT_LATE_CORRECTIONS = f"""
WITH pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY league, year, replace(name, '*', ''), team
    ORDER BY loaded_at DESC, gp DESC NULLS LAST, {_TIEBREAK}) AS rn
  FROM season_stats)
SELECT league, year, replace(name, '*', '') AS name, position, age, team, gp, gs, mp, {_RAW}, rk, loaded_at
FROM pick WHERE rn = 1"""

_SHOOT = [("fg", "fg_impact"), ("ft", "ft_impact")]
_ALLZ = ["fg", "ft", "3p", "trb", "ast", "stl", "blk", "tov", "pts"]


def _plain(three: str) -> list[tuple[str, str, bool]]:
    return [("3p", three, False), ("trb", "trb", False), ("ast", "ast", False), ("stl", "stl", False),
            ("blk", "blk", False), ("tov", "tov", True), ("pts", "pts", False)]


_PLAIN = _plain("fg3")


def _z(col: str, inverted: bool) -> str:
    body = f"(({col} - avg({col}) OVER g) / stddev_pop({col}) OVER g)"
    if inverted:
        body = f"-{body}"
    return f"CASE WHEN max({col}) OVER g <> min({col}) OVER g THEN {body} END"


_NCOLS = ",\n    ".join(f"z{c} / max(abs(z{c})) OVER g AS n{c}" for c in _ALLZ)
_ZSUM = " + ".join(f"z{c}" for c in _ALLZ)
_NSUM = " + ".join(f"n{c}" for c in _ALLZ)


def score_ctes(source: str, three: str = "fg3") -> str:
    """CTEs that score the rows of ``source`` within (league, year): impacts,
    nine z, nine n and both totals, ending in ``scored``."""
    zcols = ",\n    ".join(
        [f"{_z(col, False)} AS z{name}" for name, col in _SHOOT]
        + [f"{_z(col, inv)} AS z{name}" for name, col, inv in _plain(three)])
    return f""",
impacts AS (
  SELECT *, (fgp - avg(fgp) OVER g) * fga AS fg_impact, (ftp - avg(ftp) OVER g) * fta AS ft_impact
  FROM {source} WINDOW g AS (PARTITION BY league, year)),
zs AS (
  SELECT *,
    {zcols}
  FROM impacts WINDOW g AS (PARTITION BY league, year)),
ns AS (
  SELECT *,
    {_NCOLS}
  FROM zs WINDOW g AS (PARTITION BY league, year)),
scored AS (
  SELECT *, {_ZSUM} AS ztot, {_NSUM} AS ntot FROM ns)"""


# Scored rows: dedup columns, impacts, nine z, nine n and both totals.
SCORED_CTE = DEDUP_CTE + score_ctes("dedup", "fg3")

_ROW = "league, year, name, position, age, team, gp, gs, mp, " + _RAW
_SCORE_COLS = ", ".join([f"z{c}" for c in _ALLZ] + ["ztot"] + [f"n{c}" for c in _ALLZ] + ["ntot"])

SEASON_ZSCORES = "WITH" + SCORED_CTE + "\nSELECT league, year, name, z3p, ztrb, zast, zstl, zblk, ztov, zpts FROM scored"
RATIO_IMPACTS = "WITH" + SCORED_CTE + "\nSELECT league, year, name, fg_impact, ft_impact FROM scored"
IMPACT_ZSCORES = "WITH" + SCORED_CTE + "\nSELECT league, year, name, zfg, zft FROM scored"
MAXABS_NORMALIZED_SCORES = "WITH" + SCORED_CTE + (
    "\nSELECT league, year, name, " + ", ".join(f"n{c}" for c in _ALLZ) + " FROM scored")
COMPOSITE_TOTALS = "WITH" + SCORED_CTE + "\nSELECT league, year, name, ztot, ntot FROM scored"
SCORE_SEASON_STATS = "WITH" + SCORED_CTE + f"\nSELECT {_ROW}, {_SCORE_COLS} FROM scored"

PLAYER_PERCENTILE_RANKS = "WITH" + SCORED_CTE + """
SELECT league, year, name, ztot, CASE
  WHEN ztot IS NULL THEN NULL
  WHEN count(ztot) OVER (PARTITION BY league, year) = 1 THEN 0.0
  ELSE (rank() OVER (PARTITION BY league, year ORDER BY ztot NULLS LAST) - 1)
       / (count(ztot) OVER (PARTITION BY league, year) - 1) END AS percentile
FROM scored"""

CORRECTION_IMPACT = f"""
WITH dated AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY league, year, replace(name, '*', ''), team) AS first_at FROM season_stats),
first_reports AS (SELECT * FROM dated WHERE loaded_at = first_at),
late AS (
  SELECT league, year, replace(name, '*', '') AS name, bool_or(loaded_at > first_at) AS late_record
  FROM dated GROUP BY ALL),
before AS (WITH{SCORED_CTE.replace("season_stats", "first_reports")} SELECT league, year, name, ztot, ntot FROM scored),
now AS (WITH{SCORED_CTE} SELECT league, year, name, ztot, ntot FROM scored)
SELECT league, year, name, late_record, before.ztot AS first_ztot, now.ztot, before.ntot AS first_ntot, now.ntot
FROM now JOIN before USING (league, year, name) JOIN late USING (league, year, name)"""

# --------------------------------------------------------------- profiles


def _union(template: str, items: list[tuple[str, str]]) -> str:
    return "\n  UNION ALL ".join(template.format(label=label, col=col) for label, col in items)


_ATTACHED = ["fgp", "ftp", "fg3", "trb", "ast", "stl", "blk", "tov", "pts"]

ATTACH_SEASON_STATISTICS = "WITH" + DEDUP_CTE + f""",
long_rows AS (
  {_union("SELECT league, year, name, '{label}' AS measure, CAST({col} AS DOUBLE) AS value FROM dedup",
          [(m, m) for m in _ATTACHED])})
SELECT league, year, name, measure, value,
  count(*) OVER g AS group_rows, avg(value) OVER g AS group_mean, stddev_pop(value) OVER g AS group_stdev,
  max(value) OVER g AS group_max, min(value) OVER g AS group_min
FROM long_rows WINDOW g AS (PARTITION BY league, year, measure)"""

SEASON_MEASURE_PROFILE = "WITH" + DEDUP_RAW_CTE + f""",
long_rows AS (
  {_union("SELECT league, year, '{label}' AS measure, CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS v FROM dedup_raw",
          [(m, m) for m in _M])})
SELECT league, year, measure, count(v) AS n, count(*) - count(v) AS missing,
  avg(v) AS mean, stddev_pop(v) AS stdev, max(v) AS max, min(v) AS min
FROM long_rows GROUP BY league, year, measure"""

_PROFILED = [("FG", "fg_impact"), ("FT", "ft_impact")] + [(n.upper(), f"z{n}") for n, _, _ in _PLAIN]

SCORE_PROFILE = "WITH" + SCORED_CTE + f""",
long_rows AS (
  {_union("SELECT league, year, '{label}' AS category, {col} AS v FROM scored", _PROFILED)})
SELECT league, year, category, count(v) AS n, avg(v) AS mean, stddev_pop(v) AS stdev, max(v) AS max, min(v) AS min
FROM long_rows GROUP BY league, year, category"""

# ---------------------------------------------------------------- careers

PLAYERS_CTE = SCORED_CTE + f""",
players AS (
  SELECT CAST(age - min(age) OVER (PARTITION BY league, name) AS INTEGER) AS exp, {_ROW}, {_SCORE_COLS}
  FROM scored)"""

def cohort_ctes(source: str) -> str:
    """CTEs after ``players``: the first-season cohort of ``source`` and the rest."""
    return f""",
cohort AS (
  SELECT DISTINCT league, name FROM {source} d
  WHERE year = (SELECT min(year) FROM {source} f WHERE f.league = d.league)),
remaining AS (
  SELECT * FROM players p
  WHERE NOT EXISTS (SELECT 1 FROM cohort c WHERE c.league = p.league AND c.name = p.name))"""


COHORT_CTE = PLAYERS_CTE + cohort_ctes("dedup")
YOUNGEST_AGE = "WITH" + DEDUP_CTE + "\nSELECT league, name, min(age) AS min_age FROM dedup GROUP BY league, name"
PLAYER_EXPERIENCE = "WITH" + PLAYERS_CTE + "\nSELECT * FROM players"
FIRST_SEASON_COHORT = "WITH" + COHORT_CTE + "\nSELECT league, name FROM cohort"
EXCLUDE_FIRST_COHORT = "WITH" + COHORT_CTE + "\nSELECT * FROM remaining"

_ZLIST = "[" + ", ".join(f"z{c}" for c in _ALLZ) + "]"
CAREER_HISTORY = "WITH" + PLAYERS_CTE + f"""
SELECT league, name,
  list({{'exp': exp, 'year': year, 'age': age, 'ztot': ztot, 'ntot': ntot, 'z': {_ZLIST}}}
       ORDER BY exp NULLS LAST, year) AS seasons
FROM players GROUP BY league, name"""

_CAREER_W = "WINDOW w AS (PARTITION BY league, name ORDER BY exp NULLS LAST, year)"
DELTAS_CTE = PLAYERS_CTE + f""",
deltas AS (
  SELECT *, ztot - lag(ztot) OVER w AS deltaz, ntot - lag(ntot) OVER w AS deltan
  FROM players {_CAREER_W})"""

SUCCESSIVE_DELTAS = "WITH" + DELTAS_CTE + "\nSELECT league, name, year, exp, deltaz, deltan FROM deltas"
SEASON_ORDINALS = "WITH" + PLAYERS_CTE + f"""
SELECT league, name, year, exp, CAST(row_number() OVER w - 1 AS INTEGER) AS ordinal FROM players {_CAREER_W}"""


def _curve(source: str, key: str, out: str) -> str:
    parts = []
    for name, col in [("valuez", "ztot"), ("valuen", "ntot"), ("deltaz", "deltaz"), ("deltan", "deltan")]:
        parts.append(f"count({col}) AS {name}_count, avg({col}) AS {name}_mean, stddev_pop({col}) AS {name}_stdev, "
                     f"max({col}) AS {name}_max, min({col}) AS {name}_min")
    return f"SELECT {key} AS {out}, " + ",\n  ".join(parts) + f"\nFROM {source} WHERE {key} IS NOT NULL GROUP BY {key}"


AGE_CURVE = "WITH" + DELTAS_CTE + "\n" + _curve("deltas", "age", "age")
EXPERIENCE_CURVE = "WITH" + DELTAS_CTE + "\n" + _curve("deltas", "exp", "experience")
EXPERIENCE_CURVE_EXCLUDING_COHORT = "WITH" + COHORT_CTE + f""",
kept_deltas AS (
  SELECT *, ztot - lag(ztot) OVER w AS deltaz, ntot - lag(ntot) OVER w AS deltan
  FROM remaining {_CAREER_W})
""" + _curve("kept_deltas", "exp", "experience")

CAREER_GAPS = "WITH" + DEDUP_CTE + """,
gaps AS (SELECT *, year - lag(year) OVER (PARTITION BY league, name ORDER BY year) - 1 AS gap FROM dedup)
SELECT league, name, count(*) AS seasons, min(year) AS first_year, max(year) AS last_year,
  CAST(max(year) - min(year) + 1 - count(*) AS INTEGER) AS missed,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM gaps GROUP BY league, name"""

PLAYER_CAREER_SUMMARY = "WITH" + PLAYERS_CTE + f""",
records AS ({UPSERT_LATE_CORRECTIONS}),
teams AS (SELECT league, name, count(DISTINCT team) AS teams FROM records WHERE team <> 'TOT' GROUP BY league, name)
SELECT p.league, p.name, count(*) AS seasons, min(year) AS first_year, max(year) AS last_year, max(exp) AS max_exp,
  coalesce(any_value(t.teams), 0) AS teams, avg(ztot) AS mean_ztot, max(ntot) AS best_ntot
FROM players p LEFT JOIN teams t ON t.league = p.league AND t.name = p.name
GROUP BY p.league, p.name"""

CAREER_BEST_SEASON = "WITH" + PLAYERS_CTE + """
SELECT league, name, year, age, exp, ztot, ntot FROM (
  SELECT *, row_number() OVER (PARTITION BY league, name ORDER BY ztot DESC, year) AS r
  FROM players WHERE ztot IS NOT NULL) WHERE r = 1"""

# --------------------------------------------------------------- features

_LAGGED = ["ztot", "ntot", "zfg", "zft", "z3p", "ztrb", "zast", "zstl", "zblk", "ztov", "zpts"]


def _changes(fill: bool) -> str:
    out = []
    for m in _LAGGED:
        if fill:
            out.append(f"coalesce(p.{m}, 0.0) AS {m}0, c.{m}, coalesce(c.{m} - p.{m}, 0.0) AS {m}diff")
        else:
            out.append(f"p.{m} AS {m}0, c.{m}, c.{m} - p.{m} AS {m}diff")
    return ",\n  ".join(out)


PREVIOUS_SEASON_CHANGES = "WITH" + PLAYERS_CTE + f"""
SELECT c.league, c.name, c.year,
  {_changes(False)}
FROM players c JOIN players p ON p.league = c.league AND p.name = c.name AND p.year = c.year - 1"""

FUTURE_CTES = """,
horizon AS (SELECT max(year) + 1 AS h FROM players),
future AS (
  SELECT DISTINCT league, name, CAST(h AS INTEGER) AS year, age + 1 AS age, exp + 1 AS exp
  FROM players, horizon WHERE year = h - 1)"""

FUTURE_CTE = PLAYERS_CTE + FUTURE_CTES

FUTURE_PLACEHOLDERS = "WITH" + FUTURE_CTE + "\nSELECT league, name, year, age, exp FROM future"

_PANEL_TYPES = {"exp": "INTEGER", "league": "VARCHAR", "year": "INTEGER", "name": "VARCHAR",
                "position": "VARCHAR", "age": "INTEGER", "team": "VARCHAR", "gp": "INTEGER", "gs": "INTEGER"}


def horizon_ctes(panel_cols: list[str]) -> str:
    """CTEs after ``players``: placeholders, the panel with them, and the lag table."""
    placeholder = ", ".join(
        c if c in ("exp", "league", "year", "name", "age")
        else f"CAST(NULL AS {_PANEL_TYPES.get(c, 'DOUBLE')}) AS {c}" for c in panel_cols)
    return FUTURE_CTES + f""",
with_future AS (
  SELECT * FROM players
  UNION
  SELECT {placeholder} FROM future),
lagged AS (
  SELECT c.league, c.name, c.year, c.age, c.exp, c.team, c.gp, c.gs, c.mp,
    {_changes(True)}
  FROM with_future c JOIN with_future p ON p.league = c.league AND p.name = c.name AND p.year = c.year - 1)"""


_PANEL_COLS = ["exp", *_ROW.split(", "), *_SCORE_COLS.split(", ")]
HORIZON_CTE = PLAYERS_CTE + horizon_ctes(_PANEL_COLS)

PANEL_WITH_HORIZON = "WITH" + HORIZON_CTE + "\nSELECT * FROM with_future"

LAG_FEATURE_TABLE = "WITH" + HORIZON_CTE + "\nSELECT * FROM lagged"

# ------------------------------------------------------------- similarity


def _vectors(source: str, nulls: str = "NULLS LAST") -> str:
    order = f"PARTITION BY league, name ORDER BY exp {nulls}, year"
    return f"""
  SELECT league, name, CAST(row_number() OVER ({order}) - 1 AS INTEGER) AS k, year,
    flatten(list({_ZLIST}) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS vector
  FROM {source}"""


CAREER_PREFIX_VECTORS = "WITH" + PLAYERS_CTE + "\n" + _vectors("players")

def pair_ctes(nulls: str = "NULLS LAST") -> str:
    """CTEs after ``remaining``: prefix vectors and all career pairs."""
    return f""",
vec AS ({_vectors("remaining", nulls)}),
career_pairs AS (
  SELECT a.league, a.k AS experience, a.year, a.name, b.name AS similar_player,
    sqrt(list_reduce(list_transform(range(1, len(a.vector) + 1),
                                    lambda i: (a.vector[i] - b.vector[i]) * (a.vector[i] - b.vector[i])),
                     lambda acc, x: acc + x)) / sqrt(len(a.vector)) AS similarity_score
  FROM vec a JOIN vec b ON a.league = b.league AND a.k = b.k AND a.name <> b.name)"""


SIMILAR_CTE = COHORT_CTE + pair_ctes()

TRAJECTORY_SIMILARITY = "WITH" + SIMILAR_CTE + "\nSELECT * FROM career_pairs"

NEAREST_CAREERS_TOP_K = "WITH" + SIMILAR_CTE + """
SELECT league, experience, name, rank, similar_player, similarity_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY league, experience, name
                                    ORDER BY similarity_score, similar_player) AS INTEGER) AS rank
  FROM career_pairs WHERE similarity_score IS NOT NULL) WHERE rank <= 5"""

SIMILAR_TO_PLAYER = "WITH" + SIMILAR_CTE + """,
chosen AS (
  SELECT league, name FROM remaining GROUP BY league, name
  ORDER BY count(*) DESC, league, name LIMIT 1),
mine AS (
  SELECT s.* FROM career_pairs s JOIN chosen c ON s.league = c.league AND s.name = c.name
  WHERE s.similarity_score IS NOT NULL),
latest AS (SELECT * FROM mine WHERE experience = (SELECT max(experience) FROM mine))
SELECT similar_player, experience, similarity_score, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY similarity_score, similar_player) AS INTEGER) AS rank FROM latest)
WHERE rank <= 10"""

FORECAST_BY_SIMILAR_CAREERS = "WITH" + COHORT_CTE + pair_ctes("NULLS FIRST") + """,
steps AS (
  SELECT league, name, year, ztot, row_number() OVER w - 1 AS k, lead(ztot) OVER w - ztot AS change
  FROM remaining WINDOW w AS (PARTITION BY league, name ORDER BY exp NULLS FIRST, year)),
active AS (SELECT * FROM steps WHERE year = (SELECT max(year) FROM players)),
ranked AS (
  SELECT a.league, a.name, p.similar_player, s.change,
    row_number() OVER (PARTITION BY a.league, a.name ORDER BY p.similarity_score, p.similar_player) AS rank
  FROM active a JOIN career_pairs p ON p.league = a.league AND p.name = a.name AND p.experience = a.k
  JOIN steps s ON s.league = a.league AND s.name = p.similar_player AND s.k = a.k
  WHERE p.similarity_score IS NOT NULL AND s.change IS NOT NULL),
closest AS (
  SELECT league, name, avg(change) AS change, list(similar_player ORDER BY rank) AS similar
  FROM ranked WHERE rank <= 5 GROUP BY league, name)
SELECT a.league, a.name, a.year + 1 AS year, a.ztot + c.change AS prediction,
  coalesce(c.similar, CAST([] AS VARCHAR[])) AS similar_players
FROM active a LEFT JOIN closest c ON c.league = a.league AND c.name = a.name"""

# ---------------------------------------------------------------- reports

BEST_SEASON_PER_LEAGUE_YEAR = "WITH" + SCORED_CTE + """
SELECT league, year, name, team, ntot, ztot FROM (
  SELECT *, rank() OVER (PARTITION BY league, year ORDER BY ntot DESC) AS r FROM scored WHERE ntot IS NOT NULL)
WHERE r = 1"""

MOST_IMPROVED_PER_LEAGUE_YEAR = "WITH" + PLAYERS_CTE + f""",
changes AS (
  SELECT c.league, c.name, c.year,
    {_changes(False)}
  FROM players c JOIN players p ON p.league = c.league AND p.name = c.name AND p.year = c.year - 1)
SELECT league, year, name, ztot0, ztot, ztotdiff FROM (
  SELECT *, rank() OVER (PARTITION BY league, year ORDER BY ztotdiff DESC) AS r
  FROM changes WHERE ztotdiff IS NOT NULL) WHERE r = 1"""

TRADED_PLAYER_RECONCILIATION = f"""
WITH records AS ({UPSERT_LATE_CORRECTIONS})
SELECT league, year, name, max(gp) FILTER (WHERE team = 'TOT') AS tot_gp,
  count(*) FILTER (WHERE team <> 'TOT') AS team_rows,
  CAST(sum(gp) FILTER (WHERE team <> 'TOT') AS BIGINT) AS team_gp,
  coalesce(count(*) FILTER (WHERE team <> 'TOT') > 0
           AND max(gp) FILTER (WHERE team = 'TOT') = sum(gp) FILTER (WHERE team <> 'TOT'), false) AS consistent
FROM records GROUP BY league, year, name HAVING count(*) FILTER (WHERE team = 'TOT') > 0"""

SUSPECTED_NAMESAKES = f"""
WITH records AS ({UPSERT_LATE_CORRECTIONS})
SELECT league, year, name, count(*) AS team_rows, count(DISTINCT age) AS ages, list_sort(list(DISTINCT team)) AS teams
FROM records GROUP BY league, year, name
HAVING count(*) FILTER (WHERE team = 'TOT') = 0 AND count(*) >= 2"""

_COVERED = ["gs", "mp", *_M]
SEASON_COLUMN_COVERAGE = f"""
SELECT league, year, count(*) AS rows,
  CAST({" + ".join(f"count(*) - count({c})" for c in _COVERED)} AS BIGINT) AS null_values,
  list_filter([{", ".join(f"CASE WHEN count({c}) = 0 THEN '{c}' END" for c in _COVERED)}], lambda x: x IS NOT NULL)
    AS empty_columns
FROM season_stats GROUP BY league, year"""

_CONSTANT = ["fg_impact", "ft_impact", "fg3", "trb", "ast", "stl", "blk", "tov", "pts"]
CONSTANT_CATEGORIES = "WITH" + SCORED_CTE + f"""
SELECT * FROM (
  SELECT league, year, count(*) AS rows,
    list_filter([{", ".join(f"CASE WHEN max({c}) = min({c}) THEN '{c}' END" for c in _CONSTANT)}],
                lambda x: x IS NOT NULL) AS constant
  FROM scored GROUP BY league, year) WHERE len(constant) > 0"""

SEASON_LEADERS = "WITH" + DEDUP_CTE + f""",
long_rows AS (
  {_union("SELECT league, year, '{label}' AS measure, name, team, CAST({col} AS DOUBLE) AS value FROM dedup",
          [(m, m) for m in ["pts", "trb", "ast", "stl", "blk"]])})
SELECT league, year, measure, name, team, value FROM (
  SELECT *, rank() OVER (PARTITION BY league, year, measure ORDER BY value DESC) AS r FROM long_rows)
WHERE r = 1"""

# -------------------------------------------------------------- forecasts

_TARGETS = ["zfg", "zft", "z3p", "ztrb", "zast", "zstl", "zblk", "ztov", "zpts"]

LAG_CTE = HORIZON_CTE + f""",
long_targets AS (
  {_union("SELECT '{label}' AS target, league, name, year, exp, mp, {col}0 AS lag, {col} AS label FROM lagged",
          [(t, t) for t in _TARGETS])})"""

FORECAST_SPLIT = "WITH" + LAG_CTE + """
SELECT league, name, year, exp, mp, lag, label, CASE WHEN year < h THEN 'train' ELSE 'test' END AS split
FROM long_targets, (SELECT max(year) AS h FROM lagged) WHERE target = 'zpts' AND year <= h"""

FIT_LINEAR_PER_TARGET = "WITH" + LAG_CTE + """,
train AS (
  SELECT * FROM long_targets WHERE year < (SELECT max(year) FROM lagged)
    AND label IS NOT NULL AND lag IS NOT NULL AND exp IS NOT NULL),
m AS (
  SELECT target, count(*) AS n, avg(exp) AS m0, avg(lag) AS m1, avg(label) AS my,
    var_pop(exp) AS c00, var_pop(lag) AS c11, covar_pop(exp, lag) AS c01,
    covar_pop(exp, label) AS c0y, covar_pop(lag, label) AS c1y
  FROM train GROUP BY target),
solved AS (
  SELECT *, CASE WHEN n >= 3 AND abs(c00 * c11 - c01 * c01) > 1e-12 * abs(c00 * c11)
                 THEN (c0y * c11 - c01 * c1y) / (c00 * c11 - c01 * c01) END AS b0,
            CASE WHEN n >= 3 AND abs(c00 * c11 - c01 * c01) > 1e-12 * abs(c00 * c11)
                 THEN (c00 * c1y - c01 * c0y) / (c00 * c11 - c01 * c01) END AS b1
  FROM m)
SELECT target, n, my - b0 * m0 - b1 * m1 AS intercept, b0 AS coef_exp, b1 AS coef_lag FROM solved"""

SUM_FORECASTS = "WITH" + LAG_CTE + """
SELECT league, name, year,
  CASE WHEN count(lag) = count(*) THEN sum(lag) END AS prediction,
  CASE WHEN count(label) = count(*) THEN sum(label) END AS label
FROM long_targets GROUP BY league, name, year HAVING count(DISTINCT target) = 9"""

REGRESSION_ERROR = "WITH" + LAG_CTE + """
SELECT target, count(label) FILTER (WHERE lag IS NOT NULL) AS n,
  sqrt(avg((lag - label) * (lag - label))) AS rmse
FROM long_targets WHERE year < (SELECT max(year) FROM lagged) GROUP BY target"""

CAREER_SURVIVAL = "WITH" + COHORT_CTE + """,
latest AS (SELECT league, max(year) AS latest FROM players GROUP BY league),
spans AS (SELECT league, name, max(year) - min(year) + 1 AS length, max(year) AS last FROM remaining GROUP BY league, name),
years AS (SELECT league, unnest(range(1, max(length) + 1)) AS career_year FROM spans GROUP BY league),
counted AS (
  SELECT y.league, y.career_year, count(*) FILTER (WHERE length >= career_year) AS at_risk,
         count(*) FILTER (WHERE length = career_year AND last < latest) AS ended
  FROM years y JOIN spans s ON s.league = y.league JOIN latest l ON l.league = y.league
  GROUP BY y.league, y.career_year)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY league ORDER BY career_year) AS survival FROM counted"""

_TEAM_TOTALS = ["fg", "fga", "fg3", "ft", "fta", "trb", "ast", "stl", "blk", "tov", "pts"]
BUILD_TEAM_SCORES = f"""
WITH current_records AS ({UPSERT_LATE_CORRECTIONS}),
totals AS (
  SELECT league, year, team, count(*) AS players,
    {", ".join(f"sum(coalesce(gp * {m}, 0.0)) AS {m}" for m in _TEAM_TOTALS)}
  FROM current_records WHERE team <> 'TOT' GROUP BY league, year, team),
teams AS (
  SELECT *, CASE WHEN fga = 0 THEN 0 ELSE fg / fga END AS fgp, CASE WHEN fta = 0 THEN 0 ELSE ft / fta END AS ftp
  FROM totals)""" + score_ctes("teams") + f"""
SELECT league, year, team, players, fg, fga, fgp, fg3, ft, fta, ftp, trb, ast, stl, blk, tov, pts,
  {", ".join(f"z{c}" for c in _ALLZ)}, ztot FROM scored"""
