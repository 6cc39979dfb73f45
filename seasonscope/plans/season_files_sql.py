"""Reference SQL (DuckDB dialect) for the jobs that start from season files.

The statements parse the raw lines of ``season_lines`` directly, with the
same rules as the Spark jobs: name pattern, year range 1980-2016, 30 fields,
whole numbers for Rk/Age/G/GS and decimals from MP on.
"""

from __future__ import annotations

from ..spec import FILE_MEASURES
from . import typed_feed_sql as _tf
from .typed_feed_sql import score_ctes

_PATTERN = "^leagues_([A-Z]+)_([0-9]{4})_"
_INT = (1, 4, 6, 7)
_DEC = tuple(range(8, 31))
_Q = [f'"{m}"' for m in FILE_MEASURES]


def _bad(i: int) -> str:
    pattern = "[0-9]+" if i in _INT else r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    return f"CASE WHEN f[{i}] <> '' AND NOT regexp_full_match(f[{i}], '{pattern}') THEN {i} END"


_FIRST_BAD = "least(" + ", ".join(_bad(i) for i in (*_INT, *_DEC)) + ")"
_MEASURES = ", ".join(f"CAST(NULLIF(f[{i}], '') AS DOUBLE) AS {q}" for i, q in zip(range(9, 31), _Q))

LINES_CTE = f"""
tagged AS (
  SELECT regexp_extract(file_name, '{_PATTERN}', 1) AS league,
         CAST(regexp_extract(file_name, '{_PATTERN}', 2) AS INTEGER) AS year, file_name, line_no, line
  FROM season_lines WHERE regexp_matches(file_name, '{_PATTERN}') AND contains(line, ',')),
staged AS (SELECT * FROM tagged WHERE year BETWEEN 1980 AND 2016),
data_lines AS (SELECT *, string_split(line, ',') AS f FROM staged WHERE NOT contains(line, 'FG%')),
checked AS (
  SELECT *, CASE WHEN len(f) <> 30 THEN 'field_count'
                 WHEN {_FIRST_BAD} IS NOT NULL THEN 'bad_number' END AS reason,
            CASE WHEN len(f) = 30 THEN {_FIRST_BAD} END AS field
  FROM data_lines),
records AS (
  SELECT file_name, line_no, league, year, CAST(NULLIF(f[1], '') AS INTEGER) AS rk,
    NULLIF(replace(f[2], '*', ''), '') AS name, NULLIF(f[3], '') AS position,
    CAST(NULLIF(f[4], '') AS INTEGER) AS age, NULLIF(f[5], '') AS team,
    CAST(NULLIF(f[6], '') AS INTEGER) AS gp, CAST(NULLIF(f[7], '') AS INTEGER) AS gs,
    CAST(NULLIF(f[8], '') AS DOUBLE) AS mp, {_MEASURES}, line
  FROM checked WHERE reason IS NULL)"""

_RAW = ", ".join(_Q)
_FILLED = ", ".join(f"coalesce({q}, 0.0) AS {q}" for q in _Q)

PANEL_CTE = LINES_CTE + f""",
picked AS (
  SELECT *, row_number() OVER (
    PARTITION BY league, year, name
    ORDER BY coalesce(team <> 'TOT', true), gp DESC NULLS LAST, team NULLS FIRST, replace(line, '*', '')) AS pick
  FROM records),
panel AS (
  SELECT league, year, name, position, age, team, gp, coalesce(gs, 0) AS gs, coalesce(mp, 0.0) AS mp, {_FILLED}
  FROM picked WHERE pick = 1)"""

_ALLZ = ["fg", "ft", "3p", "trb", "ast", "stl", "blk", "tov", "pts"]
_SCORES = ", ".join([f"z{c}" for c in _ALLZ] + ["ztot"] + [f"n{c}" for c in _ALLZ] + ["ntot"])

PLAYERS_CTE = PANEL_CTE + score_ctes("panel", '"3p"') + f""",
players AS (
  SELECT CAST(age - min(age) OVER (PARTITION BY league, name) AS INTEGER) AS exp,
    league, year, name, position, age, team, gp, gs, mp, {_RAW}, {_SCORES}
  FROM scored)"""

STAGE_SEASON_FILES = "WITH" + LINES_CTE + "\nSELECT league, year, file_name, line_no, line FROM staged"
READ_STAGED_YEARS = ("WITH" + LINES_CTE +
                     "\nSELECT league, year, file_name, line_no, line FROM staged WHERE year IN (1984, 1999, 2016)")
PARSE_SEASON_LINES = "WITH" + LINES_CTE + "\nSELECT * EXCLUDE (line) FROM records"
QUARANTINE_MALFORMED_LINES = ("WITH" + LINES_CTE +
                              "\nSELECT file_name, line_no, league, year, reason, field, line FROM checked"
                              " WHERE reason IS NOT NULL")
CLEAN_SEASON_PANEL = "WITH" + PANEL_CTE + "\nSELECT * FROM panel"
BUILD_PLAYERS = "WITH" + PLAYERS_CTE + "\nSELECT * FROM players"

PERSON_REGISTRY = "WITH" + LINES_CTE.replace("WHERE year BETWEEN 1980 AND 2016", "") + """,
seen AS (
  SELECT league, name, year, age, team FROM records WHERE name IS NOT NULL
  UNION ALL SELECT league, replace(name, '*', ''), year, age, team FROM season_stats WHERE name IS NOT NULL),
people AS (
  SELECT league, name, year - age AS birth_year, min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT year) AS seasons,
    coalesce(list(DISTINCT team ORDER BY team) FILTER (team <> 'TOT'), CAST([] AS VARCHAR[])) AS teams
  FROM seen GROUP BY league, name, birth_year)
SELECT p.*, (SELECT count(*) FROM people o WHERE o.league = p.league AND o.name = p.name
             AND o.birth_year IS NOT NULL AND o.birth_year IS DISTINCT FROM p.birth_year) AS namesakes
FROM people p"""

# -------------------------------------------------------------- file checks

_CHECKED = ["GS", *"FG,FGA,FG%,3P,3PA,3P%,2P,2PA,2P%,eFG%,FT,FTA,FT%,ORB,DRB,TRB,AST,STL,BLK,TOV,PF,PTS".split(",")]
_CHECKED_POS = [7, *range(9, 31)]

VALIDATE_SEASON_FILES = f"""
WITH files AS (SELECT * FROM season_lines WHERE regexp_matches(file_name, '{_PATTERN}')),
per_file AS (
  SELECT file_name, max(modified_at) AS modified_at, count(*) AS lines,
    count(*) FILTER (WHERE NOT contains(line, ',')) AS blank_lines,
    count(*) FILTER (WHERE contains(line, 'FG%')) AS header_lines,
    count(*) FILTER (WHERE contains(line, ',') AND NOT contains(line, 'FG%')) AS data_lines
  FROM files GROUP BY file_name),
d AS (SELECT file_name, string_split(line, ',') AS f FROM files WHERE contains(line, ',') AND NOT contains(line, 'FG%')),
c AS (SELECT *, CASE WHEN len(f) <> 30 THEN 'field_count' WHEN {_FIRST_BAD} IS NOT NULL THEN 'bad_number' END AS reason
      FROM d),
per_data AS (
  SELECT file_name, count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
    count(*) FILTER (WHERE reason IS NULL AND f[5] = 'TOT') AS tot_rows,
    count(*) FILTER (WHERE reason IS NULL AND contains(f[2], '*')) AS marked_rows,
    count(*) FILTER (WHERE reason IS NULL) AS ok,
    {", ".join(f"count(*) FILTER (WHERE reason IS NULL AND f[{i}] <> '') AS filled_{j}" for j, i in enumerate(_CHECKED_POS))}
  FROM c GROUP BY file_name)
SELECT p.file_name, NULLIF(regexp_extract(p.file_name, '{_PATTERN}', 1), '') AS league,
  CAST(regexp_extract(p.file_name, '{_PATTERN}', 2) AS INTEGER) AS year, modified_at,
  lines, blank_lines, header_lines, data_lines,
  coalesce(malformed, 0) AS malformed, coalesce(tot_rows, 0) AS tot_rows, coalesce(marked_rows, 0) AS marked_rows,
  coalesce(list_filter([{", ".join(f"CASE WHEN ok > 0 AND filled_{j} = 0 THEN '{c}' END" for j, c in enumerate(_CHECKED))}],
                       lambda x: x IS NOT NULL), []::VARCHAR[]) AS blank_columns
FROM per_file p LEFT JOIN per_data USING (file_name)"""

_ANY_CODE = "^leagues_([^_]+)_([0-9]{4})_"
MISSING_SEASON_FILES = f"""
WITH delivered AS (
  SELECT DISTINCT regexp_extract(file_name, '{_ANY_CODE}', 1) AS league_code,
    CAST(regexp_extract(file_name, '{_ANY_CODE}', 2) AS INTEGER) AS year
  FROM season_lines WHERE regexp_matches(file_name, '{_ANY_CODE}')),
played AS (
  SELECT league_code, CAST(unnest(range(first_season, last_season + 1)) AS INTEGER) AS year
  FROM leagues WHERE feed = 'files')
SELECT league_code, year FROM played p
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.league_code = p.league_code AND d.year = p.year)"""

DUPLICATE_SEASON_FILES = f"""
WITH named AS (SELECT *, regexp_replace(file_name, ' \\([0-9]+\\)\\.csv$', '.csv') AS base_name FROM season_lines),
copies AS (
  SELECT base_name, count(DISTINCT file_name) AS copies, min(modified_at) AS first_modified,
    max(modified_at) AS last_modified
  FROM named GROUP BY base_name HAVING count(DISTINCT file_name) >= 2),
presence AS (
  SELECT base_name, line, count(DISTINCT file_name) AS n_in FROM named
  WHERE contains(line, ',') AND NOT contains(line, 'FG%') GROUP BY base_name, line)
SELECT c.base_name, NULLIF(regexp_extract(c.base_name, '{_PATTERN}', 1), '') AS league,
  CAST(NULLIF(regexp_extract(c.base_name, '{_PATTERN}', 2), '') AS INTEGER) AS year,
  copies, first_modified, last_modified,
  (SELECT count(*) FROM presence p WHERE p.base_name = c.base_name AND p.n_in < c.copies) AS differing_lines
FROM copies c"""

# ---------------------------------------------------------- derived tables

_PANEL_COLS = ["exp", "league", "year", "name", "position", "age", "team", "gp", "gs", "mp", *_Q,
               *_SCORES.split(", ")]
_DELTAS = PLAYERS_CTE + f""",
deltas AS (
  SELECT *, ztot - lag(ztot) OVER w AS deltaz, ntot - lag(ntot) OVER w AS deltan
  FROM players {_tf._CAREER_W})"""

BUILD_AGE_TABLE = "WITH" + _DELTAS + "\n" + _tf._curve("deltas", "age", "age")
BUILD_EXPERIENCE_TABLE = "WITH" + _DELTAS + "\n" + _tf._curve("deltas", "exp", "experience")
_ML = PLAYERS_CTE + _tf.horizon_ctes(_PANEL_COLS)
BUILD_ML_TABLE = "WITH" + _ML + "\nSELECT * FROM lagged"
_SIMILAR = PLAYERS_CTE + _tf.cohort_ctes("panel") + _tf.pair_ctes()
BUILD_SIMILAR = "WITH" + _SIMILAR + "\nSELECT * FROM career_pairs"

FORECAST_RMSE_REPORT = """
SELECT target, CAST(0 AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS rmse
FROM (SELECT unnest(['zfg', 'zft', 'z3p', 'ztrb', 'zast', 'zstl', 'zblk', 'ztov', 'zpts']) AS target)"""

PUBLISH_ALL_TABLES = "WITH" + _SIMILAR + _tf.horizon_ctes(_PANEL_COLS) + f""",
deltas AS (
  SELECT *, ztot - lag(ztot) OVER w AS deltaz, ntot - lag(ntot) OVER w AS deltan
  FROM players {_tf._CAREER_W})
SELECT 'players' AS table_name, count(*) AS row_count FROM players
UNION ALL SELECT 'age', count(DISTINCT age) FROM players
UNION ALL SELECT 'experience', count(DISTINCT exp) FROM players
UNION ALL SELECT 'ml', count(*) FROM lagged
UNION ALL SELECT 'similar', count(*) FROM career_pairs
UNION ALL SELECT 'regression_total', count(*) FROM lagged WHERE year = (SELECT h FROM horizon)"""

BUILD_CAREER_PROJECTION = "WITH" + _DELTAS + ", ages AS (" + _tf._curve("deltas", "age", "age") + """),
ahead AS (
  SELECT league, name, p.year + j AS year, p.age + j AS age, p.age AS now, ztot, j
  FROM players p, range(1, 6) AS r(j) WHERE p.year = (SELECT max(year) FROM players))
SELECT league, name, year, age, (
  SELECT CASE WHEN count(deltaz_mean) = j THEN ztot + sum(deltaz_mean) END
  FROM ages WHERE ages.age > now AND ages.age <= now + j) AS prediction
FROM ahead"""

AUDIT_BOX_SCORES = "WITH" + LINES_CTE + """,
audited AS (
  SELECT file_name, line_no, league, year, name, team, list_filter([
    CASE WHEN fg > fga OR "3p" > "3pa" OR "2p" > "2pa" OR ft > fta THEN 'made' END,
    CASE WHEN abs(pts - (2 * "2p" + 3 * "3p" + ft)) > 0.35 THEN 'points' END,
    CASE WHEN abs(trb - (orb + drb)) > 0.15 THEN 'rebounds' END,
    CASE WHEN gs > gp OR gp > season_games THEN 'games' END,
    CASE WHEN league_code IS NULL OR year < first_season OR year > last_season THEN 'season' END
  ], lambda x: x IS NOT NULL) AS broken
  FROM records LEFT JOIN leagues ON league = league_code)
SELECT * FROM audited WHERE len(broken) > 0"""
