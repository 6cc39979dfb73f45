"""Jobs that start from the delivered season files (``season_lines``).

The scoring job stages the lines partitioned by year, writes malformed lines
to a quarantine table beside the staged data, parses and deduplicates the
rest, scores every league season and saves the players table.  The summary,
forecasting and similarity tables are then built from the saved players
table, which cuts the lineage back to the raw lines.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import careers, cleaning, curves, features, forecast, identity, quality, scoring, similarity
from ..session import saved, work_dir
from ..sources import season_files as sf
from ..sources import releases, sinks, tables
from ..spec import FILES, TARGETS, experience_cols

FIRST_YEAR, LAST_YEAR = sf.DEFAULT_FIRST_YEAR, sf.DEFAULT_LAST_YEAR
STAGED_SAMPLE_YEARS = (1984, 1999, 2016)


def tagged_lines(spark: SparkSession, data_dir: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return sf.tag_season_lines(tables.season_lines(spark, data_dir), first, last)


def clean_panel(tagged: DataFrame) -> DataFrame:
    """One parsed row per league, year and player, blanks filled."""
    return cleaning.fill_records(sf.line_records(cleaning.preferred_lines(sf.keyed_lines(tagged), FILES)), FILES)


def players_from_lines(tagged: DataFrame) -> DataFrame:
    """Deduplicate, add experience, parse and score: the players rows.  Rows are gathered by
    player season and by player while they are still short lines."""
    kept = careers.add_experience(cleaning.preferred_lines(sf.keyed_lines(tagged), FILES), FILES)
    panel = cleaning.fill_records(sf.line_records(kept, ("exp", "league", "year")), FILES, ("exp",))
    return scoring.score_panel(panel, FILES, carry=("exp",)).select(*experience_cols(FILES))


# ------------------------------------------------------------ single steps

def stage_season_files(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR,
                       path: str | None = None) -> DataFrame:
    """Stage the lines of the chosen years under ``path`` and read them back."""
    path = path or work_dir(spark, "staged")
    sf.write_staged(tagged_lines(spark, data_dir, first, last), path)
    return sf.read_staged(spark, path)


def read_staged_years(spark: SparkSession, data_dir: str, years=STAGED_SAMPLE_YEARS) -> DataFrame:
    """Stage all years, then read back only the partitions of ``years``."""
    path = work_dir(spark, "staged")
    sf.write_staged(tagged_lines(spark, data_dir), path)
    return sf.read_staged_years(spark, path, years)


def parse_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.parse_season_lines(tagged_lines(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.quarantine(tagged_lines(spark, data_dir))


def clean_season_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(tagged_lines(spark, data_dir))


def validate_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.validate_files(tables.season_lines(spark, data_dir))


def missing_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.missing_files(tables.season_lines(spark, data_dir), tables.leagues(spark, data_dir))


def duplicate_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.duplicate_files(tables.season_lines(spark, data_dir))


def person_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people behind the names of both feeds, told apart by year of birth."""
    return identity.person_registry(parse_season_lines(spark, data_dir), tables.season_stats(spark, data_dir))


def audit_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-file lines whose numbers cannot be true, with the rules they break."""
    return quality.audit_box_scores(parse_season_lines(spark, data_dir), tables.leagues(spark, data_dir))


# ---------------------------------------------------------------- the jobs

@dataclass(frozen=True)
class Workspace:
    """Where one run keeps its staged lines, quarantine and tables."""

    root: str
    database: str

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def new_workspace(spark: SparkSession, purpose: str = "season-files") -> Workspace:
    root = work_dir(spark, purpose)
    database = "seasonscope_" + root.rstrip("/").rsplit("-", 1)[-1]
    sinks.create_database(spark, database, f"{root}/tables")
    return Workspace(root, database)


def score_season_files(spark: SparkSession, lines: DataFrame, ws: Workspace, first: int | None = None,
                       last: int | None = None, mode: str = "error") -> DataFrame:
    """Stage, quarantine, parse, score and save the players table."""
    sinks.save_table(scored_players(spark, lines, ws, first, last), ws.table("players"), mode)
    return spark.table(ws.table("players"))


def scored_players(spark: SparkSession, lines: DataFrame, ws: Workspace, first: int | None = None,
                   last: int | None = None) -> DataFrame:
    """The players rows of the given years.  Lines are staged by year; malformed ones go
    to the quarantine.  The check of the lines is cheap, so it is done for each of the two
    instead of saving all records once more."""
    sf.write_staged(sf.tag_season_lines(lines, first, last), ws.staged)
    staged = sf.between_years(sf.read_staged(spark, ws.staged), first, last)  # an earlier run may have staged more
    sf.quarantine(staged).write.mode("overwrite").parquet(ws.quarantine)
    return players_from_lines(staged)


def age_table(players: DataFrame) -> DataFrame:
    return curves.value_delta_curve(careers.with_successive_deltas(players, FILES), "age", "age")


def experience_table(players: DataFrame) -> DataFrame:
    return curves.value_delta_curve(careers.with_successive_deltas(players, FILES), "exp", "experience")


def ml_table(players: DataFrame, horizon: int | None = None) -> DataFrame:
    future = features.future_placeholders(players, horizon, FILES)
    return features.lag_features(features.append_future(players, future), FILES)


def similar_table(players: DataFrame) -> DataFrame:
    return similarity.trajectory_similarity(careers.exclude_first_cohort(players, FILES), FILES)


def tuned_forecasts(ml: DataFrame, horizon: int | None = None) -> DataFrame:
    """Per target and horizon row: tuned linear forecast and label."""
    rows = forecast.target_rows(ml, TARGETS)
    h = horizon if horizon is not None else features.last_period(ml, FILES)
    train = forecast.usable(rows.where(F.col("year") < h))
    models = forecast.tune(train)
    return forecast.predict(rows.where(F.col("year") == h), models)


def regression_total(forecasts: DataFrame) -> DataFrame:
    return forecast.sum_forecasts(forecasts, ["league", "name", "year"])


def print_rmse(report: DataFrame) -> None:
    """Print the per-target forecast error (a handful of rows)."""
    for row in report.orderBy("target").collect():
        print(f"forecast rmse {row['target']}: n={row['n']} rmse={row['rmse']}")


def _players(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Workspace]:
    ws = new_workspace(spark)
    return score_season_files(spark, tables.season_lines(spark, data_dir), ws), ws


def build_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return _players(spark, data_dir)[0]


def build_players_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The players table of all season files in a folder."""
    return score_season_files(spark, sf.read_season_folder(spark, folder), new_workspace(spark))


def build_age_table(spark: SparkSession, data_dir: str) -> DataFrame:
    players, ws = _players(spark, data_dir)
    sinks.save_table(age_table(players), ws.table("age"))
    return spark.table(ws.table("age"))


def build_career_projection(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """The total score of every active player in each of the next ``years`` years."""
    players, _ = _players(spark, data_dir)
    return curves.project_totals(players, saved(age_table(players), "age-table"), years, FILES)


def build_experience_table(spark: SparkSession, data_dir: str) -> DataFrame:
    players, ws = _players(spark, data_dir)
    sinks.save_table(experience_table(players), ws.table("experience"))
    return spark.table(ws.table("experience"))


def build_ml_table(spark: SparkSession, data_dir: str) -> DataFrame:
    players, ws = _players(spark, data_dir)
    sinks.save_table(ml_table(players), ws.table("ml"))
    return spark.table(ws.table("ml"))


def build_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    players, ws = _players(spark, data_dir)
    sinks.save_table(similar_table(players), ws.table("similar"))
    return spark.table(ws.table("similar"))


def build_regression_total(spark: SparkSession, data_dir: str) -> DataFrame:
    players, ws = _players(spark, data_dir)
    sinks.save_table(ml_table(players), ws.table("ml"))
    forecasts = tuned_forecasts(spark.table(ws.table("ml")))
    print_rmse(forecast.rmse_by_target(forecasts))
    sinks.save_table(regression_total(forecasts), ws.table("regression_total"))
    return spark.table(ws.table("regression_total"))


def forecast_rmse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error per target over the horizon rows whose label is known."""
    players, _ = _players(spark, data_dir)
    return forecast.rmse_by_target(tuned_forecasts(saved(ml_table(players), "lag-table")))


PUBLISHED = ("players", "age", "experience", "ml", "similar", "regression_total")


def publish_all_tables(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR,
                       horizon: int | None = None, mode: str = "error", workspace: Workspace | None = None) -> DataFrame:
    """From the season files to the six published tables; returns row counts.

    With ``error`` existing tables stop the run before anything is written; with
    ``overwrite`` all six are replaced together, in one step at the end.
    """
    if mode not in ("error", "errorifexists", "overwrite"):
        raise ValueError(f"unsupported save mode {mode!r}")
    ws = workspace or new_workspace(spark, "publish")
    releases.check_names(spark, ws.database, PUBLISHED)
    if mode != "overwrite" and releases.current_version(spark, ws.database) is not None:
        raise RuntimeError(f"tables already exist: {list(PUBLISHED)}")
    version = uuid.uuid4().hex

    def add(name: str, rows: DataFrame) -> DataFrame:
        return releases.add_version(rows, ws.database, name, version)

    players = add("players", scored_players(spark, tables.season_lines(spark, data_dir), ws, first, last))
    add("age", age_table(players))
    add("experience", experience_table(players))
    h = horizon if horizon is not None else last + 1
    ml = add("ml", ml_table(players, h))
    add("similar", similar_table(players))
    forecasts = tuned_forecasts(ml, h)
    print_rmse(forecast.rmse_by_target(forecasts))
    add("regression_total", regression_total(forecasts))
    releases.publish(spark, ws.database, PUBLISHED, version)
    counts = [(t, spark.table(ws.table(t)).count()) for t in PUBLISHED]
    return spark.createDataFrame(counts, "table_name string, row_count long")


EXPORT_ORDER = ["name", "exp", "league", "year"]


def export_players_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the players table in one global order and read the files back."""
    players, ws = _players(spark, data_dir)
    path = f"{ws.root}/players_sorted"
    sinks.write_sorted(players, path, EXPORT_ORDER)
    return spark.read.parquet(path)
