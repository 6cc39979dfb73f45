"""Jobs over the typed season feed (``season_stats``).

Every function takes a session and the folder holding the source tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (analogues, careers, cleaning, corrections, curves, features, forecast, profile, quality, ranks,
                         scoring, similarity, teams)
from ..sources import tables
from ..session import saved
from ..spec import TYPED


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_season_stats(tables.season_stats(spark, data_dir), TYPED)


def scored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_panel(clean_panel(spark, data_dir), TYPED)


def dedup_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per league, year and player; TOT preferred; blanks filled."""
    return clean_panel(spark, data_dir)


def upsert_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per league, year, player and team."""
    return cleaning.current_records(tables.season_stats(spark, data_dir), TYPED)


def season_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """z of the seven counting categories within each league season."""
    z = scoring.counting_zscores(clean_panel(spark, data_dir), TYPED)
    return z.select("league", "year", "name", "z3p", "ztrb", "zast", "zstl", "zblk", "ztov", "zpts")


def ratio_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt-weighted edge of each shooting ratio over the season mean."""
    rows = scoring.ratio_impacts(clean_panel(spark, data_dir), TYPED)
    return rows.select("league", "year", "name", "fg_impact", "ft_impact")


def impact_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised shooting impacts."""
    rows = scoring.impact_zscores(clean_panel(spark, data_dir), TYPED)
    return rows.select("league", "year", "name", "zfg", "zft")


def maxabs_normalized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each z rescaled by the season's largest |z|."""
    return scored_panel(spark, data_dir).select("league", "year", "name", *TYPED.n_cols)


def composite_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the nine z and of the nine normalised scores."""
    return scored_panel(spark, data_dir).select("league", "year", "name", "ztot", "ntot")


def score_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scored panel of the typed feed."""
    return scored_panel(spark, data_dir)


def player_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player season's exact place among its league season, from 0 to 1."""
    scored = scored_panel(spark, data_dir).select("league", "year", "name", "ztot")
    return ranks.percentile_ranks(scored, ["league", "year"], "ztot")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total scores as first reported and as they stand after late records."""
    return corrections.correction_impact(tables.season_stats(spark, data_dir), TYPED)


# ---------------------------------------------------------------- profiles

ATTACHED_MEASURES = ["fgp", "ftp", "fg3", "trb", "ast", "stl", "blk", "tov", "pts"]


def attach_season_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row and scored measure with its league season's statistics."""
    return profile.attach_group_statistics(clean_panel(spark, data_dir), list(TYPED.group),
                                           TYPED.keys, ATTACHED_MEASURES)


def season_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five statistics and a missing count per league season and raw measure."""
    kept = cleaning.dedup_season_stats(tables.season_stats(spark, data_dir), TYPED, fill=False)
    return profile.measure_profile(kept, list(TYPED.group), list(TYPED.measures))


def score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the intermediate category scores per league season."""
    return profile.score_profile(clean_panel(spark, data_dir), TYPED)


# ----------------------------------------------------------------- careers

def players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored panel with experience."""
    return careers.add_experience(scored_panel(spark, data_dir), TYPED)


def youngest_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.youngest_age(clean_panel(spark, data_dir), TYPED)


def player_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return players(spark, data_dir)


def first_season_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.first_season_cohort(clean_panel(spark, data_dir), TYPED)


def exclude_first_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.exclude_first_cohort(players(spark, data_dir), TYPED)


def career_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many careers last beyond each year, per league."""
    return careers.career_survival(saved(players(spark, data_dir).select("league", "name", "year"), "seasons"), TYPED)


def build_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team season scored against the other teams of its league season."""
    return teams.team_scores(upsert_late_corrections(spark, data_dir))


def career_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.career_history(players(spark, data_dir), TYPED)


def successive_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = careers.with_successive_deltas(players(spark, data_dir), TYPED)
    return rows.select("league", "name", "year", "exp", "deltaz", "deltan")


def season_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = careers.with_ordinal(players(spark, data_dir), TYPED)
    return rows.select("league", "name", "year", "exp", "ordinal")


def career_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.career_gaps(clean_panel(spark, data_dir), TYPED)


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    records = cleaning.current_records(tables.season_stats(spark, data_dir), TYPED)
    return careers.career_summary(players(spark, data_dir), records, TYPED)


def career_best_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.career_best_season(players(spark, data_dir), TYPED)


# ------------------------------------------------------------------ curves

def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = careers.with_successive_deltas(players(spark, data_dir), TYPED)
    return curves.value_delta_curve(rows, "age", "age")


def experience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = careers.with_successive_deltas(players(spark, data_dir), TYPED)
    return curves.value_delta_curve(rows, "exp", "experience")


def experience_curve_excluding_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = careers.exclude_first_cohort(players(spark, data_dir), TYPED)
    return curves.value_delta_curve(careers.with_successive_deltas(kept, TYPED), "exp", "experience")


# ---------------------------------------------------------------- features

def previous_season_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.previous_period_changes(players(spark, data_dir), spec=TYPED)


def future_placeholders(spark: SparkSession, data_dir: str, horizon: int | None = None) -> DataFrame:
    return features.future_placeholders(players(spark, data_dir), horizon, TYPED)


def panel_with_horizon(spark: SparkSession, data_dir: str, horizon: int | None = None) -> DataFrame:
    panel = players(spark, data_dir)
    return features.append_future(panel, features.future_placeholders(panel, horizon, TYPED))


def lag_feature_table(spark: SparkSession, data_dir: str, horizon: int | None = None) -> DataFrame:
    return features.lag_features(panel_with_horizon(spark, data_dir, horizon), TYPED)


# -------------------------------------------------------------- similarity

def comparable_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose history is known: the first season's cohort removed."""
    return careers.exclude_first_cohort(players(spark, data_dir), TYPED)


def career_prefix_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.prefix_vectors(players(spark, data_dir), TYPED)


def trajectory_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.trajectory_similarity(comparable_players(spark, data_dir), TYPED)


def comparable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix vectors of the comparable players, saved once: the neighbour
    searches read them several times (group sizes, both grid sides)."""
    return saved(similarity.prefix_vectors(comparable_players(spark, data_dir), TYPED), "vectors")


def nearest_careers_top_k(spark: SparkSession, data_dir: str, k_top: int = 5) -> DataFrame:
    return similarity.nearest_careers(comparable_vectors(spark, data_dir), k_top, TYPED)


def approx_nearest_careers(spark: SparkSession, data_dir: str, k_top: int = 5) -> DataFrame:
    return similarity.approx_nearest_careers(comparable_vectors(spark, data_dir), k_top, spec=TYPED)


def longest_known_career(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The comparable player with the most seasons (ties by league, name)."""
    counts = comparable_players(spark, data_dir).groupBy("league", "name").count()
    row = counts.orderBy(F.col("count").desc(), "league", "name").first()
    return row["league"], row["name"]


def similar_to_player(spark: SparkSession, data_dir: str, league: str | None = None,
                      name: str | None = None, k_top: int = 10) -> DataFrame:
    """Closest careers to one player (by default the longest known career).  Only the
    player's league is scored."""
    if league is None or name is None:
        league, name = longest_known_career(spark, data_dir)
    stats = tables.season_stats(spark, data_dir).where(F.col("league") == league)
    scored = scoring.score_panel(cleaning.dedup_season_stats(stats, TYPED), TYPED)
    known = careers.exclude_first_cohort(careers.add_experience(scored, TYPED), TYPED)
    return similarity.similar_to_player(known, league, name.replace("*", ""), k_top, TYPED)


# ----------------------------------------------------------------- reports

def best_season_per_league_year(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_panel(spark, data_dir).where(F.col("ntot").isNotNull())
    return quality.top_in_group(scored, ["league", "year"], F.col("ntot").desc(),
                                ["league", "year", "name", "team", "ntot", "ztot"])


def most_improved_per_league_year(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = previous_season_changes(spark, data_dir).where(F.col("ztotdiff").isNotNull())
    return quality.top_in_group(changes, ["league", "year"], F.col("ztotdiff").desc(),
                                ["league", "year", "name", "ztot0", "ztot", "ztotdiff"])


def traded_player_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.traded_player_reconciliation(upsert_late_corrections(spark, data_dir))


def suspected_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.suspected_namesakes(upsert_late_corrections(spark, data_dir))


def season_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_coverage(tables.season_stats(spark, data_dir), ["league", "year"],
                                   ["gs", "mp", *TYPED.measures])


CONSTANT_INPUTS = ["fg_impact", "ft_impact", "fg3", "trb", "ast", "stl", "blk", "tov", "pts"]


def constant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scoring.ratio_impacts(clean_panel(spark, data_dir), TYPED)
    return quality.constant_inputs(rows, ["league", "year"], CONSTANT_INPUTS)


LEADER_MEASURES = ["pts", "trb", "ast", "stl", "blk"]


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.season_leaders(clean_panel(spark, data_dir), LEADER_MEASURES, TYPED)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.score_quantiles(scored_panel(spark, data_dir), "ztot", TYPED)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = cleaning.strip_name_marker(tables.season_stats(spark, data_dir))
    return quality.distinct_players(stats, TYPED)


# --------------------------------------------------------------- forecasts

DEFAULT_TARGET = "zpts"


def forecast_split(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                   horizon: int | None = None) -> DataFrame:
    """Training and horizon rows of one target, the target renamed label."""
    lag = lag_feature_table(spark, data_dir)
    h = horizon if horizon is not None else features.last_period(lag, TYPED)
    rows = forecast.split_rows(forecast.target_rows(lag, [target]), h)
    return rows.select("league", "name", "year", "exp", "mp", "lag", "label", "split")


def _training(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Long lag table of all targets, its usable training rows, and the horizon."""
    lag = saved(lag_feature_table(spark, data_dir), "lag-table")
    h = features.last_period(lag, TYPED)
    rows = forecast.target_rows(lag)
    return rows, forecast.usable(rows.where(F.col("year") < h)), h


def _moments_by_target(train: DataFrame) -> dict:
    return {r["target"]: forecast.to_moments(r) for r in forecast.moments_table(train, ["target"]).collect()}


def fit_linear_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised least squares per target: label ~ exp + lag."""
    _, train, _ = _training(spark, data_dir)
    out = []
    for target, m in sorted(_moments_by_target(train).items()):
        fit = forecast.fit_least_squares(m)
        out.append((target, m.n, fit.intercept, fit.coef[0], fit.coef[1]))
    schema = "target string, n long, intercept double, coef_exp double, coef_lag double"
    return spark.createDataFrame(out, schema)


def fit_elastic_net_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of every elastic-net setting for every target."""
    _, train, _ = _training(spark, data_dir)
    out = []
    for target, m in sorted(_moments_by_target(train).items()):
        for s in forecast.GRID:
            fit = forecast.fit_elastic_net(m, s)
            out.append((target, s.reg_param, s.elastic_net, s.fit_intercept, m.n, fit.intercept, *fit.coef))
    schema = ("target string, reg_param double, elastic_net double, fit_intercept boolean, n long, "
              "intercept double, coef_exp double, coef_lag double")
    return spark.createDataFrame(out, schema)


TUNED_SCHEMA = ("target string, reg_param double, elastic_net double, fit_intercept boolean, "
                "validation_rmse double, n_fit long, n_validation long, n long, "
                "intercept double, coef_exp double, coef_lag double")


def tuned_table(spark: SparkSession, models: dict) -> DataFrame:
    rows = [(t.target, t.setting.reg_param, t.setting.elastic_net, t.setting.fit_intercept, t.validation_rmse,
             t.n_fit, t.n_validation, t.n, t.fit.intercept, *t.fit.coef) for t in models.values()]
    return spark.createDataFrame(sorted(rows), TUNED_SCHEMA)


def tune_linear_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: the chosen elastic-net setting, its hold-out RMSE and the
    coefficients refitted on all training rows."""
    _, train, _ = _training(spark, data_dir)
    return tuned_table(spark, forecast.tune(train))


def forecast_next_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned per-target forecasts for every horizon row."""
    rows, train, h = _training(spark, data_dir)
    models = forecast.tune(train)
    scored = forecast.predict(rows.where(F.col("year") == h), models)
    return scored.select("target", "league", "name", "year", "prediction", "label")


def forecast_by_similar_careers(spark: SparkSession, data_dir: str, k_top: int = 5) -> DataFrame:
    """Next season's total score from what players with similar careers did next."""
    panel = saved(players(spark, data_dir), "players")
    last_year = features.last_period(panel, TYPED)
    return analogues.forecast_by_similar_careers(careers.exclude_first_cohort(panel, TYPED), last_year, k_top, TYPED)


def forecast_backtest(spark: SparkSession, data_dir: str, backtest_year: int | None = None) -> DataFrame:
    """Train before an observed season, forecast it, report RMSE per target."""
    rows, observed, h = _training(spark, data_dir)
    b = backtest_year if backtest_year is not None else h - 1
    train = observed.where(F.col("year") < b)
    models = forecast.tune(train)
    tested = forecast.predict(rows.where(F.col("year") == b), models)
    return forecast.rmse_by_target(tested)


def persistence_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in forecasts: next value predicted as last season's value."""
    rows = forecast.target_rows(lag_feature_table(spark, data_dir))
    return rows.withColumn("prediction", F.col("lag"))


def sum_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.sum_forecasts(persistence_forecasts(spark, data_dir), ["league", "name", "year"])


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = persistence_forecasts(spark, data_dir)
    h = features.last_period(rows, TYPED)
    return forecast.rmse_by_target(rows.where(F.col("year") < h))
