"""Every job with reference SQL returns what the SQL returns, on the smallest
data folder and on the folder of odd rows (nulls, repeats, repeated keys)."""

import pytest
from compare import compare, data_dir

from seasonscope.plans import season_files, season_files_sql, typed_feed, typed_feed_sql

TYPED_JOBS = [
    "dedup_season_stats", "upsert_late_corrections", "season_zscores", "ratio_impacts", "impact_zscores",
    "maxabs_normalized_scores", "composite_totals", "score_season_stats", "attach_season_statistics",
    "season_measure_profile", "score_profile", "youngest_age", "player_experience", "first_season_cohort",
    "exclude_first_cohort", "career_history", "successive_deltas", "season_ordinals", "age_curve",
    "experience_curve", "experience_curve_excluding_cohort", "career_gaps", "player_career_summary",
    "career_best_season", "previous_season_changes", "future_placeholders", "panel_with_horizon",
    "lag_feature_table", "career_prefix_vectors", "trajectory_similarity", "nearest_careers_top_k",
    "similar_to_player", "best_season_per_league_year", "most_improved_per_league_year",
    "traded_player_reconciliation", "suspected_namesakes", "season_column_coverage", "constant_categories",
    "season_leaders", "player_percentile_ranks", "correction_impact", "forecast_by_similar_careers", "forecast_split", "fit_linear_per_target", "sum_forecasts", "regression_error",
    "career_survival", "build_team_scores",
]
FILE_JOBS = [
    "stage_season_files", "read_staged_years", "parse_season_lines", "quarantine_malformed_lines",
    "clean_season_panel", "build_players", "validate_season_files", "missing_season_files",
    "duplicate_season_files", "build_age_table", "build_experience_table", "build_ml_table", "build_similar",
    "forecast_rmse_report", "publish_all_tables", "person_registry",
    "build_career_projection", "audit_box_scores",
]
CASES = ([(n, getattr(typed_feed, n), getattr(typed_feed_sql, n.upper())) for n in TYPED_JOBS]
         + [(n, getattr(season_files, n), getattr(season_files_sql, n.upper())) for n in FILE_JOBS])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    problems = compare(job(spark, folder), sql, folder)
    assert not problems, problems
