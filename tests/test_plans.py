"""Physical plans: no Python evaluation, no Cartesian products, no global
windows, pushed-down scans and partial top-k.  The nearest-career search is
the one job with Python in its plan: Arrow batches of a co-group, one per
block-grid cell."""

import pytest

from seasonscope.plans import season_files, typed_feed


def plan(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [
    typed_feed.score_season_stats, typed_feed.player_experience, typed_feed.lag_feature_table,
    typed_feed.trajectory_similarity, typed_feed.season_measure_profile, typed_feed.career_history,
    season_files.parse_season_lines, season_files.clean_season_panel,
])
def test_plan_stays_in_the_jvm_and_partitioned(spark, small_dir, job):
    text = plan(spark, job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in text, bad


def test_nearest_careers_batch_python_per_cell_only(spark, small_dir):
    text = plan(spark, typed_feed.nearest_careers_top_k(spark, small_dir))
    assert "FlatMapCoGroupsInPandas" in text
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in text, bad


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    text = plan(spark, typed_feed.nearest_careers_top_k(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_group_statistics_are_broadcast(spark, small_dir):
    text = plan(spark, typed_feed.score_season_stats(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_narrow_query_reads_few_columns(spark, small_dir):
    text = plan(spark, typed_feed.approx_distinct_players(spark, small_dir))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    fields = read_schema.split("struct<", 1)[1].rstrip(">").split(",")
    assert [f.split(":")[0] for f in fields] == ["league", "year", "name"], read_schema


def test_scored_players_are_not_shuffled(spark, small_dir):
    text = plan(spark, season_files.players_from_lines(season_files.tagged_lines(spark, small_dir)))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
