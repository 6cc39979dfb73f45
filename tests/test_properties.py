"""Laws the scores and pairs must obey on real tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from seasonscope.plans import typed_feed
from seasonscope.spec import TYPED


def test_zscores_have_mean_zero_and_unit_deviation(spark, small_dir):
    scored = typed_feed.score_season_stats(spark, small_dir)
    for z in TYPED.z_cols:
        stats = scored.where(F.col(z).isNotNull()).groupBy("league", "year").agg(
            F.avg(z).alias("m"), F.stddev_pop(z).alias("s"), F.count(z).alias("n")).collect()
        for r in stats:
            assert abs(r.m) < 1e-9 and abs(r.s - 1) < 1e-9, (z, r)


def test_normalised_scores_reach_exactly_one(spark, small_dir):
    scored = typed_feed.score_season_stats(spark, small_dir)
    for n in TYPED.n_cols:
        tops = scored.where(F.col(n).isNotNull()).groupBy("league", "year").agg(F.max(F.abs(n)).alias("t")).collect()
        assert tops and all(r.t == 1.0 for r in tops), n


def test_scores_do_not_depend_on_partitioning(spark, small_dir):
    from seasonscope.operators import cleaning, scoring
    from seasonscope.sources import tables
    stats = tables.season_stats(spark, small_dir)
    a = scoring.score_panel(cleaning.dedup_season_stats(stats)).orderBy("league", "year", "name").collect()
    shuffled = stats.repartition(7, "rk").orderBy(F.rand(3))
    b = scoring.score_panel(cleaning.dedup_season_stats(shuffled)).orderBy("league", "year", "name").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u is None and v is None) or u == v or abs(u - v) < 1e-9


def test_similarity_is_symmetric_and_complete(spark, small_dir):
    pairs = typed_feed.trajectory_similarity(spark, small_dir)
    swapped = pairs.select("league", "experience", F.col("similar_player").alias("name"),
                           F.col("name").alias("similar_player"), F.col("similarity_score").alias("back"))
    joined = pairs.join(swapped, ["league", "experience", "name", "similar_player"])
    assert joined.count() == pairs.count()
    assert joined.where(~F.col("similarity_score").eqNullSafe(F.col("back"))).count() == 0
    players = typed_feed.comparable_players(spark, small_dir)
    w = Window.partitionBy("league", "name").orderBy(F.col("exp").asc_nulls_last(), "year")
    sizes = (players.withColumn("k", F.row_number().over(w) - 1).groupBy("league", "k").count()
             .select(F.sum(F.col("count") * (F.col("count") - 1))).first()[0])
    assert pairs.count() == sizes


def test_exact_approximations_stay_within_bounds(spark, small_dir):
    scored = typed_feed.score_season_stats(spark, small_dir).where(F.col("ztot").isNotNull())
    quantiles = typed_feed.approx_score_quantiles(spark, small_dir)
    ranked = scored.select("league", "year", "ztot",
                           F.rank().over(Window.partitionBy("league", "year").orderBy("ztot")).alias("r"),
                           F.count(F.lit(1)).over(Window.partitionBy("league", "year")).alias("n"))
    checked = quantiles.join(ranked, ["league", "year"]).where(F.col("value") == F.col("ztot"))
    ok = checked.where(F.abs(F.col("r") - F.col("q") * F.col("n")) <= 0.01 * F.col("n") + 1)
    assert ok.select("league", "year", "q").distinct().count() == quantiles.count()
    from seasonscope.sources import tables
    exact = (tables.season_stats(spark, small_dir).withColumn("name", F.replace("name", F.lit("*"), F.lit("")))
             .groupBy("league", "year").agg(F.countDistinct("name").alias("exact")))
    both = typed_feed.approx_distinct_players(spark, small_dir).join(exact, ["league", "year"]).collect()
    for r in both:
        assert (r.players == r.exact) if r.exact < 100 else abs(r.players - r.exact) <= 0.05 * r.exact
