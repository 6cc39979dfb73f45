"""Sources that grow, years outside the usual range, and updates that stop half way."""

from pyspark.sql import functions as F

from seasonscope.operators import cleaning, scoring
from seasonscope.session import work_dir
from seasonscope.sources import season_files as sf
from seasonscope.sources import tables


def test_scoring_sees_rows_added_to_its_source(spark, small_dir):
    path = work_dir(spark, "growing")
    stats = tables.season_stats(spark, small_dir)
    last = stats.agg(F.max("year")).first()[0]

    def scored():
        return scoring.score_panel(cleaning.dedup_season_stats(spark.read.parquet(path)))

    stats.where(F.col("year") < last).write.parquet(path)
    assert scored().where(F.col("year") == last).count() == 0
    stats.where(F.col("year") == last).write.mode("append").parquet(path)
    expected = cleaning.dedup_season_stats(stats).where(F.col("year") == last).count()
    assert scored().where(F.col("year") == last).count() == expected > 0


def test_ratio_shared_by_a_whole_season_has_no_score(spark, small_dir):
    panel = cleaning.dedup_season_stats(tables.season_stats(spark, small_dir)).withColumn("fgp", F.lit(0.1))
    assert scoring.score_panel(panel).where("zfg IS NOT NULL").count() == 0


def test_lines_of_any_year_are_read_and_large_numbers_set_aside(spark):
    # Made up for the test.
    good = "1,Ann Example,C,20,AAA,1,1,1.0" + ",1.0" * 22
    large = good.replace("1,Ann", "12345678901,Ann", 1)
    lines = spark.createDataFrame(
        [(f"leagues_TEST_{year}_per_game_per_game.csv", n, line) for year in (1979, 2017)
         for n, line in enumerate((good, large))], "file_name string, line_no int, line string")
    tagged = sf.tag_season_lines(lines)
    assert sorted(r.year for r in sf.parse_season_lines(tagged).collect()) == [1979, 2017]
    assert sf.quarantine(tagged).count() == 2
    assert sf.tag_season_lines(lines, 1980, 2016).count() == 0
