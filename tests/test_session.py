import time

from pyspark.sql import functions as F

from seasonscope.session import SHUFFLE_CLEANUP, saved


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def test_saved_rows_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    rows = saved(spark.range(10_000).groupBy((F.col("id") % 100).alias("rest")).count(), "counts")
    for _ in range(50):  # Spark removes the files in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert rows.count() == 100 and rows.agg(F.sum("count")).first()[0] == 10_000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
