"""Exact ranks in groups of any size.

Ranking a whole group in one window puts the group into one task.  Here equal
values are counted first and the counts are sorted over the cluster in ranges; a
running sum inside each range, plus the sums of the ranges before, gives every
value its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved


def values_below(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group and distinct non-NULL ``value``: ``below``, the number of rows with a
    smaller value, and ``peers``, the number of rows with any."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_n"))
    # Saved with the number of its range, which a later plan could deal out anew.
    ranged = saved(counts.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(*earlier)
    ranges = Window.partitionBy(*group)
    totals = (ranged.groupBy(*group, "_range").agg(F.sum("_n").alias("_n"))
              .select(*group, "_range", F.sum("_n").over(ranges).alias("peers"),
                      F.sum("_n").over(ranges.orderBy("_range").rowsBetween(*earlier)).alias("_before")))
    below = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0))
    return (ranged.withColumn("_inside", F.sum("_n").over(inside)).join(totals, [*group, "_range"])
            .select(*group, value, below.alias("below"), "peers"))


def percentile_ranks(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``percentile``: the share of the other rows of the group with a smaller
    ``value``, from 0 to 1.  A sole row gets 0; rows without a value get NULL and
    count for nobody."""
    df = saved(df, "ranked-rows")
    share = F.when(F.col("peers") == 1, 0.0).otherwise(F.try_divide(F.col("below"), F.col("peers") - 1))
    return (df.join(values_below(df, group, value), [*group, value], "left")
            .select(*df.columns, share.alias("percentile")))
