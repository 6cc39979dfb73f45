"""Source tables, saved steps, training folds and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.session import saved

__all__ = ["HELD_OUT_FOLD", "bound_batches", "bounded_sample", "fold", "held_out", "read_table", "sample_each",
           "saved"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """From here on, hand rows to Python in batches of about 8 MB, so that long texts
    do not fill a worker's memory. A bound that the session already has is kept."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "8000000")


def fold(doc_id: str | Column = "doc_id") -> Column:
    """One of four folds, fixed by the document id; fold 2 is held out from training."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4


HELD_OUT_FOLD = 2


def held_out() -> Column:
    return F.coalesce(fold() == HELD_OUT_FOLD, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of
    ``key``, so that the choice does not depend on partitions."""
    total = df.count()
    if total <= rows:
        return df
    steps = 1_000_000
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(steps)) < int(steps * rows / total))


def sample_each(df: DataFrame, key: str, group: str, rows: int, least: int) -> DataFrame:
    """About ``rows`` rows of ``df`` like ``bounded_sample``, but at least about ``least``
    rows of every group, or all rows of a group that has fewer. For few groups."""
    sizes = {r[0]: r[1] for r in df.groupBy(group).count().collect()}
    total = sum(sizes.values())
    if total <= rows:
        return df
    steps = 1_000_000_000
    shares = [F.lit(x) for name, n in sizes.items() for x in (name, int(steps * min(1, max(rows / total, least / n))))]
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(steps)) < F.create_map(*shares)[F.col(group)])
