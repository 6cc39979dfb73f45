"""Reading the source tables of a data folder.

A data folder holds one Parquet data set per table, ``<folder>/<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one source table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed: one row per delivered season record."""
    return read_source(spark, data_dir, "season_stats")


def season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the delivered season files."""
    return read_source(spark, data_dir, "season_lines")


def leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per league: feed kind and seasons played."""
    return read_source(spark, data_dir, "leagues")
