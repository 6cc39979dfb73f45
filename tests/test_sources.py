"""Staging, partition pruning, saving and ordered export."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from seasonscope.plans import season_files
from seasonscope.sources import season_files as sf
from seasonscope.sources import tables


def test_restaging_replaces_years_instead_of_appending(spark, small_dir):
    path = tempfile.mkdtemp(prefix="staged-")
    once = season_files.stage_season_files(spark, small_dir, path=path).count()
    again = season_files.stage_season_files(spark, small_dir, path=path).count()
    assert once == again > 0
    part = season_files.stage_season_files(spark, small_dir, first=1990, last=1990, path=path).count()
    assert part == once


def test_reading_chosen_years_prunes_partitions(spark, small_dir):
    path = tempfile.mkdtemp(prefix="staged-")
    sf.write_staged(season_files.tagged_lines(spark, small_dir), path)
    chosen = sf.read_staged_years(spark, path, [1990, 1991])
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(chosen._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [year" in text and "IN (1990,1991)" in text
    assert {r.year for r in chosen.select("year").distinct().collect()} <= {1990, 1991}
    assert sf.read_staged_years(spark, path, []).count() == 0
    assert sf.read_staged_years(spark, path, [1700]).count() == 0


def test_every_data_line_is_parsed_or_quarantined(spark, odd_dir):
    tagged = season_files.tagged_lines(spark, odd_dir)
    data = tagged.where(~tagged.line.contains("FG%")).count()
    assert sf.parse_season_lines(tagged).count() + sf.quarantine(tagged).count() == data
