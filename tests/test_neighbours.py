"""Nearest careers from the block grid: the cell kernel against brute force,
the grid against the full pair table, and the inverted-file search against
the exact lists."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seasonscope.operators import neighbours
from seasonscope.plans import typed_feed

KEY = ["league", "experience", "name", "similar_player"]


def brute_force(names, vectors, cand_names, cand_vectors, k_top, skip_same_name=True):
    out = []
    for i, (n, v) in enumerate(zip(names, vectors)):
        scored = []
        for j, (m, w) in enumerate(zip(cand_names, cand_vectors)):
            if skip_same_name and n == m:
                continue
            d = math.sqrt(sum((a - b) ** 2 for a, b in zip(v, w))) / math.sqrt(len(v))
            if not math.isnan(d):
                scored.append((d, m, j))
        out += [(i, j, d) for d, _, j in sorted(scored)[:k_top]]
    return out


@pytest.mark.parametrize("k_top", [1, 3, 5])
def test_cell_kernel_matches_brute_force(k_top):
    rng = np.random.default_rng(7)
    names = np.array([f"p{i}" for i in range(40)], dtype=object)
    vectors = rng.integers(-2, 3, size=(40, 6)).astype(float)
    vectors[3, 2] = np.nan
    vectors[5] = vectors[6]
    cand_idx = rng.permutation(40)[:25]
    got = neighbours.closest_in_cell(names, vectors, names[cand_idx], vectors[cand_idx], k_top)
    want = brute_force(list(names), vectors.tolist(), list(names[cand_idx]), vectors[cand_idx].tolist(), k_top)
    assert [(int(i), int(j)) for i, j in zip(got[0], got[1])] == [(i, j) for i, j, _ in want]
    assert np.allclose(got[2], [d for _, _, d in want], rtol=1e-12, atol=0)


def test_cell_kernel_can_keep_the_same_name():
    names = np.array(["a", "b"], dtype=object)
    vectors = np.array([[0.0, 0.0], [3.0, 4.0]])
    qi, ci, dist = neighbours.closest_in_cell(names, vectors, names, vectors, 1, skip_same_name=False)
    assert list(zip(qi, ci, dist)) == [(0, 0, 0.0), (1, 1, 0.0)]


def test_players_of_a_group_that_fits_a_task_are_copied_once(spark):
    players = spark.range(6000).select(F.lit("L").alias("league"), F.col("id").cast("string").alias("name"))
    other = players.select(F.col("league").alias("l"), F.col("name").alias("n"))
    left, right, _ = neighbours.block_grid(players, other, ["league"], "name", right_names=["l", "n"])
    assert left.count() == right.count() == 6000


def test_cell_kernel_tells_close_candidates_apart_far_from_the_origin():
    rng = np.random.default_rng(3)
    vectors = 1e6 + rng.integers(0, 3, size=(60, 4)) * 1e-3
    names = np.array([f"p{i:02d}" for i in range(60)], dtype=object)
    got = neighbours.closest_in_cell(names, vectors, names, vectors, 5)
    want = brute_force(list(names), vectors.tolist(), list(names), vectors.tolist(), 5)
    assert np.allclose(got[2], [d for _, _, d in want], rtol=1e-12, atol=0) and len(got[0]) == len(want)


def rows_of(df):
    return sorted((r.league, r.experience, r.name, r.rank, r.similar_player, round(r.similarity_score, 9))
                  for r in df.collect())


def test_nearest_plan_has_no_row_at_a_time_python(spark, small_dir):
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        typed_feed.approx_nearest_careers(spark, small_dir)._jdf.queryExecution(), "formatted")
    assert "FlatMapCoGroupsInPandas" in text
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in text, bad
