"""Exact top-k search by inner product.

Candidates are visited by descending length. Vectors are rotated so that the first
few dimensions carry most of their length: the product over those dimensions plus
the product of the remaining lengths bounds the whole product (Cauchy-Schwarz).
Only pairs whose bound reaches the query's k-th best score are computed in full,
and a search ends when even the full lengths cannot reach it. Blocks of candidates
are cut by length too, so whole blocks are left out in the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import bounded_sample, saved

#: Vectors used to choose the rotation, which affects speed only.
ROTATION_ROWS = 10_000
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
_STEP = 256
_EXACT = 2.0**52


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, x): components times ``scale``, rounded down to whole numbers.

    Vectors that are NULL, or hold a NULL or non-finite component, and rows
    without vec_id are left out. Of rows that repeat a vec_id the smallest vector
    is kept. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("x"))
            .groupBy("vec_id").agg(F.min("x").alias("x")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, x in zip(out, vectors):
        row[:len(x)] = x
    return out


def rotation(sample: pd.Series) -> np.ndarray:
    """Directions of the sample's singular vectors, longest first."""
    width = max(map(len, sample), default=0)
    x = _matrix(sample, width).astype(float)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """The k best rows (query, vec_id, score) of each query; ties go to the smaller id."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    query = rows[0]
    first = np.concatenate([[True], query[1:] != query[:-1]])
    place = np.arange(len(query)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return rows[:, place < k]


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of each query, among those given that score at least its
    ``needed`` (-inf: any score)."""
    width = max(len(turn), *map(len, queries["x"]), *map(len, candidates["x"]))
    full_turn = np.eye(width)
    full_turn[:len(turn), :len(turn)] = turn
    head = max(1, width // 4)
    q, c = _matrix(queries["x"], width), _matrix(candidates["x"], width)
    q_ids, c_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    c_length = np.linalg.norm(c.astype(float), axis=1)
    order = np.argsort(-c_length, kind="stable")
    c, c_ids, c_length = c[order], c_ids[order], c_length[order]
    q_length = np.linalg.norm(q.astype(float), axis=1)
    q_turned, c_turned = q @ full_turn, c @ full_turn
    q_rest, c_rest = (np.linalg.norm(x[:, head:], axis=1) for x in (q_turned, c_turned))
    slack = 1e-9 * q_length * c_length.max(initial=0.0) + 1e-6  # rounding of the rotated products
    exact = q_length.max(initial=0.0) * c_length.max(initial=0.0) < _EXACT
    needed = queries["needed"].to_numpy(float, copy=True)
    best = np.empty((3, 0), np.int64)
    for first in range(0, len(c), _STEP):
        live = np.flatnonzero(q_length * c_length[first] + slack >= needed)
        if not len(live):
            break
        part = slice(first, first + _STEP)
        bound = (q_turned[live, :head] @ c_turned[part, :head].T + np.outer(q_rest[live], c_rest[part])
                 + slack[live, None])
        reach = (bound >= needed[live, None]) & (q_ids[live, None] != c_ids[part])
        rows, columns = reach.any(1), reach.any(0)
        if not rows.any():
            continue
        a, b = q[live[rows]], c[part][columns]
        score = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T
        i, j = np.nonzero(reach[np.ix_(rows, columns)] & (score >= needed[live[rows], None]))
        best = _best([best, np.stack([live[rows][i], c_ids[part][columns][j], score[i, j]])], k)
        last = np.flatnonzero(np.bincount(best[0], minlength=len(q)) == k)
        ends = np.cumsum(np.bincount(best[0], minlength=len(q)))
        needed[last] = best[2][ends[last] - 1]
    return pd.DataFrame({"query_id": q_ids[best[0]], "vec_id": best[1], "score": best[2]})


def blocks_in_reach(longest: np.ndarray, length: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """How many blocks each query has to search, from the block with the longest vectors
    on: those whose greatest length, times the query's own, can reach ``needed``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        least = np.where(needed > 1e-6, (needed - 1e-6) / length * (1 - 1e-9), -np.inf)
    return np.searchsorted(-longest, -least, side="right")


def _by_range(rows: DataFrame, blocks: int, order: list, name: str) -> DataFrame:
    """Number blocks of about equal size in the given order."""
    return saved(rows.repartitionByRange(blocks, *order).withColumn(name, F.spark_partition_id()), f"search-{name}")


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5, query_rows: int = QUERY_BLOCK,
                       candidate_rows: int = CANDIDATE_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query
    with candidates of another id; ties go to the smaller vec_id. Both inputs come
    from ``whole_vectors``. A shorter vector counts as filled up with zeros.

    Candidates are cut into blocks by falling length. Every query searches the first
    block, which gives it a score to beat, and then only the blocks that can hold a
    better or equal one. Each pair of a query block and a candidate block is a task of
    its own. One length per candidate block comes to the driver.
    """
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    queries = saved(queries.select("vec_id", "x", length.alias("length")), "search-queries")
    candidates = saved(candidates.select("vec_id", "x", length.alias("length")), "search-candidates")
    turn = rotation(bounded_sample(candidates, "vec_id", ROTATION_ROWS).select("x").toPandas()["x"])
    query_blocks = 1 + queries.count() // query_rows
    candidates = _by_range(candidates, 1 + candidates.count() // candidate_rows, [F.desc("length"), "vec_id"], "c")
    blocks = candidates.groupBy("c").agg(F.max("length")).orderBy("c").collect()
    numbers, longest = np.array([b[0] for b in blocks], int), np.array([b[1] for b in blocks], float)

    def search(query_part: pd.DataFrame, candidate_part: pd.DataFrame) -> pd.DataFrame:
        if query_part.empty or candidate_part.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(query_part, candidate_part, turn, k)

    def search_cells(left: DataFrame) -> DataFrame:
        """Search for each query (of block q) in candidate block c."""
        cells = left.select(F.col("q").alias("query_block"), F.col("c").alias("block")).distinct()
        right = candidates.select("vec_id", "x", F.col("c").alias("block")).join(cells, "block")
        return (left.select("vec_id", "x", "needed", "q", "c").groupBy("q", "c")
                .cogroup(right.groupBy("query_block", "block"))
                .applyInPandas(search, "query_id long, vec_id long, score long"))

    @F.pandas_udf("array<int>")
    def other_blocks(length: pd.Series, needed: pd.Series) -> pd.Series:
        return pd.Series([numbers[1:n] for n in blocks_in_reach(longest, length.to_numpy(), needed.to_numpy())])

    first_block = int(numbers[0]) if len(numbers) else 0
    found = saved(search_cells(queries.select(
        "vec_id", "x", F.lit(float("-inf")).alias("needed"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("q"),
        F.lit(first_block).alias("c"))), "search-first")
    if len(numbers) > 1:
        to_beat = found.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("needed"))
        waiting = (queries.join(to_beat, "vec_id", "left")
                   .withColumn("needed", F.coalesce("needed", F.lit(float("-inf"))))
                   .withColumn("others", other_blocks("length", "needed")).where(F.size("others") > 0))
        # Queries that search equally far share blocks, so that whole pairs of blocks drop out.
        waiting = _by_range(waiting, query_blocks, [F.size("others"), "vec_id"], "q")
        found = found.unionByName(search_cells(waiting.withColumn("c", F.explode("others"))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
