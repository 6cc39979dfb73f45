"""Nearest careers without writing out every pair.

Listing the closest careers of every player only needs, per player, the few
smallest distances, yet the pair table of a league grows with the square of
its players.  Here the comparison is spread over a grid of blocks instead:

* each comparison group (a league and ordinal, or a cell of one) is split into
  ``B_left`` blocks of players on the query side and ``B_right`` blocks on the
  candidate side, by a hash of the name;
* a query row is copied once per candidate block and a candidate row once per
  query block, so the key ``(group, block_left, block_right)`` names one cell
  of the grid, holding at most about ``block_rows`` players per side whatever
  the size of the group;
* each cell is one co-grouped pandas batch: numpy measures its distances and
  keeps the ``k_top`` closest candidates per query player, so a cell emits at
  most ``k_top`` rows per query player instead of ``block_rows``;
* a ranked window then keeps the overall ``k_top`` per player from the few
  rows of each cell.

Distances equal :func:`seasonscope.functions.rms_distance` and ties break by
candidate name in code-point order, as in the SQL definition.  A NULL element
makes a distance NULL, and NULL distances are never listed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from ..session import saved
from .lookup import lookup_join

# The cell kernel runs in Python workers, which need not have this package
# installed, so the functions of this module travel with the job by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a group are copied once per block of the other side, so blocks are as large as
# a task can hold: 16,384 careers of ten seasons are 12 MB.
BLOCK_ROWS = 16_384
# Largest number of doubles held by one matrix of distances or differences in a task.
CHUNK_VALUES = 4_000_000
# Bound of the rounding error of a squared distance, relative to the squared lengths.
ROUNDING = 1e-12


def hash_unit(col: Column, seed: int) -> Column:
    """A value in [0, 1) from a seeded 64-bit hash of ``col``."""
    bits = F.xxhash64(F.lit(seed), col)
    return F.pmod(bits, F.lit(1 << 40)).cast("double") / float(1 << 40)


def block_grid(left: DataFrame, right: DataFrame, groups: list[str], name: str,
               block_rows: int = BLOCK_ROWS,
               right_names: list[str] | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Copy ``left`` and ``right`` onto the cells of a block grid per group.

    ``right_names`` are the group columns and the name column of ``right``
    when they are named differently from those of ``left``.  Returns both
    sides with the extra key columns ``_bl`` and ``_br`` and the cell keys of
    ``left``.
    """
    right_names = right_names or [*groups, name]
    right_groups, right_name = right_names[:-1], right_names[-1]

    def blocks(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
        counted = df.groupBy(*keys).agg(
            F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_rows))).cast("int").alias(alias))
        return counted.select(*[F.col(k).alias(g) for k, g in zip(keys, groups)], alias)

    # Saved first: Spark then knows how small the table is and does not shuffle the rows to join it.
    sizes = saved(blocks(left, groups, "_nl").join(blocks(right, right_groups, "_nr"), groups), "blocks")
    own = F.pmod(F.xxhash64(F.col(name)), F.col("_nl")).cast("int")
    q = lookup_join(left, sizes, groups).select(
        "*", own.alias("_bl"), F.explode(F.sequence(F.lit(0), F.col("_nr") - 1)).alias("_br"))
    right_sizes = sizes.select(*[F.col(g).alias(k) for g, k in zip(groups, right_groups)], "_nl", "_nr")
    own = F.pmod(F.xxhash64(F.col(right_name)), F.col("_nr")).cast("int")
    c = lookup_join(right, right_sizes, right_groups).select(
        "*", own.alias("_br"), F.explode(F.sequence(F.lit(0), F.col("_nl") - 1)).alias("_bl"))
    return q.drop("_nl", "_nr"), c.drop("_nl", "_nr"), [*groups, "_bl", "_br"]


def closest_in_cell(names: np.ndarray, vectors: np.ndarray, cand_names: np.ndarray,
                    cand_vectors: np.ndarray, k_top: int,
                    skip_same_name: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k_top`` closest candidates of each query row.

    Returns (query index, candidate index, distance) triples sorted per query
    by distance, then candidate name.  NaN distances are dropped and, with
    ``skip_same_name``, so is a candidate with the query's own name.

    One matrix product gives all squared distances but for rounding.  Only pairs
    that could be among the closest, given the largest rounding error, are then
    measured by their differences.
    """
    order = np.argsort(cand_names, kind="stable")
    order = order[~np.isnan(cand_vectors[order]).any(axis=1)]
    cand_vectors = cand_vectors[order]
    codes = pd.factorize(np.concatenate([names, cand_names]))[0]
    own, other = codes[:len(names)], codes[len(names):][order]
    asked = np.flatnonzero(~np.isnan(vectors).any(axis=1))
    width = vectors.shape[1]
    squares = np.einsum("ij,ij->i", cand_vectors, cand_vectors)
    step = max(1, CHUNK_VALUES // max(1, len(order)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(asked) if len(order) else 0, step):
        rows = asked[start:start + step]
        query = vectors[rows]
        rough = squares - 2 * (query @ cand_vectors.T)
        if skip_same_name:
            rough[own[rows, None] == other] = np.inf
        error = ROUNDING * (np.einsum("ij,ij->i", query, query) + squares.max())
        last = min(k_top, len(order)) - 1
        limit = np.partition(rough, last, axis=1)[:, last] + 2 * error
        i, j = np.nonzero(~(rough > limit[:, None]))
        if skip_same_name:
            differ = own[rows[i]] != other[j]
            i, j = i[differ], j[differ]
        dist = np.empty(len(i))
        piece = max(1, CHUNK_VALUES // width)
        for at in range(0, len(i), piece):
            diff = query[i[at:at + piece]] - cand_vectors[j[at:at + piece]]
            dist[at:at + piece] = np.sqrt(np.einsum("ij,ij->i", diff, diff)) / np.sqrt(width)
        ranked = np.lexsort((j, dist, i))  # j follows the names; NaN comes last
        i, j, dist = i[ranked], j[ranked], dist[ranked]
        keep = (np.arange(len(i)) - np.searchsorted(i, i) < k_top) & ~np.isnan(dist)
        found.append((rows[i[keep]], order[j[keep]], dist[keep]))
    rows, cols, dists = zip(*found)
    return np.concatenate(rows), np.concatenate(cols), np.concatenate(dists)


def _stack(values: pd.Series) -> np.ndarray:
    return np.array(values.tolist(), dtype=np.float64)


def closest_candidates(left: DataFrame, right: DataFrame, groups: list[str], name: str = "name",
                       vector: str = "vector", k_top: int = 5, block_rows: int = BLOCK_ROWS,
                       skip_same_name: bool = True) -> DataFrame:
    """For every row of ``left``, up to ``k_top`` closest rows of ``right`` in
    the same group from each block of ``right``: the group columns, ``name``,
    ``similar_player`` and ``similarity_score``.  :func:`keep_closest` ranks
    them.  Vectors of one group have one length.
    """
    # The candidate side gets its own column names, so a table may be searched
    # against itself without the two sides of the co-group being confused.
    cand_cols = [F.col(x).alias(f"_c{i}") for i, x in enumerate([*groups, name, vector])]
    q, c, keys = block_grid(left.select(*groups, name, vector), right.select(*cand_cols),
                            groups, name, block_rows, right_names=[f"_c{i}" for i in range(len(groups) + 1)])
    cand_keys = [*[f"_c{i}" for i in range(len(groups))], "_bl", "_br"]
    cand_name, cand_vector = f"_c{len(groups)}", f"_c{len(groups) + 1}"
    group_fields = [left.schema[g] for g in groups]
    schema = StructType([*group_fields, StructField(name, StringType()),
                         StructField("similar_player", StringType()),
                         StructField("similarity_score", DoubleType())])
    out_cols = [f.name for f in schema.fields]

    def cell(key, query: pd.DataFrame, cand: pd.DataFrame) -> pd.DataFrame:
        if query.empty or cand.empty:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in out_cols})
        qi, ci, dist = closest_in_cell(query[name].to_numpy(dtype=object), _stack(query[vector]),
                                       cand[cand_name].to_numpy(dtype=object), _stack(cand[cand_vector]), k_top,
                                       skip_same_name)
        out = {g: np.repeat(key[i], len(qi)) for i, g in enumerate(groups)}
        out[name] = query[name].to_numpy(dtype=object)[qi]
        out["similar_player"] = cand[cand_name].to_numpy(dtype=object)[ci]
        out["similarity_score"] = dist
        return pd.DataFrame(out, columns=out_cols)

    return q.groupBy(*keys).cogroup(c.groupBy(*cand_keys)).applyInPandas(cell, schema)


def _padded(vectors: pd.Series) -> np.ndarray:
    """Vectors of different lengths as the rows of one matrix, filled up with NaN."""
    lengths = vectors.map(len).to_numpy()
    rows = np.full((len(lengths), lengths.max()), np.nan)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.concatenate(vectors.to_list()).astype(np.float64)
    return rows


def closest_careers(careers: DataFrame, league: str, name: str, width: int, k_top: int = 5,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """:func:`closest_candidates` of every player among all others of the league, at each
    ordinal that both list in ``ks``.

    ``careers`` has one row per player.  Its ``vector`` holds ``width`` scores a season, so
    that of ordinal ``k`` is its beginning.  Careers are sent to a task once for all
    ordinals, instead of once more for every season played.
    """
    columns = [league, name, "ks", "vector"]
    q, c, keys = block_grid(careers.select(*columns), careers.select(*[F.col(x).alias(f"_c_{x}") for x in columns]),
                            [league], name, block_rows, right_names=[f"_c_{league}", f"_c_{name}"])
    schema = StructType([careers.schema[league], StructField("k", IntegerType()), StructField(name, StringType()),
                         StructField("similar_player", StringType()), StructField("similarity_score", DoubleType())])
    out_cols = schema.names

    def cell(key, query: pd.DataFrame, cand: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({x: pd.Series(dtype=object) for x in out_cols})]
        if query.empty or cand.empty:
            return found[0]
        sides = []
        for rows, prefix in ((query, ""), (cand, "_c_")):
            ks = rows[f"{prefix}ks"]
            sides.append((rows[prefix + name].to_numpy(dtype=object), _padded(rows[f"{prefix}vector"]),
                          np.repeat(np.arange(len(rows)), ks.map(len)), np.concatenate(ks.to_list())))
        (names, vectors, owner, k_of), (cand_names, cand_vectors, cand_owner, cand_k_of) = sides
        for k in np.intersect1d(k_of, cand_k_of):
            mine, theirs, end = owner[k_of == k], cand_owner[cand_k_of == k], width * (int(k) + 1)
            qi, ci, dist = closest_in_cell(names[mine], vectors[mine, :end], cand_names[theirs],
                                           cand_vectors[theirs, :end], k_top)
            found.append(pd.DataFrame(dict(zip(out_cols, (key[0], int(k), names[mine][qi], cand_names[theirs][ci], dist)))))
        return pd.concat(found[1:] or found)

    return q.groupBy(*keys).cogroup(c.groupBy(f"_c_{league}", "_bl", "_br")).applyInPandas(cell, schema)


def keep_closest(rows: DataFrame, groups: list[str], name: str, k_top: int) -> DataFrame:
    """Rank candidates per (group, name) and keep the first ``k_top``; Spark
    cuts each task's rows to the first ``k_top`` before the window shuffles."""
    w = Window.partitionBy(*groups, name).orderBy("similarity_score", "similar_player")
    return (rows.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k_top))
