"""Packing documents into training sequences by bulk-synchronous best fit.

Documents longer than half a sequence open one each. The others are placed in
sweeps. A sweep lays documents and gaps out by size, largest first, and gives
each document the smallest gap that holds it and is still free. All documents of
a sweep are matched at once: walking down the sizes, a gap counts up and a
document counts down, and a document takes the last gap that raised the count to
its own level. Gaps are then updated, and the next sweep begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import bound_batches, saved
from .tokens import TEXT_BYTES, encode_documents

#: Rows of one size are numbered in this many parts, since one size may hold most rows.
PARTS = 8


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 text_bytes: int = TEXT_BYTES) -> DataFrame:
    """Token ids of every document with its end id, cut into pieces of at most
    ``capacity`` ids: (doc_id, piece, start, length, ids), ids as little-endian
    unsigned 32-bit integers. NULL and empty texts give one piece, the end id."""
    bound_batches(documents.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, ids in encode_documents(batch, tokenizer_path, end_id, text_bytes=text_bytes):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((key, piece, start, len(part), part.astype("<u4").tobytes()))
                if len(rows) >= 5000:
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
                    rows = []
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def _sweep(waiting: DataFrame, gaps: DataFrame, largest: int) -> DataFrame:
    """Match documents (item, own, size) with gaps (sequence_id, free).

    A gap that could hold several of the largest documents takes part as several
    gaps. Returns the documents, with a sequence_id where one was found, and the
    unused gaps without item; ``free`` is what is left of a row's gap.
    """
    split = F.greatest(F.lit(1), F.floor(F.col("free") / largest)).cast("int")
    parts = gaps.select("sequence_id", F.explode(F.transform(
        F.sequence(F.lit(1), split),
        lambda i: F.floor(F.col("free") / split).cast("int") + F.when(i == 1, F.col("free") % split).otherwise(0)
    )).alias("size"))
    rows = (waiting.withColumn("is_document", F.lit(1))
            .unionByName(parts.select("sequence_id", "size", F.col("sequence_id").alias("own"),
                                      F.lit(0).alias("is_document")), allowMissingColumns=True)
            .withColumn("part", F.pmod(F.xxhash64("own"), F.lit(PARTS))))
    run = ["size", "is_document", "part"]
    order = [F.desc("size"), "is_document", "part"]
    change = F.when(F.col("is_document") == 1, -F.col("rows")).otherwise(F.col("rows"))
    # At most 2 * PARTS rows per size, whatever the number of documents.
    runs = rows.groupBy(*run).agg(F.count("*").alias("rows")).select(
        *run, (F.sum(change).over(Window.orderBy(*order)) - change).alias("before"))
    rank = F.row_number().over(Window.partitionBy(*run).orderBy("own"))
    levels = (rows.withColumn("rank", rank).join(F.broadcast(runs), run)
              .withColumn("level", F.when(F.col("is_document") == 1, F.col("before") - F.col("rank") + 1)
                          .otherwise(F.col("before") + F.col("rank"))))
    # Gaps and documents take turns in a level, each run of equal sizes having at most one row there.
    along = Window.partitionBy("level").orderBy(*order)
    matched = F.lag("is_document").over(along) == 0
    return (levels.select(
        "item", "own", "size", "is_document",
        F.when(F.col("is_document") == 0, F.col("sequence_id"))
        .when(matched, F.lag("sequence_id").over(along)).alias("sequence_id"),
        F.when(F.col("is_document") == 0, F.col("size"))
        .when(matched, F.lag("size").over(along) - F.col("size")).alias("free"),
        F.coalesce((F.col("is_document") == 0) & (F.lead("is_document").over(along) == 1), F.lit(False)).alias("used"))
        .where(~F.col("used")).drop("used"))


def best_fit(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Place every row of ``items`` in a sequence: adds sequence_id and offset.

    ``length`` lies between 1 and ``capacity``. Offsets of a sequence follow each
    other from 0 without gaps. Equal rows are placed one by one. Existing columns
    with the added names are replaced.
    """
    spark = items.sparkSession
    items = items.drop("sequence_id", "offset")
    numbered = saved(items.select(F.struct("*").alias("item"), F.col(length).cast("int").alias("size"),
                                  F.monotonically_increasing_id().alias("own")), "packing-items")
    is_long = F.col("size") > capacity // 2
    long_items = numbered.where(is_long).withColumn("sequence_id", F.col("own"))
    waiting = numbered.where(~is_long)
    gaps = long_items.where(F.col("size") < capacity).select(
        "sequence_id", (F.lit(capacity) - F.col("size")).cast("int").alias("free"))
    placed = [long_items.select("item", "own", "size", "sequence_id")]

    total, taken, left, left_size, largest = numbered.agg(
        F.sum("size"), F.count_if(is_long), F.count_if(~is_long), F.sum(F.when(~is_long, F.col("size"))),
        F.max(F.when(~is_long, F.col("size")))).first()
    opened, new = 0, max(0, math.ceil((total or 0) / capacity) - taken)
    while left:
        empty = spark.range(opened, opened + new).select(
            (-F.col("id") - 1).alias("sequence_id"), F.lit(capacity).alias("free"))
        opened += new
        swept = saved(_sweep(waiting, gaps.unionByName(empty), largest), "packing-sweep")
        is_placed = (F.col("is_document") == 1) & F.col("sequence_id").isNotNull()
        is_left = (F.col("is_document") == 1) & F.col("sequence_id").isNull()
        before = left
        left, left_size, largest = swept.where(is_left).agg(F.count("*"), F.sum("size"), F.max("size")).first()
        placed.append(swept.where(is_placed).select("item", "own", "size", "sequence_id"))
        waiting = swept.where(is_left).select("item", "own", "size")
        gaps = (swept.where(F.col("sequence_id").isNotNull()).groupBy("sequence_id")
                .agg(F.sum("free").cast("int").alias("free")).where("free > 0"))
        # Few matches mean that the gaps are used up.
        new = math.ceil(left_size / capacity) if left and before - left < 0.1 * before else 0

    everything = placed[0]
    for part in placed[1:]:
        everything = everything.unionByName(part)
    filled = F.sum("size").over(Window.partitionBy("sequence_id").orderBy(F.desc("size"), "own")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return everything.select("item.*", "sequence_id", (filled - F.col("size")).alias("offset"))
