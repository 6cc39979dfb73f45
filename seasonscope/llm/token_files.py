"""Corpora as files of token ids with keyed access.

The data set has one row per shard. A shard holds a range of documents in
ascending doc_id order: their ids as one run of raw integers, and an index. The
index is a minimal perfect hash: it maps each of the n keys to its own slot of n,
where the key's fingerprint and the place of its ids are stored, so that one
lookup reads one slot. Keys that are not in the shard fail the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shingles import mix
from .storage import bound_batches
from .tokens import encode_documents

#: Ids and keys after which a shard is closed.
SHARD_IDS = 2_000_000
SHARD_KEYS = 50_000
#: Pieces whose ids a worker keeps; a vocabulary with case and blanks has many.
REMEMBERED_PIECES = 1_000_000

SCHEMA = ("first_doc long, last_doc long, n_ids long, id_bytes int, ids binary, "
          "keys binary, seeds binary, fingerprints binary, starts binary, lengths binary")


def _mix(keys: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """A 64-bit hash of integer keys for any seed."""
    return mix(keys.astype(np.uint64) + np.atleast_1d(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a minimal perfect hash of distinct ``keys``, and each key's slot.

    Keys fall into buckets. From the fullest bucket on, a seed is sought that
    sends all keys of the bucket to free slots; a bucket with a single key names
    a free slot itself, as a negative seed.
    """
    n = len(keys)
    buckets = max(1, n // 3)
    bucket = (_mix(keys, 0) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    ends = np.cumsum(counts)
    seeds, slots, free = np.zeros(buckets, np.int64), np.empty(n, np.int64), np.ones(n, bool)
    by_size = np.argsort(-counts, kind="stable")
    for b in by_size[:np.count_nonzero(counts > 1)]:
        members = order[ends[b] - counts[b]:ends[b]]
        seed = 1
        while True:
            tries = np.arange(seed, seed + 64)
            at = np.sort(places := (_mix(keys[members][None, :], tries[:, None]) % np.uint64(n)).astype(np.int64), axis=1)
            good = np.flatnonzero(free[places].all(1) & (at[:, 1:] != at[:, :-1]).all(1))
            if len(good):
                break
            seed += 64
        seeds[b], slots[members] = tries[good[0]], places[good[0]]
        free[slots[members]] = False
    single = np.flatnonzero(counts == 1)
    rest = np.flatnonzero(free)
    slots[order[ends[single] - 1]] = rest
    seeds[single] = -rest - 1
    return seeds, slots


def find_slots(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    seed = seeds[(_mix(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    return np.where(seed < 0, -seed - 1, (_mix(keys, np.maximum(seed, 0)) % np.uint64(n)).astype(np.int64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 2**40) >> np.uint64(32)).astype(np.uint32)


def _shard(keys: list[int], parts: list[np.ndarray], id_type: str) -> dict:
    """One row of the data set; rows with one key, which are neighbours, share a record."""
    distinct, first = np.unique(np.array(keys, np.int64), return_index=True)
    ends = np.cumsum([len(p) for p in parts])
    starts = np.concatenate([[0], ends])[first]
    seeds, slots = build_index(distinct)
    by_slot = np.argsort(slots)
    lengths = np.diff(np.append(starts, ends[-1]))
    return {
        "first_doc": keys[0], "last_doc": keys[-1], "n_ids": int(ends[-1]), "id_bytes": np.dtype(id_type).itemsize,
        "ids": np.concatenate(parts).astype(id_type).tobytes(),
        "keys": distinct.astype("<i8").tobytes(), "seeds": seeds.astype("<i8").tobytes(),
        "fingerprints": _fingerprints(distinct)[by_slot].astype("<u4").tobytes(),
        "starts": starts[by_slot].astype("<i8").tobytes(), "lengths": lengths[by_slot].astype("<i8").tobytes(),
    }


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      vocabulary: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode whole texts, add ``end_id`` to each, and write them to ``path``.

    NULL and empty texts are stored as the end id alone. Rows that repeat a doc_id
    are stored as one record, one after the other. Rows without doc_id have no key
    and are left out. Ids take two bytes if the vocabulary allows it.
    """
    bound_batches(documents.sparkSession)
    id_type = "<u2" if max(vocabulary, end_id + 1) <= 2**16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        parts: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for key, ids in encode_documents(batch, tokenizer_path, end_id, REMEMBERED_PIECES):
                if keys and key != keys[-1] and (size >= shard_ids or len(keys) >= SHARD_KEYS):
                    yield pa.RecordBatch.from_pylist([_shard(keys, parts, id_type)], schema=arrow)
                    keys, parts, size = [], [], 0
                keys.append(key)
                parts.append(ids.astype(id_type))
                size += len(ids)
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(keys, parts, id_type)], schema=arrow)

    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    arrow = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in SCHEMA.split(", "))])
    (documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SCHEMA).write.parquet(path))


def _read(shards: pd.DataFrame, wanted: list[int] | None) -> Iterator[tuple]:
    for shard in shards.itertuples(index=False):
        keys = np.frombuffer(shard.keys, "<i8") if wanted is None else np.array(wanted, np.int64)
        starts, lengths = np.frombuffer(shard.starts, "<i8"), np.frombuffer(shard.lengths, "<i8")
        slots = find_slots(keys, np.frombuffer(shard.seeds, "<i8"), len(starts))
        known = np.frombuffer(shard.fingerprints, "<u4")[slots] == _fingerprints(keys)
        ids = np.frombuffer(shard.ids, f"<u{shard.id_bytes}")
        for key, slot in zip(keys[known].tolist(), slots[known].tolist()):
            start, length = int(starts[slot]), int(lengths[slot])
            yield key, shard.first_doc, start, length, ids[start:start + length].astype("<u4").tobytes()


def read_token_files(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """Records of the ``wanted`` documents, or of all, each found by its key:
    (doc_id, shard, shard_start, n_tokens, ids as little-endian unsigned 32-bit
    integers). ``shard`` is the first doc_id of the shard. Only shards whose range
    holds a wanted key are read. Unknown keys give no row, but for one in four
    thousand million whose fingerprint equals a stored one."""
    shards = spark.read.parquet(path)
    if wanted is not None:
        shards = shards.where(reduce(Column.__or__, (
            (F.col("first_doc") <= k) & (F.col("last_doc") >= k) for k in wanted), F.lit(False)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = _read(batch, wanted)
            while rows := list(islice(records, 2000)):
                yield pd.DataFrame(rows, columns=["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    return shards.mapInPandas(read, "doc_id long, shard long, shard_start long, n_tokens long, ids binary")


def shard_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(shard, ids_before): how many ids the shards before each one hold."""
    before = F.sum("n_ids").over(Window.orderBy("first_doc")) - F.col("n_ids")
    return spark.read.parquet(path).select("first_doc", "n_ids").select(
        F.col("first_doc").alias("shard"), before.alias("ids_before"))
