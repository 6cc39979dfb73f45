"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

A document is the set of its word shingles. Its signature has 30 positions, each
16 bits of a MinHash, in six chunks of five. Two signatures that differ in at most
11 positions have a chunk with at most one difference. So every chunk is indexed
five times, each time without one position, and such a pair shares an index key.

The documents of a key form a group, named by its smallest document; keys with the
same smallest document share one group. Within a group, full shingle sets are
compared, and only as many links are kept as connect the documents. Large groups
are cut into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import mix, shingles, word_hashes
from .storage import bound_batches, saved

CHUNKS, CHUNK_POSITIONS = 6, 5
POSITIONS = CHUNKS * CHUNK_POSITIONS
#: A block has up to this many documents; in groups of over 16 blocks, the size of a block grows as well.
BLOCK_DOCUMENTS = 128
#: A block has up to about this many shingles.
BLOCK_SHINGLES = 4_000_000
_FACTORS = (mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """16 bits of each position's MinHash."""
    x = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(POSITIONS, 2**32 - 1, np.uint32)
    for first in range(0, len(x), 4096):
        least = np.minimum(least, (x[None, first:first + 4096] * _FACTORS[:, None]).min(1))
    return (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype("<u2")


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of each signature: every chunk with each one of its positions left out."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK_POSITIONS).astype(np.uint64)
    keys = np.empty((len(chunks), CHUNKS, CHUNK_POSITIONS), np.uint64)
    for out in range(CHUNK_POSITIONS):
        key = np.arange(CHUNKS, dtype=np.uint64)[None, :] * np.uint64(CHUNK_POSITIONS) + np.uint64(out)
        for position in range(CHUNK_POSITIONS):
            if position != out:
                key = mix(key * np.uint64(2**16 + 1) + chunks[:, :, position])
        keys[:, :, out] = key
    return keys.reshape(len(chunks), -1).view(np.int64)


def _describe(documents: DataFrame, shingle_words: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("signature", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        for batch in batches:
            rows = []
            for words in word_hashes(batch.column("text").cast(pa.string())):
                found = np.unique(shingles(words, shingle_words))
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found).tobytes())
                            if len(found) else (0, None, None))
            columns = list(map(list, zip(*rows))) or [[], [], []]
            yield pa.record_batch([batch.column("doc_id"), *columns], schema=schema)

    return (documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
            .mapInArrow(describe, "doc_id long, n_shingles long, set_id binary, signature binary"))


def _index(representatives: DataFrame) -> DataFrame:
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, POSITIONS)
            keys = index_keys(found)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            yield pa.record_batch([keys.ravel(), np.repeat(ids, keys.shape[1])], schema=schema)

    return representatives.select("id", "signature").mapInArrow(index, "key long, id long")


def _shingle_sets(documents: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                sets = [np.unique(shingles(words, shingle_words)).tobytes()
                        for words in word_hashes(part.column("text").cast(pa.string()))]
                yield pa.record_batch([part.column("id"), pa.array(sets, pa.binary())], schema=schema)

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    return texts.join(ids, "id", "left_semi").mapInArrow(collect, "id long, shingles binary")


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, by position: enough to connect all that similar
    pairs connect. Sets that are already connected are not compared again."""
    sizes = np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    of_set = np.split(shingle, np.cumsum(sizes)[:-1])
    owner = np.repeat(np.arange(len(sets)), sizes)
    unseen, links = np.ones(len(sets), bool), []
    marked = np.zeros(len(shingle), bool)
    for first in range(len(sets)):
        waiting = [first] if unseen[first] else []
        unseen[first] = False
        while waiting:
            at = waiting.pop()
            left = unseen[owner]
            owner, shingle = owner[left], shingle[left]
            marked[of_set[at]] = True
            common = np.bincount(owner[marked[shingle]], minlength=len(sets))
            marked[of_set[at]] = False
            similar = np.flatnonzero(unseen & (common * 100 >= (sizes + sizes[at] - common) * percent)).tolist()
            unseen[similar] = False
            links += [(at, other) for other in similar]
            waiting += similar
    return links


def _blocks(groups: DataFrame) -> DataFrame:
    """(first, id, left, right): the pairs of blocks in which each document is compared."""
    n = F.col("documents")
    count = F.greatest(F.least(n / BLOCK_DOCUMENTS, F.sqrt(n / 8)), F.col("total") / BLOCK_SHINGLES)
    sizes = groups.groupBy("first").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("total")).select(
        "first", F.ceil(count).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    return (groups.join(sizes, "first")
            .select("first", "id", "blocks", block.alias("block"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
            .where("blocks = 1 OR other != block")
            .select("first", "id", F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))


def _links(groups: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of each group."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(block: pa.Table) -> pa.Table:
        ids = block.column("id").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
        links = connecting_links(sets, percent) if len(ids) > 1 else []
        return pa.table([[ids[i] for i, _ in links], [ids[j] for _, j in links]], schema=schema)

    # Saved, so that Spark knows how few ids there are before it would shuffle the texts.
    ids = saved(groups.select("id").distinct(), "near-duplicate-ids")
    sets = _shingle_sets(documents, ids, shingle_words)
    return (_blocks(groups).join(sets, "id").groupBy("first", "left", "right")
            .applyInArrow(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Two documents are linked if their sets have at least ``percent`` percent of
    their union in common. The component is the smallest doc_id reachable over
    links; that document is kept. A text with fewer words than a shingle is one
    shingle; a text without words has none and is linked with nothing. Rows that
    repeat a doc_id count as the same document; rows without one are left out.
    Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    described = saved(_describe(documents, shingle_words), "near-duplicate-signatures")
    # Equal sets are one class, represented by its smallest document.
    classes = saved(described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature")),
        "near-duplicate-classes")
    keys = _index(classes)
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = saved(keys.join(shared, "key").select("first", "id").distinct()
                   .join(classes.select("id", "n_shingles"), "id"), "near-duplicate-groups")
    joined = connected_components(_links(groups, documents, shingle_words, percent))

    members = (described.join(classes.select("set_id", "id"), "set_id", "left").join(joined, "id", "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))
    return (members.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The first row of each group of near duplicates, with all its columns. Repeated
    rows are duplicates like any others, and rows without doc_id are compared as well.
    All rows without words stay."""
    row = "_row"
    rows = saved(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, percent)
    return rows.join(found.where("NOT kept").select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)
