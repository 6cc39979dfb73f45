"""Passages that several documents share, exactly or nearly.

Documents with the same text are searched as one. Exact passages are found whatever
else the documents have in common: every stretch of the least length has a hash, and
documents with the same hash share the stretch. Only stretches whose smallest shingles
also occur in another text are hashed.

Passages with a few changed words are found by compact windows.
A text is a sequence of word shingles. Under one hash function, all stretches of a
text whose smallest hash stands at the same place form a compact window: a place c
with the bounds l and r up to which its hash stays the smallest. The windows are
the nodes of the Cartesian tree over the hashes; only those wide enough for a
passage are kept, a few per hundred words. Documents that share a passage have
windows with the same smallest shingle, and the windows, laid over each other,
still leave room for the passage.

For these, every document is first compared with the first document that has the same
smallest shingle, so a passage in very many documents gives one pair for each of them.
Pairs that agree under enough hash functions are verified word by word. That leaves
documents that share a passage with each other, but only a phrase of it with the first.
So wherever documents of one smallest shingle are still unconnected, the words around it
are compared among all of them, in blocks, until everything similar is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import mix, shingles
from .storage import bound_batches, saved

HASHES = 4
ENOUGH_HASHES = 2
#: Up to this many surroundings of one key are compared in a task; in very large groups, more.
BLOCK_WINDOWS = 1024
TASK_WINDOWS = 8192
_NONE = np.uint64(2**64 - 1)
_HASHED_BYTES = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_IN_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SALTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def word_codes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the words of each text, in order: A-Z in lower case, words parted by
    ASCII white space. NULL, empty and blank texts have none.

    The hash of a word is a polynomial of its bytes. All words of some texts are hashed
    at once, as differences of one running sum.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):  # a bounded number of bytes at a time
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + _HASHED_BYTES)))
        # A space after every text keeps its last word apart from the next text.
        part = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts.slice(first, last - first), "")), "", " ")
        ends = np.cumsum(pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64))
        data = np.frombuffer(part.buffers()[2], np.uint8, count=int(ends[-1]))
        power = np.full(len(data) + 1, _FACTOR)
        power[0] = 1
        power = np.cumprod(power)
        total = np.append(np.uint64(0), np.cumsum(_BYTE_CODES[data] * power[:-1]))
        edge = np.diff(_IN_WORD[data].astype(np.int8), prepend=np.int8(0))
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # Dividing by the power of its start makes a word's hash the same wherever it stands.
        whole = np.uint64(pow(int(_FACTOR), -len(data), 2**64))
        codes = mix((total[end] - total[start]) * power[len(data) - start] * whole)
        yield from np.split(codes, np.searchsorted(start, ends[:-1]))
        first = last


def least_of_stretches(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash of every stretch of ``width`` places."""
    least, reach = hashes, 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return least


def first_places(hashes: np.ndarray) -> np.ndarray:
    """Whether every hash stands there for the first time. Sorts hashes and places as one
    number, so the lowest bits of a hash do not count."""
    low = np.uint64(2 ** len(hashes).bit_length() - 1)
    placed = np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64))
    new = np.append(True, (placed[1:] ^ placed[:-1]) > low)[:len(hashes)]
    first = np.zeros(len(hashes), bool)
    first[placed[new] & low] = True
    return first


def window_keys(least: np.ndarray, number: int) -> np.ndarray:
    """The keys of smallest hashes under the hash function with this number."""
    return least & ~np.uint64(HASHES - 1) | np.uint64(number)


def stretch_hashes(places: np.ndarray, width: int, shingle_words: int) -> np.ndarray:
    """The hash of every stretch of ``width`` places, from shingles that cover all its words."""
    n = len(places) - width + 1
    total = np.zeros(n, np.uint64)
    for at in (*range(0, width - 1, shingle_words), width - 1):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + places[at:at + n])
    return total


class _Texts:
    """The texts of a batch that are long enough for a passage, laid end to end.

    ``row``, ``start`` and ``end`` tell where each one came from and lies, ``places``
    has the hash of the shingle that starts at every word. The last shingles of a text
    reach into the next one: a stretch counts only if it begins at one of ``starts``.
    """

    def __init__(self, texts: pa.Array, shingle_words: int, width: int):
        least_words = width + shingle_words - 1
        found = [(row, words) for row, words in enumerate(word_codes(texts.cast(pa.string())))
                 if len(words) >= least_words]
        self.row = np.array([row for row, _ in found], np.int64)
        sizes = np.array([len(words) for _, words in found], np.int64)
        self.end = np.cumsum(sizes)
        self.start = self.end - sizes
        self.text = np.repeat(np.arange(len(found)), sizes)
        self.places = shingles(np.concatenate([words for _, words in found]), shingle_words) if found else np.zeros(0, np.uint64)
        self.text = self.text[:len(self.places)]
        at = np.arange(len(self.places))
        self.starts = np.flatnonzero(at + least_words <= self.end[self.text])


def _copies(documents: DataFrame) -> DataFrame:
    """(doc_id, first, copies): for every document the first one with the same text, and
    how many have it. A doc_id with several texts stands alone."""
    one, two = F.xxhash64("text"), F.xxhash64(F.lit("again"), "text")
    several = (F.col("one") != F.col("one_most")) | (F.col("two") != F.col("two_most"))
    own = saved(documents.groupBy("doc_id").agg(
        F.min(one).alias("one"), F.max(one).alias("one_most"), F.min(two).alias("two"), F.max(two).alias("two_most"))
        .select("doc_id", F.when(several, F.xxhash64("doc_id")).otherwise(F.col("one")).alias("one"),
                F.when(several, F.col("doc_id")).otherwise(F.col("two")).alias("two")), "text-hashes")
    firsts = own.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    return own.join(firsts, ["one", "two"]).select("doc_id", "first", "copies")


def _exact(shared: DataFrame, documents: DataFrame, shingle_words: int, width: int) -> DataFrame:
    """(a, b, doc_id, start, end, others): the words of document b that different texts
    repeat exactly, the first of their documents, and how many others have the same stretch.

    Equal stretches have the same smallest shingle under every hash function, so only
    stretches are hashed whose keys are all among those that several texts have.
    """
    schema = pa.schema([("stretch", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()),
                        ("copies", pa.int64())])
    least_words = width + shingle_words - 1

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _Texts(batch.column("text"), shingle_words, width)
            keys = np.unique(batch.column("keys").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            at = texts.starts
            for number, salt in enumerate(_SALTS):
                if not len(at):
                    break
                least = least_of_stretches(mix(texts.places ^ salt), width)[at]
                new = np.append(True, least[1:] != least[:-1])  # neighbours mostly share a key
                at = at[np.isin(window_keys(least[new], number), keys)[np.cumsum(new) - 1]]
            if not len(at):
                continue
            found = stretch_hashes(texts.places, width, shingle_words)[at].view(np.int64)
            text = texts.text[at]
            ids, copies = (batch.column(x).to_numpy(zero_copy_only=False)[texts.row][text] for x in ("doc_id", "copies"))
            yield pa.record_batch([found, ids, (at - texts.start[text]).astype(np.int32), copies], schema=schema)

    of_document = (shared.groupBy("doc_id").agg(F.collect_set("key").alias("keys"), F.max("copies").alias("copies"))
                   .where(F.size(F.array_distinct(F.transform("keys", lambda k: F.pmod(k, F.lit(HASHES))))) == HASHES))
    found = saved(documents.join(of_document, "doc_id").select("doc_id", "text", "keys", "copies")
                  .mapInArrow(stretches, "stretch long, doc_id long, at int, copies long"), "stretches")
    repeated = (found.select("stretch", "doc_id", "copies").distinct().groupBy("stretch")
                .agg(F.min("doc_id").alias("a"), F.count("*").alias("texts"), (F.sum("copies") - 1).alias("others"))
                .where("texts > 1").drop("texts"))
    in_order = F.dense_rank().over(Window.partitionBy("doc_id", "a").orderBy("at"))
    return (found.join(repeated, "stretch").withColumn("run", F.col("at") - in_order)
            .groupBy("a", "doc_id", "run")
            .agg(F.min("at").alias("start"), (F.max("at") + least_words).alias("end"), F.max("others").alias("others"))
            .select("a", F.col("doc_id").alias("b"), "doc_id", "start", "end", "others"))


def compact_windows(hashes: np.ndarray, width: int, starts: np.ndarray | None = None,
                    ends: np.ndarray | None = None) -> np.ndarray:
    """Rows (c, l, r): the Cartesian tree's nodes that span at least ``width`` places.

    Such a node is the smallest of some stretch of ``width`` places, and so are all
    nodes above it. The tree is thus built from these few places alone. ``starts`` and
    ``ends`` tell where several texts lie in ``hashes``; each has a tree of its own.
    """
    starts = np.zeros(1, np.int64) if starts is None else starts
    ends = np.array([len(hashes)]) if ends is None else ends
    stretches = np.maximum(ends - starts - width + 1, 0)
    if not stretches.sum():
        return np.zeros((0, 3), np.int64)
    text = np.repeat(np.arange(len(starts)), stretches)
    at = np.arange(len(text)) + np.repeat(starts - np.cumsum(stretches) + stretches, stretches)
    least = least_of_stretches(hashes, width)[at]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    at, text = at[new], text[new]
    node = at + np.lib.stride_tricks.sliding_window_view(hashes, width)[at].argmin(1)

    found: list[tuple[int, int, int]] = []
    path: list[tuple[int, int, int]] = []  # the open nodes from the root down: place, hash, left end
    start = end = -1
    for c, value, its_start, its_end in zip(*(x.tolist() for x in (node, hashes[node], starts[text], ends[text]))):
        if its_start != start:
            found += [(c, left, end) for c, _, left in path]
            path, start, end = [], its_start, its_end
        left = path[-1][0] + 1 if path else start
        while path and path[-1][1] > value:
            closed, _, left = path.pop()
            found.append((closed, left, c))
        path.append((c, value, left))
    found += [(c, left, end) for c, _, left in path]
    windows = np.array(found, np.int64)
    return windows[hashes[windows[:, 0]] != _NONE]


def _index(documents: DataFrame, shingle_words: int, width: int) -> DataFrame:
    """(key, doc_id, at, left, right): the compact windows of all texts. Keys without a window
    have an empty one, and a row without key has a text's number of words as ``right``."""
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("left", pa.int32()),
                        ("right", pa.int32())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _Texts(batch.column("text"), shingle_words, width)
            if not len(texts.row):
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[texts.row]
            ends = texts.end - shingle_words + 1
            first = first_places(mix(texts.places ^ mix(texts.text.astype(np.uint64))))
            none = np.zeros(len(ids), np.int32)
            yield pa.record_batch([pa.nulls(len(ids), pa.int64()), ids, none, none,
                                   (texts.end - texts.start).astype(np.int32)], schema=schema)
            for number, salt in enumerate(_SALTS):
                every = mix(texts.places ^ salt)
                hashes = np.where(first, every, _NONE)
                windows = compact_windows(hashes, width, texts.start, ends)
                text = texts.text[windows[:, 0]]
                key = window_keys(hashes[windows[:, 0]], number)
                within = (windows - texts.start[text, None]).astype(np.int32)
                yield pa.record_batch([key.view(np.int64), ids[text], *within.T], schema=schema)
                # Stretches whose smallest shingle stands earlier in the text, too, have a key without a window.
                least = least_of_stretches(every, width)[texts.starts]
                again = least != least_of_stretches(hashes, width)[texts.starts]
                key, text = window_keys(least[again], number), texts.text[texts.starts[again]]
                new = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[:len(key)]
                none = np.zeros(new.sum(), np.int32)
                yield pa.record_batch([key[new].view(np.int64), ids[text[new]], none, none, none], schema=schema)

    return documents.mapInArrow(index, "key long, doc_id long, at int, left int, right int")


def _shared_windows(windows: DataFrame) -> DataFrame:
    """The windows whose key several documents have, with the first that has a window, ``a``."""
    first = (windows.groupBy("key").agg(F.min(F.when(F.col("right") > F.col("left"), F.col("doc_id"))).alias("a"),
                                        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last"))
    return windows.join(first.select("key", "a"), "key")


def _candidates(shared: DataFrame, width: int) -> DataFrame:
    """(a, b, shifts): pairs of a document and the first one with the same keys, and
    how far their shared windows are apart."""
    of_first = shared.where("doc_id = a").select(
        "key", F.col("at").alias("a_at"), F.col("left").alias("a_left"), F.col("right").alias("a_right"))
    shift = F.col("a_at") - F.col("at")
    room = (F.least(F.col("right"), F.col("a_right") - shift) - F.greatest(F.col("left"), F.col("a_left") - shift))
    return (shared.where("doc_id != a").join(of_first, "key").where(room >= width)
            .groupBy("a", F.col("doc_id").alias("b"))
            .agg(F.collect_set(shift).alias("shifts"),
                 F.size(F.collect_set(F.pmod("key", F.lit(HASHES)))).alias("hashes"))
            .where(F.col("hashes") >= ENOUGH_HASHES).drop("hashes"))


def common_stretches(a: np.ndarray, b: np.ndarray, shifts: list[int], width: int,
                     percent: int) -> list[tuple[int, int, int, int]]:
    """Stretches of ``b`` that ``a`` repeats: (start in b, end in b, start in a, end in a).

    Places of b are compared with the places of a that lie one of ``shifts`` further
    on. Stretches grow over differing places as long as ``percent`` percent of the
    union of both sides agree.
    """
    shift_at = np.full(len(b), np.iinfo(np.int64).min)
    for shift in sorted(shifts):
        low, high = max(0, -shift), min(len(b), len(a) - shift)
        if low < high:
            same = low + np.flatnonzero(a[low + shift:high + shift] == b[low:high])
            shift_at[same] = shift
    places = np.flatnonzero(shift_at != np.iinfo(np.int64).min)
    if not len(places):
        return []
    cuts = np.flatnonzero((np.diff(places) > 1) | (np.diff(shift_at[places]) != 0)) + 1
    found: list[list[int]] = []  # start, end, start in a, end in a, agreeing places
    for run in np.split(places, cuts):
        start, end, shift = int(run[0]), int(run[-1]) + 1, int(shift_at[run[0]])
        if found:
            last = found[-1]
            same = last[4] + end - start
            union = (end - last[0]) + (end + shift - last[2]) - same
            if start + shift >= last[3] and 100 * same >= percent * union:
                found[-1] = [last[0], end, last[2], end + shift, same]
                continue
        found.append([start, end, start + shift, end + shift, end - start])
    return [tuple(f[:4]) for f in found if f[1] - f[0] >= width]


def connecting_passages(around: list[np.ndarray], group: np.ndarray, component: np.ndarray, width: int,
                        percent: int) -> list[tuple[int, int, list[int]]]:
    """(i, j, shifts): pairs, by position, of one group whose shingles share a passage,
    enough to connect all components that such pairs connect. Texts that are already
    connected are not compared: one side of a pair is outside its group's largest component."""
    sizes = np.array([len(x) for x in around])
    owner = np.repeat(np.arange(len(around)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    of_group = mix(np.concatenate(around) ^ np.repeat(mix(group.astype(np.uint64)), sizes))
    _, shingle, count = np.unique(of_group, return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    enough = np.bincount(owner[shared], minlength=len(around)) * 100 >= width * percent
    shared &= enough[owner]
    owner, shingle, place = owner[shared], shingle[shared], place[shared]
    of_owner = np.searchsorted(owner, np.arange(len(around) + 1))
    by_shingle = np.argsort(shingle, kind="stable")  # the owners of each shingle, one shingle after the other
    having, having_at = owner[by_shingle], place[by_shingle]
    ends = np.cumsum(np.bincount(shingle, minlength=len(count)))
    _, kind, members = np.unique(np.stack([group, component]), axis=1, return_inverse=True, return_counts=True)
    kind = kind.ravel()
    order = np.lexsort((kind, members[kind], group))  # the last of each group is of its largest component
    last = order[np.append(group[order][1:] != group[order][:-1], True)]
    outside = enough & ~np.isin(kind, kind[last])
    joined: dict[int, int] = {}

    def of(name: int) -> int:
        while name in joined:
            name = joined[name]
        return name

    links = []
    for i in np.flatnonzero(outside).tolist():
        mine = shingle[of_owner[i]:of_owner[i + 1]]
        lengths = ends[mine] - np.where(mine > 0, ends[mine - 1], 0)
        found = np.arange(lengths.sum()) + np.repeat(ends[mine] - np.cumsum(lengths), lengths)
        found = found[component[having[found]] != component[i]]
        if not len(found):
            continue
        found = found[np.argsort(having[found], kind="stable")]
        others, at = having[found], having_at[found]
        begin = np.flatnonzero(np.append(True, others[1:] != others[:-1]))
        common = np.diff(np.append(begin, len(others)))
        reach = np.maximum.reduceat(at, begin) - np.minimum.reduceat(at, begin) + 1  # a passage lies within it
        for j in others[begin][(common * 100 >= width * percent) & (reach >= width)].tolist():
            one, other = of(int(component[i])), of(int(component[j]))
            if one == other:
                continue
            _, at_i, at_j = np.intersect1d(around[i], around[j], return_indices=True)
            shifts = np.unique(at_i - at_j).tolist()
            if common_stretches(around[i], around[j], shifts, width, percent):
                joined[max(one, other)] = min(one, other)
                links.append((i, j, shifts))
    return links


def _unconnected(shared: DataFrame, components: DataFrame, documents: DataFrame, shingle_words: int, width: int,
                 percent: int) -> DataFrame:
    """(a, b, shifts): pairs that share a passage around a key whose documents are not
    yet all in one component."""
    around_schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("component", pa.int64()),
                               ("from", pa.int32()), ("around", pa.binary())])
    pair_schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shifts", pa.list_(pa.int32()))])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = word_codes(batch.column("text").cast(pa.string()))
            for doc_id, words, windows in zip(batch.column("doc_id").to_pylist(), texts, batch.column("windows")):
                places, rows = shingles(words, shingle_words), []
                for key, component, at, left, right in zip(*(x.to_pylist() for x in windows.values.flatten())):
                    begin = max(left, at - width + 1)
                    rows.append((key, doc_id, component, begin, places[begin:min(right, at + width)].tobytes()))
                yield pa.record_batch(list(map(list, zip(*rows))), schema=around_schema)

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids, begin = block.column("doc_id").to_pylist(), block.column("from").to_pylist()
        around = [np.frombuffer(x, np.uint64) for x in block.column("around").to_pylist()]
        group, component = (block.column(name).to_numpy() for name in ("group", "component"))
        links = [(i, j, shifts) if ids[i] < ids[j] else (j, i, [-x for x in shifts])
                 for i, j, shifts in connecting_passages(around, group, component, width, percent) if ids[i] != ids[j]]
        return pa.table([[ids[i] for i, _, _ in links], [ids[j] for _, j, _ in links],
                         [[x + begin[i] - begin[j] for x in shifts] for i, j, shifts in links]], schema=pair_schema)

    placed = shared.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    parted = (placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                         F.count("*").alias("n"))
              .where("least < most AND n > 2").select("key"))  # two documents were compared already
    windows = saved(placed.join(parted, "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "component", "at", "left", "right")).alias("windows")), "unconnected-windows")
    # Equal surroundings are an exact passage, whose documents are connected already: one of them is enough.
    around = saved(documents.join(windows, "doc_id").select("doc_id", "text", "windows")
                   .mapInArrow(surroundings, "key long, doc_id long, component long, from int, around binary")
                   .groupBy("key", "around").agg(F.min(F.struct("doc_id", "from", "component")).alias("first"))
                   .select("key", "around", "first.*"), "passage-surroundings")
    tasks = 1 + around.count() // TASK_WINDOWS  # most groups are small, so a task gets many
    n = F.col("n")
    blocks = around.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        "key", F.ceil(F.least(n / BLOCK_WINDOWS, F.sqrt(n / 8))).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("around"), F.col("blocks")).cast("int"), F.col("other")
    pairs = (around.join(blocks, "key")
             .select("*", block.alias("block"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
             .where("blocks = 1 OR other != block")
             .withColumn("group", F.xxhash64("key", F.least("block", other), F.greatest("block", other)))
             .select("group", "doc_id", "component", "from", "around", F.pmod("group", F.lit(tasks)).alias("task"))
             .repartition(tasks, "task").groupBy("task").applyInArrow(compare, "a long, b long, shifts array<int>"))
    return pairs.groupBy("a", "b").agg(F.array_distinct(F.flatten(F.collect_set("shifts"))).alias("shifts"))


def _verify(pairs: DataFrame, documents: DataFrame, shingle_words: int, width: int, percent: int) -> DataFrame:
    """(a, b, doc_id, start, end): the words of both documents that they share.

    Only texts that stand in a pair are moved to it."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()),
                        ("end", pa.int32())])
    more = shingle_words - 1

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            sides = (word_codes(batch.column(name).cast(pa.string())) for name in ("text_a", "text_b"))
            keys = (batch.column(name).to_pylist() for name in ("a", "b", "shifts"))
            for a, b, shifts, words_a, words_b in zip(*keys, *sides):
                for start, end, start_a, end_a in common_stretches(
                        shingles(words_a, shingle_words), shingles(words_b, shingle_words), shifts, width, percent):
                    rows += [(a, b, b, start, end + more), (a, b, a, start_a, end_a + more)]
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    def texts(side: str) -> DataFrame:
        return (documents.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
                .join(pairs.select(side).distinct(), side, "left_semi"))

    return (pairs.join(texts("b"), "b").join(texts("a"), "a")
            .select("a", "b", "shifts", "text_a", "text_b")
            .mapInArrow(verify, "a long, b long, doc_id long, start int, end int"))


def _join_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) after further links between the documents of components."""
    for side in ("a", "b"):
        of_side = components.select(F.col("id").alias(side), F.col("component").alias("of"))
        links = links.join(of_side, side, "left").withColumn(side, F.coalesce("of", side)).drop("of")
    joined = connected_components(links).select(F.col("id").alias("old"), F.col("component").alias("new"))
    both = components.join(joined.withColumnRenamed("old", "component"), "component", "full")
    return both.select(F.coalesce("id", "component").alias("id"), F.coalesce("new", "component").alias("component")).distinct()


def shared_passages(documents: DataFrame, least_words: int = 50, shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(doc_id, component_id, n_links, passages) for every document.

    ``passages`` holds the (start, end) word positions of the stretches of at least
    ``least_words`` words that other documents share, end exclusive, overlapping ones
    merged. Documents linked by passages form a component, named by its smallest
    doc_id. ``n_links`` is the number of other documents that have the document's most
    repeated stretch, or the number of documents it was linked with, if that is more.
    A passage repeated only inside one document is not reported. NULL, empty and
    shorter texts share nothing: they are their own component, without passages. Rows
    without doc_id are left out, and rows that repeat one count as one document.
    """
    bound_batches(documents.sparkSession)
    width = least_words - shingle_words + 1
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    ids = documents.select("doc_id").distinct()
    documents = documents.where("text IS NOT NULL")
    copies = saved(_copies(documents), "text-copies")
    firsts = copies.where("doc_id = first").select("doc_id", "copies")
    index = saved(_index(documents, shingle_words, width), "passage-index")
    repeated = saved(_shared_windows(index.where("key IS NOT NULL")).drop("a").join(firsts, "doc_id"), "repeated-windows")
    shared = saved(_shared_windows(repeated), "passage-windows")
    exact = saved(_exact(shared, documents, shingle_words, width), "exact-passages")
    shared = shared.where("right > left")
    pairs = saved(_candidates(shared, width), "passage-pairs")
    near = saved(_verify(pairs, documents, shingle_words, width, percent), "passages")
    lengths = index.where("key IS NULL").select(F.col("doc_id").alias("first"), F.col("right").alias("words")).distinct()
    copied = copies.where("copies > 1").join(lengths, "first")
    links = exact.select("a", "b").unionByName(near.select("a", "b")).unionByName(
        copied.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))).distinct()
    joined = saved(connected_components(links), "passage-components")
    more_pairs = saved(_unconnected(shared, joined, documents, shingle_words, width, percent), "more-passage-pairs")
    more = saved(_verify(more_pairs, documents, shingle_words, width, percent), "more-passages")
    whole = copied.where("doc_id = first").select(
        F.col("doc_id").alias("a"), F.col("doc_id").alias("b"), "doc_id", F.lit(0).alias("start"), F.col("words").alias("end"),
        (F.col("copies") - 1).alias("others"))
    found = exact.unionByName(whole).unionByName(near.unionByName(more).withColumn("others", F.lit(1).cast("long")))
    joined = _join_components(joined, more.select("a", "b").distinct())
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, p: F.when((F.size(done) > 0) & (F.element_at(done, -1).end >= p.start), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1).start.alias("start"),
                             F.greatest(F.element_at(done, -1).end, p.end).alias("end"))))
        ).otherwise(F.concat(done, F.array(p))))
    other = F.when(F.col("a") != F.col("b"), F.when(F.col("doc_id") == F.col("a"), F.col("b")).otherwise(F.col("a")))
    linked = found.groupBy("doc_id").agg(
        F.greatest(F.count_distinct(other), F.max("others")).alias("n_links"), merged.alias("passages"))
    linked = copies.select("doc_id", "first").join(linked.withColumnRenamed("doc_id", "first"), "first")
    return (ids.join(linked, "doc_id", "left").join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("passages", F.array().cast("array<struct<start:int,end:int>>")).alias("passages")))
