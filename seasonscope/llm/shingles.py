"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_TEXT_BYTES = 8_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that any of their bits can serve as a hash."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the words of each text, in order: A-Z in lower case, words parted
    by ASCII white space. NULL, empty and blank texts have none."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):  # a few megabytes of text at a time
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + _TEXT_BYTES)))
        part = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.slice(first, last - first), "")))
        words = pc.ascii_split_whitespace(part)
        distinct = words.flatten().dictionary_encode()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.dictionary.to_pylist()), np.uint64,
                             len(distinct.dictionary))[distinct.indices.to_numpy(zero_copy_only=False)]
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)).tolist()
        start = 0
        for end, size in zip(ends, pc.binary_length(part).to_pylist()):
            yield hashes[start:end] if size else hashes[:0]
            start = end
        first = last


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, or of all words if there are fewer."""
    if not len(words):
        return words
    length = min(length, len(words))
    n = len(words) - length + 1
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return total
