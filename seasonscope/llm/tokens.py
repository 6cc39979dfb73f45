"""Token ids of whole texts, fast enough for a corpus.

A tokenizer works on the pieces between blanks one by one, and most pieces of a
corpus are words seen before. Each worker process therefore asks the tokenizer
for new pieces only and joins the ids of known ones. The ids are those the
tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Two blanks in a row; a tokenizer that keeps blanks groups them by what follows.
_BLANKS = r"[\s\v\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2}"
_MARK = "\ue000"
#: Text encoded at once. Less takes a little more time and up to 100 MB less memory.
TEXT_BYTES = 8_000_000


class TextEncoder:
    LONGEST = 64
    #: New pieces handed to the tokenizer at once; its results take about a kilobyte each.
    AT_ONCE = 10_000

    def __init__(self, path: str, remembered: int):
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.keeps_blanks = self._ids(["a b"])[0] != b"".join(self._ids(["a", "b"]))
        self.keeps_case = self._ids(["A b"]) != self._ids(["a b"])
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Pieces that the tokenizer treats independently of each other."""
        if not self.keeps_blanks:
            if not self.keeps_case:
                texts = pc.ascii_lower(texts)
                # A single mark at the end of a word is a piece of its own. The lower case of U+0130
                # ends in a combining dot, which is no letter and joins the mark.
                texts = pc.replace_substring_regex(texts, r"([^\PL\x{130}])([,.])([ \n])", r"\1 \2\3")
            return pc.ascii_split_whitespace(texts)
        if pc.any(pc.match_substring(texts, _MARK)).as_py():
            return pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        marked = pc.replace_substring(texts, " ", _MARK + " ")
        texts = pc.if_else(pc.match_substring_regex(texts, _BLANKS), texts, marked)
        # A word ends before a comma or full stop, and a single line break after those stands alone.
        texts = pc.replace_substring_regex(texts, r"(\pL)([,.])", rf"\1{_MARK}\2")
        texts = pc.replace_substring_regex(texts, r"([,.]\n)(\pL)", rf"\1{_MARK}\2")
        return pc.split_pattern(texts, _MARK)

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        for first in range(0, len(new), self.AT_ONCE):
            part = new[first:first + self.AT_ONCE]
            for i, ids in zip(part, self._ids([pieces[i] for i in part])):
                found[i] = ids
                if len(pieces[i]) <= self.LONGEST and len(self.known) < self.remembered:  # frequent words come first
                    self.known[pieces[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text ends; NULL is empty."""
        pieces = self._pieces(pc.fill_null(texts, ""))
        distinct = pieces.flatten().dictionary_encode()
        index = distinct.indices.to_numpy(zero_copy_only=False)
        ids = self._lookup(distinct.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, starts = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        lengths = sizes[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        take = np.arange(ends[-1]) + np.repeat(starts[index] - ends[:-1], lengths)
        return pool[take], ends[np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))]


@lru_cache(maxsize=2)
def text_encoder(path: str, remembered: int) -> TextEncoder:
    """One encoder per worker process, shared by its tasks. It uses one thread, as tasks do."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path, remembered)


def encode_documents(batch: pa.RecordBatch, path: str, end_id: int,
                     remembered: int = 300_000, text_bytes: int = TEXT_BYTES) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids with the end id) of each row of a (doc_id, text) batch.

    A worker remembers the ids of up to ``remembered`` pieces, at about 160 bytes each.
    """
    texts, keys = batch.column("text").cast(pa.string()), batch.column("doc_id").to_pylist()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(keys):  # a few megabytes of text at a time
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + text_bytes)))
        ids, ends = text_encoder(path, remembered).encode(texts.slice(first, last - first))
        start = 0
        for key, end in zip(keys[first:last], ends.tolist()):
            yield key, np.append(ids[start:end], np.uint32(end_id))
            start = end
        first = last
