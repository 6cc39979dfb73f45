"""SentencePiece ids of whole texts, with the bytes of the text behind every piece.

Characters are first normalised by the model's own character map, always taking the
longest entry that fits, while the source of every resulting character is noted.
The model then splits the normalised text, and the notes lead from each piece back
to its span in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from .storage import bound_batches

BLANK = "▁"  # stands for a blank in pieces
_ROWS = 256


def character_map(path: str) -> dict[str, str]:
    """What the model replaces by what before it splits a text."""
    try:
        return dict(SentencePieceNormalizer(model_file=path).decompile())
    except RuntimeError:  # the library's answer for a model without a map
        return {}


class PieceEncoder:
    """Pieces of a text as the library gives them. A model whose own symbols must not
    be normalised, or that puts blanks behind words, is not supported."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        self.map = character_map(path)
        self.sizes = sorted({len(source) for source in self.map}, reverse=True)
        self.start = self.library.normalize("a")[:-1]
        self.joins_blanks = BLANK * 2 not in self.library.normalize("a  b")
        # The same model for normalised text: settings that follow a serialised model replace its own.
        as_is = SentencePieceNormalizer(rule_name="identity", add_dummy_prefix=False,
                                        remove_extra_whitespaces=False).serialized_normalizer_spec()
        with open(path, "rb") as file:
            self.splitter = SentencePieceProcessor(model_proto=file.read() + b"\x1a" + bytes([len(as_is)]) + as_is)
        pieces = range(self.library.vocab_size())
        self.lengths = np.array([1 if self.library.is_byte(i) else len(self.library.id_to_piece(i)) for i in pieces])
        # Bytes that go on with a character, which has one piece per byte if the model does not know it.
        self.goes_on = np.array([self.library.is_byte(i) and 0x80 <= int(self.library.id_to_piece(i)[1:-1], 16) < 0xC0
                                 for i in pieces])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters and its end the
        character of ``text`` from which it comes."""
        source = np.arange(len(text) + 1)
        if self.map:
            parts, starts, at = [], [], 0
            while at < len(text):
                size = next((n for n in self.sizes if text[at:at + n] in self.map), 0)
                part = self.map[text[at:at + size]] if size else text[at]
                parts.append(part)
                starts += [at] * len(part)
                at += size or 1
            text, source = "".join(parts), np.array([*starts, len(text)])
        if self.joins_blanks:
            blank = np.array([c == " " for c in f" {text}"])
            kept = np.flatnonzero(~(blank[1:] & blank[:-1]))
            text = "".join(text[i] for i in kept)
            source = np.append(source[kept], source[-1])
            text = text.rstrip(f" {BLANK}")
            source = source[:len(text) + 1]
        if text:
            text, source = self.start + text, np.concatenate([source[:1].repeat(len(self.start)), source])
        return text.replace(" ", BLANK), source

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the text's pieces, and the bytes of the text at which they begin,
        followed by that at which the last one ends."""
        normal, source = self.normalise(text)
        ids = np.asarray(self.splitter.encode(normal, return_type="numpy"), np.int32)
        if (ids == self.library.unk_id()).any():  # unknown characters in a row are one piece
            ends = [end for _, end in self.splitter.encode(normal, return_type="offset_mapping")["offsets"]]
        else:
            lengths = self.lengths[ids]
            lengths[:-1][self.goes_on[ids[1:]]] = 0
            ends = np.cumsum(lengths)
        data = np.frombuffer(text.encode(), np.uint8)
        byte_of = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        return ids, byte_of[source[np.concatenate([[0], ends]).astype(np.int64)]]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, shared by its tasks."""
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, model_path: str, ends: bool = True) -> DataFrame:
    """(doc_id, ids, starts, decoded) for every document: the ids of its pieces, the
    bytes of the UTF-8 text at which they begin, and the text that the ids decode to.

    A piece reaches to the start of the next one. With ``ends``, the model's end id
    follows; it begins where the text ends. NULL is treated as an empty text, which
    has no other piece. Repeated rows each give a row; other columns are ignored.
    ``model_path`` must exist on every executor.
    """
    bound_batches(documents.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())),
                        ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        last = [encoder.library.eos_id()] * ends
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                ids, starts, texts = [], [], []
                for text in part.column("text"):
                    found, places = encoder.encode(text.as_py() or "")
                    ids.append(np.append(found, last).astype(np.int32))
                    starts.append(places[:len(ids[-1])].astype(np.int32))
                    texts.append(encoder.library.decode(ids[-1].tolist()))
                yield pa.record_batch([part.column("doc_id"), pa.array(ids, schema.field("ids").type),
                                       pa.array(starts, schema.field("starts").type), texts], schema=schema)

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, decoded string"))


def decoded(model_path: str, ids: str = "ids") -> Column:
    """The text of a column of saved ids; NULL stays NULL."""
    def decode(batch: pa.Array) -> pa.Array:
        library = piece_encoder(model_path).library
        return pa.array((library.decode(row.as_py()) if row.is_valid else None for row in batch), pa.string())

    return F.arrow_udf(decode, "string")(F.col(ids))
