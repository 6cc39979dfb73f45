"""Fill-in-the-middle documents: a text cut at two line ends and put in a new order.

A text is read once, block by block, counting lines and code points. The counts of
all blocks are kept in a Fenwick tree: entry i holds the sum over as many blocks up
to block i as the lowest bit of i says. Walking down its powers of two leads to the
block in which a given line ends; only that block is then searched for the place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import bound_batches

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = "<[PSM]>"
CUTS = pa.struct([("n", pa.int64()), ("first", pa.int64()), ("second", pa.int64())])


class LineIndex:
    """Where the lines of a UTF-8 text end. The last line may lack its line break."""

    def __init__(self, text: np.ndarray, block_bytes: int = BLOCK_BYTES):
        self.text, self.block_bytes = text, block_bytes
        counts = np.zeros((len(text) // block_bytes + 2, 2), np.int64)
        if len(text):
            starts = np.arange(0, len(text), block_bytes)
            for column, found in enumerate((text == 10, (text & 0xC0) != 0x80)):
                counts[1:len(starts) + 1, column] = np.add.reduceat(found, starts, dtype=np.int64)
        before = np.cumsum(counts, axis=0)
        self.breaks, self.code_points = before[-1].tolist()
        self.lines = self.breaks + bool(len(text) and text[-1] != 10)
        at = np.arange(len(before))
        self.tree = before - before[at - (at & -at)]

    def end_of(self, line: int) -> int:
        """The number of code points in the first ``line`` lines."""
        if line > self.breaks:
            return self.code_points
        block, code_points = 0, 0
        for step in (1 << bit for bit in reversed(range(len(self.tree).bit_length()))):
            if block + step < len(self.tree) and self.tree[block + step, 0] < line:
                block += step
                line -= int(self.tree[block, 0])
                code_points += int(self.tree[block, 1])
        if not line:
            return 0
        part = self.text[block * self.block_bytes:(block + 1) * self.block_bytes]
        end = np.flatnonzero(part == 10)[line - 1] + 1
        return code_points + int(np.count_nonzero((part[:end] & 0xC0) != 0x80))


def line_cuts(texts: pa.Array, draw: pa.Array, other_draw: pa.Array) -> pa.Array:
    """The lines of each text, and the code points before its two cuts."""
    rows = []
    for text, *draws in zip(texts, draw.to_pylist(), other_draw.to_pylist()):
        index = LineIndex(np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8))
        first, second = sorted(d % (index.lines + 1) for d in draws)
        rows.append({"n": index.lines, "first": index.end_of(first), "second": index.end_of(second)})
    return pa.array(rows, CUTS)


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every document.

    The text is cut after two of its ``n`` lines, drawn from a hash of ``seed`` and
    doc_id, so the same document always gets the same form. The form is

    * ``psm``: prefix, suffix, middle, each behind its marker;
    * ``spm``, for ``suffix_first_percent`` of the documents: suffix, prefix, middle;
    * ``plain``, the text itself: for empty and NULL texts, texts that hold a marker,
      and all but ``percent`` of the documents. Its part lengths are NULL.

    Repeated rows each give a row. Rows without doc_id share one draw. Other columns
    are ignored.
    """
    bound_batches(documents.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")

    cuts = F.arrow_udf(line_cuts, "n long, first long, second long")
    text, first, second = F.col("text"), F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    plain = (text == "") | text.rlike(_MARKER) | (draw(3) % 100 >= percent)
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.char_length(text))
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("cuts", cuts("text", draw(1), draw(2)))
            .withColumn("form", F.when(plain, "plain").when(draw(4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
            .select("doc_id", "cuts.n", "form",
                    F.when(F.col("form") != "plain", F.col("cuts.first")).alias("prefix_chars"),
                    F.when(F.col("form") != "plain", F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
                    F.when(F.col("form") == "plain", text)
                    .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
                    .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
                    .alias("output")))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text from which ``fill_in_middle`` made an output of this form."""
    parts = F.split(output, _MARKER)  # nothing, then the two outer parts and the middle
    outer = F.when(F.col(form) == "psm", F.array(parts[1], parts[3], parts[2])).otherwise(
        F.array(parts[2], parts[3], parts[1]))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat_ws("", outer))
