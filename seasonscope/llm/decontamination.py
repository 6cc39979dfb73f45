"""Finding benchmark passages in a training corpus.

Texts are compared as sequences of normalised words: A-Z in lower case, anything
but digits, letters and non-ASCII characters separates words. A benchmark item
gives every window of ten consecutive words, or one shorter window if it has
fewer. A document word is hit if it lies in an occurrence of any window.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

WINDOW_WORDS = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows sent to every executor at once; a larger benchmark is searched in blocks of this size.
BROADCAST_BYTES = 32 * 1024 * 1024


def normalised_words(text: str) -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: (window, items, anchor, anchor_at).

    The anchor is the window's longest word, the one a text least often shares
    by chance; the search looks it up before it compares a whole window. Items
    without words give no window. A NULL item id is not listed in ``items``.
    """
    words = benchmark.select("item_id", normalised_words("text").alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    windows = words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window_words))).alias("window"))
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w), w, i.alias("at"))))
    return (windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
            .withColumn("longest", longest)
            .select("window", "items", F.element_at("window", F.col("longest.at") + 1).alias("anchor"),
                    F.col("longest.at").alias("anchor_at")))


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row per doc_id: n_words, the hit word ranges ``hits`` (start and end,
    end exclusive, in word positions), n_hit and the sorted ids of the ``items``.

    Documents without words, with NULL or empty text, have no hits. Rows that
    repeat a doc_id are reported together, under the longest one's word count;
    rows without doc_id are one such group. Other columns are ignored.
    """
    windows = saved(benchmark_windows(benchmark, window_words), "benchmark-windows")
    size = windows.agg(F.sum(F.octet_length(F.concat_ws(" ", "window")) + 200)).first()[0] or 0
    blocks = 1 + size // broadcast_bytes
    # A text ends in one empty word. This window finds it, so that every document keeps a row.
    end_mark = documents.sparkSession.range(1).select(
        F.array(F.lit("")).alias("window"), F.array().cast(windows.schema["items"].dataType).alias("items"),
        F.lit("").alias("anchor"), F.lit(0).alias("anchor_at"))
    texts = documents.select("doc_id", F.array_append(normalised_words("text"), "").alias("words"))
    placed = texts.select("doc_id", "words", F.posexplode("words").alias("at", "word"))

    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).unionByName(end_mark)
        start = F.col("at") - F.col("anchor_at")
        matches = (placed.join(F.broadcast(part), F.col("word") == F.col("anchor"))
                   .where((start >= 0)
                          & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")))
                   .select("doc_id", start.alias("start"), (start + F.size("window")).alias("end"), "word", "items"))
        found = matches if found is None else found.unionByName(matches)

    hit = F.col("word") != ""
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda acc, h: F.struct(
            (acc.words + F.greatest(F.lit(0), h.end - F.greatest(h.start, acc.until))).alias("words"),
            F.greatest(acc.until, h.end).alias("until")),
        lambda acc: acc.words)
    return (found.groupBy("doc_id")
            .agg(F.max(F.when(~hit, F.col("start"))).cast("long").alias("n_words"),
                 F.sort_array(F.collect_set(F.when(hit, F.struct("start", "end")))).alias("hits"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .withColumn("n_hit", covered.cast("long")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hit = contamination(documents, benchmark, window_words).where("n_hit > 0").select("doc_id")
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")
