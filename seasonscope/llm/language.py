"""Language identification, words first.

A known word scores by its frequency in each language. An unseen word falls back
to its character sequences, the longest length at which any of them is known.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import held_out, sample_each

#: Documents used for training.
TRAINING_ROWS = 20_000
#: Documents used of each language, even if its share of the training documents is smaller.
LANGUAGE_ROWS = 2_000
#: Most frequent words, and character sequences of each length, kept per language.
VOCABULARY = 20_000
LONGEST = 5
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def sequences(word: str, length: int) -> list[str]:
    """Character sequences of a word between blanks; single letters without them."""
    padded = word if length == 1 else f" {word} "
    return [padded[i:i + length] for i in range(len(padded) - length + 1)]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: Counter = Counter()
        for lang, text in zip(batch["lang"], batch["text"]):
            for word, n in Counter(text_words(text)).items():
                found[lang, 0, word] += n
                for length in range(1, LONGEST + 1):
                    for part in sequences(word, length):
                        found[lang, length, part] += n
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "length", "term", "n"])


def train(documents: DataFrame, rows: int = TRAINING_ROWS) -> dict:
    """Log frequencies of words (length 0) and character sequences by language,
    from about ``rows`` documents with a language outside the held-out fold, and more
    of rare languages: about ``LANGUAGE_ROWS`` of each, or all it has."""
    known = documents.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "lang", "text")
    rank = F.row_number().over(Window.partitionBy("lang", "length").orderBy(F.desc("n"), "term"))
    counts = (sample_each(known, "doc_id", "lang", rows, LANGUAGE_ROWS)
              .mapInPandas(_count, "lang string, length int, term string, n long")
              .groupBy("lang", "length", "term").agg(F.sum("n").alias("n"))
              .withColumn("rank", rank).where(F.col("rank") <= VOCABULARY)
              .select("lang", "length", "term", "n").toPandas())
    languages = sorted(counts["lang"].unique())
    tables: list[dict[str, np.ndarray]] = []
    for length in range(LONGEST + 1):
        wide = (counts[counts["length"] == length]
                .pivot(index="term", columns="lang", values="n").reindex(columns=languages).fillna(0.0) + 0.5)
        tables.append(dict(zip(wide.index, np.log(wide / wide.sum()).to_numpy())))
    return {"languages": languages, "tables": tables}


class _Scorer:
    """Sums word scores; remembers the scores of words it has seen."""

    LIMIT = 500_000

    def __init__(self, model: dict):
        self.languages, self.tables = model["languages"], model["tables"]
        self.known: dict[str, int] = {}
        self.scores = np.zeros((self.LIMIT, len(self.languages)))

    def word(self, word: str) -> np.ndarray:
        if (score := self.tables[0].get(word)) is not None:
            return score
        for length in range(LONGEST, 0, -1):
            table = self.tables[length]
            if found := [table[part] for part in sequences(word, length) if part in table]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        words = text_words(text)
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for first in range(0, len(words), 100_000):
            part = words[first:first + 100_000]
            new = {w for w in part if w not in self.known}
            if len(self.known) + len(new) > self.LIMIT:
                self.known.clear()
                new = set(part)
            for word in new:
                self.scores[len(self.known)] = self.word(word)
                self.known[word] = len(self.known)
            total += self.scores[[self.known[w] for w in part]].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], 1 / math.fsum(np.exp(total - total[best]))


def language(model: dict, text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1). NULL texts and texts
    without a letter get ``und`` and 0; equal scores go to the first language."""
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(model)
        for texts in batches:
            yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang_pred", "score"])

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(predict, "lang_pred string, score double")(F.col(text))
