"""Document quality from pairwise preferences.

A Bradley-Terry model gives each document a worth, linear in simple features of
its text, so that for a good and a bad document the chance that the good one is
preferred is the logistic function of the difference in worth. The weights are
fitted on all pairs of a good and a bad document. A quantile of the worth, taken at the
share of bad documents among the labelled ones, separates accepted texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import bound_batches, held_out, saved

#: Steps in which the worth of documents is told apart while fitting, and how many of them make one unit.
WORTH_STEPS = 1024
STEPS_PER_UNIT = 16
ACCEPT_SCORE = 0.7

_CLASSES = np.full(256, 0)
_CLASSES[[*range(65, 91)]] = 1
_CLASSES[[*range(97, 123), *range(128, 256)]] = 2
_CLASSES[[*range(48, 58)]] = 3
_CLASSES[[ord(c) for c in " \t\n\r"]] = 4
_CLASSES[[ord(c) for c in ".,;:'\"?-()"]] = 5


def text_features(text: str | None) -> list[float]:
    """Shares of character kinds, word lengths and repetition of one text."""
    raw = (text or "").encode("utf-8", "replace")
    other, upper, lower, digits, _, marks = np.bincount(
        _CLASSES[np.frombuffer(raw, np.uint8)], minlength=6).tolist()
    letters, printed = max(1, upper + lower), max(1, other + upper + lower + digits + marks)
    words = raw.split()
    n = max(1, len(words))
    counts = Counter(words)
    again = sum(map(bytes.__eq__, words, words[1:]))
    return [
        upper / letters,
        float(upper > 0.5 * letters),
        other / printed,
        digits / printed,
        marks / printed,
        again / n,
        float(again > 0.2 * n),
        max(counts.values(), default=0) / n,
        len(counts) / n,
        np.log1p(len(raw) / n),
        np.log1p(len(words)),
    ]


FEATURES = len(text_features(""))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _steps_of_worth(rows: DataFrame, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Good and bad documents by steps of worth, each step as its number of documents,
    their summed features and the summed products of these."""
    def total(step: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        filled, step = np.unique(step, return_inverse=True)
        sums = np.stack([np.bincount(step, column, len(filled)) for column in values.T], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(list(sums), pa.list_(pa.float64()))], ["step", "sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (_matrix(batch.column("features")) - centre) / spread
            step = np.clip(np.floor(x @ weights * STEPS_PER_UNIT) + WORTH_STEPS // 2, 0, WORTH_STEPS - 1).astype(int)
            step += WORTH_STEPS * batch.column("good").to_numpy(zero_copy_only=False).astype(int)
            yield total(step, np.hstack([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None]).reshape(len(x), -1)]))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                step, sums = batch.column("step").to_numpy(), _matrix(batch.column("sums"))
                if found is not None:
                    step = np.concatenate([found.column("step").to_numpy(), step])
                    sums = np.vstack([_matrix(found.column("sums")), sums])
                found = total(step, sums)
        if found is not None:
            yield found

    schema = "step long, sums array<double>"
    found = (rows.mapInArrow(add_up, schema).mapInArrow(join_up, schema)
             .repartition("step").mapInArrow(join_up, schema).orderBy("step").collect())
    return [np.array([r.sums for r in found if (r.step >= WORTH_STEPS) == good]) for good in (True, False)]


def fit_preferences(rows: DataFrame, ridge: float = 1e-3, steps: int = 30) -> dict | None:
    """Bradley-Terry weights from the preference of every good document over every bad
    one, by Newton steps on the logistic loss. ``rows`` holds ``good`` and ``features``.

    The chance of a preference depends on the worth of both documents alone. So pairs
    are not listed: documents are added up by small steps of worth, and the steps are
    compared. Returns None unless there are both good and bad documents.
    """
    x = [F.col("features")[i] for i in range(FEATURES)]
    total = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    n_good, n_bad = total[:2]
    if not n_good or not n_bad:
        return None
    centre, spread = np.array(total[2:2 + FEATURES]), np.array(total[2 + FEATURES:]) + 1e-9
    weights = np.zeros(FEATURES)
    for _ in range(steps):
        (n, better, better2), (m, worse, worse2) = (
            (s[:, 0], s[:, 1:1 + FEATURES], s[:, 1 + FEATURES:]) for s in _steps_of_worth(rows, centre, spread, weights))
        lead = (better @ weights / n)[:, None] - worse @ weights / m
        p = 1 / (1 + np.exp(np.clip(lead, -40, 40)))  # chance of the wrong order
        h = p * (1 - p)
        u, v = h @ m, n @ h
        products = (u @ better2 + v @ worse2).reshape(FEATURES, FEATURES)
        within = products - (better.T * (u / n)) @ better - (worse.T * (v / m)) @ worse  # spread inside the steps
        slope = ((p @ m) @ better - (n @ p) @ worse - within @ weights) / (n_good * n_bad) - ridge * weights
        crossed = better.T @ h @ worse
        step = np.linalg.solve((products - crossed - crossed.T) / (n_good * n_bad) + ridge * np.eye(FEATURES), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    weights /= spread
    worth = F.pandas_udf(lambda features: pd.Series((np.stack(features) - centre) @ weights), "double")("features")
    # The worth between the last document that the share of bad ones leaves out and the next.
    n = n_good + n_bad
    below, above = rows.agg(F.percentile_approx(worth, [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 1_000_000)).first()[0]
    return {"centre": centre, "weights": weights, "cut": above - (above - below) * n_bad / n}


def train(documents: DataFrame, labels: DataFrame) -> dict | None:
    """Fit on all labelled documents outside the held-out fold.

    Returns None if the labels do not show both a good and a bad document.
    """
    bound_batches(documents.sparkSession)
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", (F.col("quality") == 1).alias("good"))
    describe = F.pandas_udf(lambda text: text.map(text_features), "array<double>")
    # Texts are described before the join, which then moves only their features.
    described = documents.select("doc_id", describe("text").alias("features"))
    return fit_preferences(saved(described.join(known, "doc_id").select("good", "features"), "labelled-features"))


def quality_score(model: dict | None, text: str = "text") -> Column:
    """A score from 0 to 1 for any text, NULL and empty ones included; texts at
    the accepting quantile get ``ACCEPT_SCORE``. Without a model all texts get it."""
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(ACCEPT_SCORE, index=texts.index, dtype=float)
        x = np.array([text_features(t) for t in texts], float).reshape(-1, FEATURES)
        margin = (x - model["centre"]) @ model["weights"] - model["cut"]
        return pd.Series(1 / (1 + (1 / ACCEPT_SCORE - 1) * np.exp(np.clip(-margin, -40, 40))), index=texts.index)

    return F.pandas_udf(score, "double")(F.col(text))
