"""Finding personal data with exact patterns and boosted trees.

Exact rules select spans that are certain: well-formed e-mail addresses, IP and
phone numbers, and card numbers with a valid check digit. Wider generators propose
everything that looks similar. Boosted trees learn, from how a candidate is written
and what surrounds it, how likely a candidate is one of the certain ones, which are also
shown in forms that the exact rules do not cover. For each kind, a threshold is set by
held-back examples, and likelier candidates are selected too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import bound_batches, saved

KINDS = ("email", "ip", "card", "phone")
#: A candidate is selected if it is at least this close to the average true one.
CLOSE = 0.9
#: Where fewer of the like are known examples, no further candidates are selected.
LEAST_KNOWN = 0.5
SPANS = "array<struct<kind:string,start:int,end:int,exact:boolean>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_SPELLED = re.compile(r"[\w.+-]{1,64} ?[\[(](?:at|@)[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(](?:dot|\.)[\])]) ?[\w-]{1,63}){1,8}")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def _emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, 0, found.end()
        floor = found.end() if found else at + 1
        at = text.find("@", floor)


def _ips(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        parts = list(_DIGITS.finditer(text, run.start(), run.end()))
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            if all(len(p := m[0].lstrip("0")) <= 3 and int(p or 0) <= 255 for m in four):
                yield four[0].start(), 1, four[3].end()


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def exact_spans(text: str) -> list[Span]:
    """Spans that satisfy the exact rules, leftmost first and disjoint within a
    kind; a match that fails its check is dropped and not tried again."""
    spans = [*_emails(text), *_ips(text)]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if 14 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d)]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def candidates(text: str) -> list[Span]:
    """Everything that resembles personal data; candidates may overlap. A number with a
    wrong check digit is no card, however it is written."""
    spans = [*_emails(text)]
    if any(mark in text for mark in ("(at", "[at", "(@", "[@")):
        spans += [(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)]
    for m in _NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if m[0].count(".") == 3 and n <= 12:
            spans.append((m.start(), 1, m.end()))
        if 13 <= n <= 19 and _passes_luhn(_digits(m[0])):
            spans.append((m.start(), 2, m.end()))
        if 9 <= n <= 15:
            spans.append((m.start(), 3, m.end()))
    return spans


def span_features(text: str, span: Span) -> list[float]:
    """How a candidate is written and what stands around it. What the exact rules
    test (plus sign, part values) is left out."""
    start, kind, end = span
    body, before, after = text[start:end].lstrip("+"), text[max(0, start - 24):start], text[end:end + 24]
    groups = [len(g) for g in _DIGITS.findall(body)] or [0]
    cue = before.split()[-1] if before.split() else ""
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        float(len(body)), float(sum(groups)), float(len(groups)), float(max(groups)), float(groups[0]), float(groups[-1]),
        float(body.count(" ")), float(body.count("-")), float(body.count(".")), float("(" in body),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), float(before[-1:] in "\"'=:"),
        float(cue[-1:] in ":="), float(len(cue)), float(cue.isupper()),
        float(sum(map(str.isdigit, before + after))), float(sum(map(str.isspace, before + after))),
    ]


def _flat(node) -> float | tuple:
    """A fitted tree as nested (feature, threshold, left, right)."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _flat(node.leftChild()), _flat(node.rightChild())


def _margin(trees: list, weights: list[float], x: list[float]) -> float:
    total = 0.0
    for tree, weight in zip(trees, weights):
        while isinstance(tree, tuple):
            tree = tree[2] if x[tree[0]] <= tree[1] else tree[3]
        total += weight * tree
    return total


def other_forms(text: str) -> tuple[str, set[Span]]:
    """The text with its phone numbers written without a plus sign and its e-mail
    addresses spelled out, and where these then stand."""
    parts, spans, done, length = [], set(), 0, 0
    for start, kind, end in exact_spans(text):
        if kind not in (0, 3) or start < done:
            continue
        if kind == 3:
            body = text[start + 1:end]
        else:
            name, _, host = text[start:end].partition("@")
            body = f"{name} (at) {host.replace('.', ' (dot) ')}"
        parts += [text[done:start], body]
        length += start - done
        spans.add((length, kind, length + len(body)))
        length, done = length + len(body), end
    return "".join([*parts, text[done:]]), spans


def train(documents: DataFrame) -> dict | None:
    """Boosted trees and a threshold per kind from all documents.

    Known examples are the exact spans, also written in other forms. Every other
    candidate may or may not be personal data, so the trees learn how likely a
    candidate is a known example. Held-back known examples show how high that is for
    true ones: candidates that come close are selected, provided that known examples
    are not rare among their like. Returns None if there are no examples or nothing
    else, or if they cannot be told apart: then only the exact rules apply. Repeated
    rows count again, and columns other than doc_id and text are ignored.
    """
    bound_batches(documents.sparkSession)

    def propose(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> list:
            exact = set(exact_spans(text or ""))
            found = [[float(s in exact), *span_features(text, s)] for s in candidates(text or "")]
            if exact:
                changed, spans = other_forms(text)
                found += [[1.0, *span_features(changed, s)] for s in spans.intersection(candidates(changed))]
            return found
        return texts.map(of)

    proposed = documents.where("text IS NOT NULL").select("doc_id", F.posexplode(F.pandas_udf(propose, "array<array<double>>")("text")))
    rated = saved(proposed.select(
        F.col("col")[0].alias("label"), F.slice("col", 2, 1000).alias("x"),
        (F.pmod(F.xxhash64("doc_id", "pos"), F.lit(4)) == 0).alias("held_back")), "span-candidates")
    rated = rated.withColumn("features", array_to_vector("x"))
    if rated.where("NOT held_back").agg(F.count_distinct("label")).first()[0] < 2:
        return None
    model = GBTClassifier(labelCol="label", maxIter=10, maxDepth=3, maxBins=16, seed=1).fit(rated.where("NOT held_back"))
    kind = F.array_position(F.slice("x", 1, len(KINDS)), F.lit(1.0)).cast("int") - 1
    true_ones = (model.transform(rated.where("held_back AND label = 1")).groupBy(kind.alias("kind"))
                 .agg(F.avg(vector_to_array("probability")[1]).alias("chance")).collect())
    thresholds = {}
    for row in true_ones:
        if row.chance >= LEAST_KNOWN:
            chance = CLOSE * row.chance
            thresholds[row.kind] = math.log(chance / (1 - chance)) / 2  # as the sum of the trees
    if not thresholds:
        return None
    return {"trees": [_flat(tree._java_obj.rootNode()) for tree in model.trees], "weights": list(model.treeWeights),
            "thresholds": thresholds}


def select_spans(model: dict | None, text: str | None) -> list[dict]:
    """The exact spans, and further candidates above their threshold that do not
    overlap a span chosen before, likelier ones first."""
    text = text or ""
    exact = exact_spans(text)
    chosen = [(span, True) for span in exact]
    if model is not None:
        rated = []
        for span in set(candidates(text)).difference(exact):
            if span[1] in model["thresholds"]:
                margin = _margin(model["trees"], model["weights"], span_features(text, span))
                if margin >= model["thresholds"][span[1]]:
                    rated.append((-margin, span))
        for _, span in sorted(rated):
            if all(span[2] <= other[0] or other[2] <= span[0] for other, _ in chosen):
                chosen.append((span, False))
    return [{"kind": KINDS[kind], "start": start, "end": end, "exact": is_exact}
            for (start, kind, end), is_exact in sorted(chosen)]


def personal_spans(model: dict | None, text: str = "text") -> Column:
    """An array of (kind, start, end, exact) in text order, in code points, end
    exclusive. NULL and empty texts have none."""
    return F.pandas_udf(lambda texts: texts.map(lambda t: select_spans(model, t)), SPANS)(F.col(text))


def redacted(model: dict | None, text: str = "text") -> Column:
    """The text with each span replaced by its kind, as in ``[EMAIL]``. NULL stays NULL."""
    def redact(value: str | None) -> str | None:
        if value is None:
            return None
        parts, done = [], 0
        for span in select_spans(model, value):
            if span["end"] > done:
                parts += [value[done:span["start"]], f"[{span['kind'].upper()}]"]
                done = span["end"]
        return "".join([*parts, value[done:]])

    return F.pandas_udf(lambda texts: texts.map(redact), "string")(F.col(text))
