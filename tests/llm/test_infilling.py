"""Fill-in-the-middle documents against plain Python. All texts are made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from seasonscope.llm.fill_in_middle import LineIndex, fill_in_middle, restored


@pytest.mark.parametrize("block_bytes", [4, 7, 4096])
def test_line_ends_in_every_block(block_bytes):
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices(["\n", "a", "é", "日本", "😀", "long words "], k=rng.randint(0, 40)))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        index = LineIndex(np.frombuffer(text.encode(), np.uint8), block_bytes)
        assert index.lines == len(lines)
        assert [index.end_of(i) for i in range(len(lines) + 1)] == [len("".join(lines[:i])) for i in range(len(lines) + 1)]


def test_forms_and_round_trip(spark):
    rng = random.Random(4)
    texts = {i: "".join(rng.choices(["one\n", "zwei ", "trés\n", "\n", "<", "P>", "😀"], k=rng.randint(1, 30))) for i in range(80)}
    texts |= {100: None, 101: "", 102: "a <S> b\nc\n", 103: "\n" * 9000, 104: "no break", 105: "é" * 9000 + "\nend"}
    rows = [(i, t, "clash", 1) for i, t in [*texts.items(), (0, texts[0])]] + [(None, "a\nb\n", "clash", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = fill_in_middle(documents).withColumn("back", restored()).collect()
    assert len(found) == len(rows)
    forms = set()
    for r in found:
        text = "a\nb\n" if r.doc_id is None else texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in (0, 8, 24)]
        first, second = sorted(d % (len(lines) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
        expected = ("plain", None, None, text)
        if text and not re.search("<[PSM]>", text):
            expected = (("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}") if draws[2] % 100 < 50
                        else ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"))
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert r.n == len(lines) and r.back == text
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert {r.form for r in fill_in_middle(documents, percent=0).collect()} == {"plain"}
    assert fill_in_middle(documents.limit(0)).count() == 0
