"""Token ids of pieces equal those of whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from seasonscope.llm.tokens import encode_documents

# Made-up fragments: letters whose case or form changes, blanks of all kinds, marks and special strings.
FRAGMENTS = ["a", "B", "é", "ñ", "ß", "İ", "ǅ", " ", "  ", "\n", "\n\n", "\t", ",", ".", "..", "'s", "'", "1", "½",
             "日本", "!", "<|endoftext|>", " ", " ", "\r\n", "\x1c", "😀", " the", ",\n", ".\n"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_tokenizer(name):
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(5000))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    for key, ids in encode_documents(batch, path, end_id=7):
        assert ids.tolist() == [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 7], texts[key]
