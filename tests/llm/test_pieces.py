"""Pieces and their places against those of the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from seasonscope.llm.sentence_pieces import PieceEncoder, decoded, encode_pieces

# Made-up fragments: characters that the usual maps change, join or drop, blanks, and symbols of the model.
FRAGMENTS = ["a", "the ", " ", "  ", "\n", "ｱｶﾞ", "①", "½", "é", "é", "　", "日本", "😀", "▁", "¨", "ﬁ", "\t", "\x00",
             "<s>", "가", "​", "À", "x"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_rules(model, path, rule, joins_blanks):
    """The same pieces with another normalisation: later settings replace those of the model."""
    spec = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True,
                                   remove_extra_whitespaces=joins_blanks).serialized_normalizer_spec()
    size, left = b"", len(spec)
    while left > 127:
        size, left = size + bytes([left & 127 | 128]), left >> 7
    with open(model, "rb") as source, open(path, "wb") as target:
        target.write(source.read() + b"\x1a" + size + bytes([left]) + spec)
    return str(path)


@pytest.mark.parametrize("rule, joins_blanks", [(None, False), ("nmt_nfkc", True), ("nmt_nfkc", False), ("identity", True)])
def test_places_equal_those_of_the_library(model, tmp_path, rule, joins_blanks):
    path = with_rules(model, tmp_path / "model", rule, joins_blanks) if rule else model
    encoder, rng = PieceEncoder(path), random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12)))
        expected = encoder.library.encode(text, return_type="offset_mapping")
        ids, places = encoder.encode(text)
        assert ids.tolist() == expected["ids"], text
        assert places.tolist()[:len(ids)] == [len(text[:start].encode()) for start, _ in expected["offsets"]], text


def test_documents_are_encoded_and_decoded(spark, model):
    texts = {1: "Hello  world\n\n½ 日本 😀", 2: None, 3: "", 4: " ", 5: "word " * 50_000, 6: "</s> <unk>"}
    rows = [(i, t, [0]) for i, t in texts.items()] + [(1, texts[1], None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    library = SentencePieceProcessor(model_file=model)
    found = encode_pieces(documents, model).withColumn("again", decoded(model)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_eos=True)
        assert r.decoded == r.again == text and r.starts[-1] == len(text.encode())
    assert encode_pieces(documents, model, ends=False).where("doc_id = 3").first().ids == []
    assert encode_pieces(documents.limit(0), model).count() == 0
