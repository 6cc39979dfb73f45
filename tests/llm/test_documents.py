"""Corpus operators against plain Python on small documents that the tests build.
All texts, addresses and numbers are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonscope.llm import (decontamination, language, near_duplicates, packing, passages, personal_data, quality,
                             sharding, token_files)
from seasonscope.session import work_dir

SCHEMA = "doc_id long, text string, lang string, n_hit int, score string"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    out = {i: " ".join(words(rng, rng.randint(1, 200))) for i in range(60)}
    for i in range(60, 80):  # near copies, one word changed
        changed = out[i - 60].split()
        changed[len(changed) // 2] = "changed"
        out[i] = " ".join(changed)
    shared = " ".join(words(rng, 60))
    longest = max(range(60), key=lambda i: len(out[i].split()))
    out |= {80: out[longest], 81: out[longest], 82: None, 83: "", 84: " \n ", 85: "one", 86: "ONE", 87: "é É 東京 ß x  y\n\nz.",
            88: "Same " * 3000, 89: f"{out[5]} {shared}", 90: f"{shared} {out[6]}", 91: "a, b. C's <|endoftext|> Dé.\n E"}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "xx", 5, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(documents, empty, texts):
    def shingle_set(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingle_set(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = near_duplicates.near_duplicates(documents, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_of_a_group_in_many_blocks(spark, monkeypatch):
    rng = random.Random(3)
    base = words(rng, 120)
    texts = {}
    for i in range(60):  # copies of one text with up to 12 changed words: some are linked only through others
        copy = list(base)
        for at in rng.sample(range(120), i % 13):
            copy[at] = f"new{i}x{at}"
        texts[100 - i] = " ".join(copy)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicates.near_duplicates(rows, 3, 85).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    assert {tuple(r) for r in near_duplicates.near_duplicates(rows, 3, 85).collect()} == whole

    def shingles(text):
        found = text.split()
        return {tuple(found[i:i + 3]) for i in range(len(found) - 2)}

    sets, least = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i in texts:
            least[i] = min(least[j] for j in texts if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    assert {r[0]: r[2] for r in whole} == least
    assert 1 < len(set(least.values())) < 60


def test_benchmark_windows_are_found(spark, documents, empty, texts):
    items = [(1, texts[10]), (2, "one"), (3, None), (None, texts[12]), (4, texts[10])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    windows = set()
    for _, text in items:
        w = split.findall((text or "").translate(lower))
        windows |= {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} if w else set()
    expected = {}
    for i, text in texts.items():
        w = split.findall((text or "").translate(lower))
        expected[i] = len(w), len({p for n in {len(x) for x in windows} for s in range(len(w) - n + 1)
                                   if tuple(w[s:s + n]) in windows for p in range(s, s + n)})
    for limit in (decontamination.BROADCAST_BYTES, 2000):  # in one block and in many
        found = decontamination.contamination(documents, benchmark, broadcast_bytes=limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit) for r in found} == expected
    assert decontamination.contamination(empty, benchmark).count() == 0
    clean = decontamination.remove_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == sum(not hit for _, hit in expected.values())
    assert decontamination.remove_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_shared_passages(documents, empty, texts):
    rows = {r.doc_id: r for r in passages.shared_passages(documents).collect()}
    assert rows.keys() == texts.keys()
    found = {i: r for i, r in rows.items() if r.passages}
    assert all(r.component_id == i and r.n_links == 0 for i, r in rows.items() if i not in found)
    assert {89, 90} <= set(found) and {83, 85, 88}.isdisjoint(found)
    assert any(p.end - p.start >= 60 for p in found[90].passages) and found[90].passages[0].start == 0
    original = min(i for i, t in texts.items() if t == texts[80])
    assert found[80].component_id == found[81].component_id == found[original].component_id == original
    assert passages.shared_passages(empty).count() == 0


def test_passages_are_found_behind_a_common_phrase(spark):
    rng = random.Random(5)
    texts, expected = {}, {}
    for group in range(30):  # ten documents share only a phrase of the passage that three later ones share
        passage = words(rng, 60)
        for i in range(13):
            part = passage[10:50] if i < 10 else passage
            before = words(rng, 40)
            doc_id = 100 * group + i
            texts[doc_id] = " ".join(before + part + words(rng, 40))
            expected[doc_id] = (doc_id, 0, []) if i < 10 else (100 * group + 10, 2, [(40, 100)])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = passages.shared_passages(rows).collect()
    assert {r.doc_id: (r.component_id, r.n_links, [tuple(p) for p in r.passages]) for r in found} == expected


def test_passages_with_changed_words_are_found_behind_a_common_phrase(spark):
    rng = random.Random(6)
    texts, groups = {}, 40
    for group in range(groups):  # two documents share a passage, but for one word; ten others only a phrase of it
        passage = words(rng, 60)
        for i in range(12):
            part = passage[10:50] if i < 10 else list(passage)
            if i == 11:
                part[rng.randrange(60)] = "changed"
            texts[100 * group + i] = " ".join(words(rng, 40) + part + words(rng, 40))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in passages.shared_passages(rows).collect()}
    linked = [g for g in range(groups) if found[100 * g + 11].component_id == found[100 * g + 10].component_id == 100 * g + 10]
    assert len(linked) >= 0.9 * groups
    assert all(found[100 * g + i].component_id == 100 * g + i for g in range(groups) for i in range(10))


def test_copies_share_their_whole_text_and_passages_within_it(spark):
    rng = random.Random(7)
    long, passage = words(rng, 80), words(rng, 60)
    texts = [(1, long + passage), (2, long + passage), (3, words(rng, 30) + passage), (4, passage[:20]), (5, passage[:20]),
             (6, passage + words(rng, 9) + passage), (7, words(rng, 70)), (7, words(rng, 30) + passage), (8, None)]
    rows = spark.createDataFrame([(i, t and " ".join(t)) for i, t in texts], "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.n_links, [tuple(p) for p in r.passages])
             for r in passages.shared_passages(rows.unionByName(rows)).collect()}
    assert found == {1: (1, 4, [(0, 140)]), 2: (1, 4, [(0, 140)]), 3: (1, 4, [(30, 90)]), 4: (4, 0, []), 5: (5, 0, []),
                     6: (1, 4, [(0, 60), (69, 129)]), 7: (1, 4, [(30, 90)]), 8: (8, 0, [])}


def test_equal_words_have_equal_codes(monkeypatch):
    monkeypatch.setattr(passages, "_HASHED_BYTES", 500)
    rng = random.Random(8)
    texts = [None, "", " \n", *("".join(rng.choices("abABéß \t\n\x0b\x1c\u00a0\u2003", k=rng.randrange(40))) for _ in range(3000))]
    lower = str.maketrans("AB", "ab")
    split = [[w for w in re.split("[ \t-\r]+", (t or "").translate(lower)) if w] for t in texts]
    codes = [x.tolist() for x in passages.word_codes(pa.array(texts))]
    assert list(map(len, codes)) == list(map(len, split))
    pairs = {(w, c) for ws, cs in zip(split, codes) for w, c in zip(ws, cs)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({c for _, c in pairs}) > 1000


def test_compact_windows_cover_every_stretch_once():
    hashes = np.random.default_rng(1).permutation(60).astype(np.uint64)
    windows = passages.compact_windows(hashes, 5)
    for start in range(60):
        for end in range(start + 5, 61):
            at = [c for c, left, right in windows if left <= start <= c < end <= right]
            assert at == [start + int(hashes[start:end].argmin())]


def test_shards_are_balanced_and_edited_little(documents, empty):
    records = documents.select("doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    loads = sharding.slot_loads(records, "doc_id", "size", slots=64)
    first = sharding.save_slot_map(
        sharding.edit_slot_map(loads, 4), work_dir(documents.sparkSession, "slots"), 1)
    placed = sharding.place_records(records, "doc_id", first, slots=64).collect()
    assert len(placed) == records.count()
    for shard in range(4):
        positions = sorted(r.position for r in placed if r.shard == shard)
        assert positions == list(range(len(positions)))
    before = {r.virtual_slot: r.shard for r in first.collect()}
    after = {r.virtual_slot: r.shard for r in sharding.edit_slot_map(loads, 5, first, 0.05).collect()}
    assert before.keys() == after.keys() and 4 in after.values()
    assert sum(before[s] == after[s] for s in before) > len(before) / 2
    assert sharding.edit_slot_map(sharding.slot_loads(empty, "doc_id", "n_hit"), 4).count() == 0


def test_personal_data(spark):
    text = "é Mail a.b@ex-ample.org, ip 10.0.0.255 or 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    spans = [(text[s["start"]:s["end"]], s["kind"]) for s in personal_data.select_spans(None, text)]
    assert spans == [("a.b@ex-ample.org", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"),
                     ("+1 (555) 010-9999", "phone")]
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 50_000 + "@")], "doc_id long, text string")
    model = personal_data.train(df)
    redacted = {r.doc_id: r.text for r in df.withColumn("text", personal_data.redacted(model)).collect()}
    assert redacted[1].startswith("é Mail [EMAIL], ip [IP]") and redacted[2] is None and redacted[3] == ""
    assert personal_data.train(df.limit(0)) is None


def test_personal_data_in_forms_beyond_the_exact_rules(spark):
    rng = random.Random(8)

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    def document(i):
        filler = [" ".join(words(rng, 12)) for _ in range(4)]
        phone, name = f"49 30 {digits(4)} {digits(4)}", "".join(rng.choices("abcdef", k=6))
        if i % 3 == 0:  # exact forms, from which the others must be learned
            return f"{filler[0]} call: +{phone} {filler[1]} write: {name}@host.example.org {filler[2]}"
        if i % 30 == 1:  # rare: the same without a plus sign and spelled out
            return f"{filler[0]} call: {phone} {filler[1]} write: {name} (at) host (dot) example (dot) org {filler[2]}"
        return f"{filler[0]} order {digits(12)} of {filler[1]} weighs {digits(3)}.{digits(2)} (at least) {filler[2]}"

    texts = {i: document(i) for i in range(1500)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    model = personal_data.train(df)
    found = {r.doc_id: r.s for r in df.select("doc_id", personal_data.personal_spans(model).alias("s")).collect()}
    unusual = [i for i in texts if i % 3 and i % 30 == 1]
    caught = sum([s.kind for s in found[i] if not s.exact] == ["phone", "email"] for i in unusual)
    assert caught >= 0.9 * len(unusual)
    assert not any(found[i] for i in texts if i % 3 and i % 30 != 1)
    redacted = df.where("doc_id = 31").select(personal_data.redacted(model).alias("text")).first().text
    assert "call: [PHONE] " in redacted and "write: [EMAIL] " in redacted


def test_personal_data_is_learned_from_all_documents(spark):
    # Made-up numbers: one plain and one exact form in each of a few texts among many without any.
    texts = spark.range(300).select("id", F.format_string("call: +49 30 %08d or order 7%011d", "id", "id").alias("text"))
    others = spark.range(1000, 60_000).select("id", F.lit("nothing here").alias("text"))
    few, many = (personal_data.train(df.withColumnRenamed("id", "doc_id")) for df in (texts, texts.unionByName(others)))
    assert few["thresholds"].keys() == many["thresholds"].keys() != set()
    assert all(abs(few["thresholds"][k] - many["thresholds"][k]) < 1e-9 for k in few["thresholds"])


def test_one_row_of_each_group_stays(spark):
    text = " ".join(words(random.Random(9), 60))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (2, text + " more", "c"), (3, "other words here", "d"),
            (4, None, "e"), (4, None, "e"), (5, "", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = near_duplicates.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.kept for r in kept.collect())[-4:] == ["d", "e", "e", "f"] and kept.count() == 5
    assert near_duplicates.keep_one_of_each(df.limit(0)).count() == 0


def test_quality_and_language_on_held_out_rows(spark):
    rng = random.Random(3)
    vocabulary = {lang: words(random.Random(lang), 80) for lang in ("aa", "bb")}
    rows = []
    for i in range(400):
        lang, good = ("aa", "bb")[i % 2], i % 5 != 0
        text = " ".join(rng.choices(vocabulary[lang], k=40))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), lang if i % 7 else None, int(good)))
    df = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 ½ !", "aa", None), (902, "5 m² x²", None, None)],
                               "doc_id long, text string, lang string, quality int")
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    score = {r.doc_id: r.s for r in df.select("doc_id", quality.quality_score(quality.train(df, df)).alias("s")).collect()}
    assert sum((score[i] >= quality.ACCEPT_SCORE) == bool(q) for i, _, _, q in held) > 0.95 * len(held)
    assert all(0 <= s <= 1 for s in score.values())
    found = {r.doc_id: r.x for r in df.select("doc_id", language.language(language.train(df)).alias("x")).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] for i, *_ in held)
    assert found[900].lang_pred == found[901].lang_pred == language.UNDETERMINED
    assert found[902].lang_pred in ("aa", "bb")
    assert quality.train(df.limit(0), df.limit(0)) is None and not language.train(df.limit(0))["languages"]


def test_quality_weighs_every_pair_of_a_good_and_a_bad_document(spark):
    rng = np.random.default_rng(5)  # made-up features that tell good from bad only in part
    good = rng.random(150) < 0.7
    x = rng.normal(size=(150, quality.FEATURES)) + 0.4 * good[:, None]
    rows = spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, x)], "good boolean, features array<double>")
    model = quality.fit_preferences(rows)
    weights, z = model["weights"] * x.std(0), (x - x.mean(0)) / x.std(0)
    lead = (z[good][:, None] - z[~good]).reshape(-1, quality.FEATURES)
    slope = lead.T @ (1 / (1 + np.exp(lead @ weights))) / len(lead) - 1e-3 * weights
    assert np.abs(slope).max() < 1e-4
    assert abs(model["cut"] - np.quantile(z @ weights, 1 - good.mean())) < 1e-6
    assert quality.fit_preferences(rows.where("good")) is None


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 10)), "common") for i in range(2000)]
    rows += [(5000 + i, f"only{i % 10} " * 10, f"rare{i % 10}") for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(df, rows=50)
    assert model["languages"] == ["common", *(f"rare{i}" for i in range(10))]


def expected_ids(name, texts, end_id):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in texts.items()}


def test_token_files_round_trip(spark, documents, empty, texts):
    path = work_dir(spark, "token-files")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, path, file, end_id=2, vocabulary=50_257, shard_ids=1500)
    expected = expected_ids("byte_bpe_50k.json", texts, 2)
    read = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, path).collect()}
    assert read == expected
    some = token_files.read_token_files(spark, path, wanted=[3, 90, 5000]).collect()
    assert {r.doc_id: r.n_tokens for r in some} == {i: len(expected[i]) for i in (3, 90)}
    token_files.write_token_files(empty, f"{path}-empty", file, end_id=2, vocabulary=50_257)
    assert token_files.read_token_files(spark, f"{path}-empty").count() == 0


def test_packing_holds_every_piece_once(spark, documents, empty, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.best_fit(packing.token_pieces(documents, file, 256, end_id=0), 256).collect()
    expected = expected_ids("word_bpe_49k.json", texts, 0)
    read = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        read.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert read == expected
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.05 * sum(filled.values()) / 256 + 1
    assert packing.best_fit(packing.token_pieces(empty, file, 256, end_id=0), 256).count() == 0
