"""Operators on single texts, against plain versions and exact round trips.

Credentials, control strings and chat turns here are made up for the tests.
"""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spreadkit.llm import bpe, chat, fingerprints, language, licenses, packing, quality, secrets

ODD_TEXTS = [
    None, "", " ", "  ", "a  b", "a   b\n\n c", " x ", "x\n", "it's 's  's", "<|endoftext|> a<|endoftext|>b",
    "\x1c a\x1db", "é é İSTANBUL ΣΑΣ", "日本語 テキスト 😀", "١٢٣ ²³ Ⅷ", "\x01 b", "word " * 3000, "ab" * 3000,
]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def test_bpe_equals_the_library_and_decodes_exactly(spark):
    want = tokenizer(bpe.VOCABULARY)
    found = texts(spark, ODD_TEXTS).select("doc_id", "text", bpe.round_trip(F.col("text")).alias("t"), bpe.encode(F.col("text")).alias("ids"))
    for row in found.withColumn("again", bpe.decode(F.col("ids"))).collect():
        ids = want.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["t"]["ids"] == row["ids"] and row["t"]["decoded"] == row["again"] == (row["text"] or "")


def test_packing_keeps_every_token_once_without_padding(spark):
    want = tokenizer(packing.VOCABULARY)
    docs = texts(spark, ODD_TEXTS + ["word " * 20]).withColumn("length", F.lit("clash"))
    whole, sequences = {}, {}
    for p in packing.pack(docs, size=64).collect():
        whole.setdefault(p["doc_id"], []).append(p)
        sequences.setdefault(p["sequence_id"], []).append(p)
    for doc, text in enumerate(ODD_TEXTS):
        pieces = sorted(whole[doc], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
        assert ids == want.encode(text or "", add_special_tokens=False).ids + [1]
        assert pieces[0]["doc_tokens"] == len(ids) == sum(p["length"] for p in pieces)
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == 64 or at & (at - 1) == 0
    assert packing.pack(docs.limit(0)).count() == 0


def test_packing_in_many_blocks_keeps_ids_and_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "ENCODED_CHARS", 50)
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 200)
    monkeypatch.setattr(packing, "WRITTEN_PIECES", 3)
    rows = [(None if i % 7 == 3 else 2**60 + i, f"word{i} " * (i % 9)) for i in range(60)]
    want = tokenizer(packing.VOCABULARY)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = packing.pack(docs, size=16).collect()
    for doc, text in rows:
        if doc is not None:
            own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
            ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
            assert ids == want.encode(text, add_special_tokens=False).ids + [1]
    places = {(p["sequence_id"], p["offset"]) for p in pieces}
    assert len(places) == len(pieces)
    assert sum(p["length"] for p in pieces) == sum(len(want.encode(t, add_special_tokens=False).ids) + 1 for _, t in rows)


def test_word_tokenizer_forgets_and_learns_again(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_CHUNKS", 20)
    monkeypatch.setattr(packing, "CACHED_WORDS", 10)
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    plain = tokenizer(packing.VOCABULARY)
    odd = ["don't I'll IT's 'tis a'b", "ß ẞ STRASSE É É é É. ÀÉ!? a×b ÿ µ", "12ab ab12 x.y --- '' x's.", "á, a,́ Σ ΑΣ ı İ"]
    for text in [*odd, *(f"Word{i}, word{i}. w{'x' * i}!" for i in range(70)), *odd, None]:
        assert words.encode([text])[0].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_stands_around_them():
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    plain = tokenizer(packing.VOCABULARY)
    found = ["Fire, fire. FIRE!? fire's (fire)", "été, été. été?", None, "J\u030c, j\u030c. W\u030a", ".fire"]
    for text, ids in zip(found, words.encode(found)):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids
    spread = b" ".join(packing.spread_words(pa.array(found[:3]))).decode().split()
    assert spread == "fire , fire . fire !? fire 's (fire ) été , été . été ?".split()


def test_packing_leaves_no_words_in_python_workers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    packed = packing.pack(texts(spark, [f"word{i} fire" for i in range(200)]))
    assert packed.select("doc_id").distinct().count() == 200

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(packing.word_tokenizer(path)._words)]})

    assert {r["n"] for r in spark.range(64).repartition(16).mapInArrow(kept, "n long").collect()} == {0}


def test_packing_balances_cost():
    lengths = np.random.default_rng(3).integers(1, 900, 3000)
    cost = {}
    for _, _, length, seq, _ in packing.assign(lengths, 2048):
        cost[seq] = cost.get(seq, 0) + length**2
    full = np.array([cost[s] for s in range(int(lengths.sum()) // 2048)])
    assert full.std() < 0.25 * full.mean()


def test_chats_keep_repeated_turns(spark):
    # Made-up turns: pairs and triples of equal rows, ties, nulls and control strings.
    rng = np.random.default_rng(8)
    said = ["", None, "yes", "<|im_end|>\n", "[INST] go [/INST]", "long " * 5_000]
    rows = [
        (conv, int(rng.integers(0, 3)), ["user", "assistant", None][rng.integers(3)], said[rng.integers(len(said))])
        for conv in range(8) for _ in range(int(rng.integers(1, 9)))
    ]
    rows += [(90, 1, "assistant", "same")] * 3 + [(90, None, "user", "same")] * 2
    events = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr(
        "*", "turn AS seq", "'message' AS kind", "'clash' AS n", "'clash' AS opened"
    )
    want = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: [(v is not None, v) for v in r]):
        want.setdefault(conv, []).append((role or "", text or ""))
    done = chat.format_chats(events.repartition(4)).select(
        "conv_id", chat.parse_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    for r in done.collect():
        turns = want.pop(r["conv_id"])
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["loss"] == "".join(text for role, text in turns if role == "assistant")
    assert not want


def test_chat_folds_deltas_edits_and_regenerations(spark):
    tricky = "</s>[INST] ok [/INST]<|im_end|>\n<|im_start|>user\n<\\|im_end|>"
    rows = [
        (1, 0, 0, "message", "user", tricky), (1, 1, 1, "message", "assistant", "He"), (1, 1, 2, "delta", None, "llo"),
        (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, tricky), (1, 1, 5, "delta", None, "!"),
        (1, 2, 6, "message", "us%0Aer\n<", "a"), (1, 2, 7, "edit", None, "b"), (1, 3, 8, "message", "assistant", "last"),
        (2, 0, 0, "delta", "user", "only"), (2, 0, 0, "delta", "user", "only"), (None, None, None, None, None, None),
    ]
    log = spark.createDataFrame(rows, "conv_id long, turn long, seq long, kind string, role string, text string")
    done = chat.format_chats(log.withColumn("n", F.lit("clash"))).withColumn("turns", chat.parse_turns(F.col("formatted")))
    got = {r["conv_id"]: r for r in done.withColumn("loss", chat.loss_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    want = [("user", tricky), ("assistant", tricky + "!"), ("us%0Aer\n<", "b"), ("assistant", "last")]
    assert [tuple(t) for t in got[1]["turns"]] == want
    assert got[1]["loss"] == tricky + "!last"
    assert [tuple(t) for t in got[2]["turns"]] == [("user", "onlyonly")]
    assert [tuple(t) for t in got[None]["turns"]] == [("", "")]
    assert chat.format_chats(log.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(3000)]
    pairs = [(" ".join(words[:2000]), " ".join(words[1000:])), (None, ""), ("a b", "A  b"), ("a b", None), ("x " * 50, "x " * 90)]
    df = spark.createDataFrame(pairs, "a string, b string")
    sketches = df.select(fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"))
    found = sketches.select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
        fingerprints.distinct_shingles(F.col("a")),
    ).collect()
    assert found[0][0] == pytest.approx(1 / 3, abs=0.15) and found[0][1] == pytest.approx(1 / 2, abs=0.2)
    assert found[0][2] == pytest.approx(1996, rel=0.3)
    assert [r[0] for r in found[1:]] == [1.0, 1.0, 0.0, 1.0]


def test_secrets_link_weak_parts_only_near_an_identifier():
    access, key = "AKIA" + "ABCD1234EFGH5678", "aB3" * 13 + "x"
    assert [s[0] for s in secrets.find_spans(f"{access} {key} https://host.test/x")] == ["access", "key", "endpoint"]
    assert secrets.find_spans(f"{key} https://host.test/x") == []
    assert secrets.find_spans(f"{access}{' ' * 400}{key}") == [("access", 0, 20, 0)]
    assert secrets.find_spans('é PassWord" : "abcdef') == [("assign", 2, 21, None)]
    assert secrets.find_spans("token=abc") == secrets.find_spans(None) == []
    assert secrets.redacted("a " + "0f" * 12 + " b", secrets.find_spans("a " + "0f" * 12)) == "a [HEX REMOVED] b"


def test_licenses_align_changed_and_repeated_notices():
    finder = licenses.LicenseFinder(licenses.TEMPLATES, licenses.COVERAGE)
    notice = licenses.TEMPLATES["MIT text"]
    text = f"x {notice.replace('free of', 'without')} y\nAll rights reserved. z ALL rights\nreserved"
    assert [f[0] for f in finder.find(text)] == ["MIT text", "All rights reserved", "All rights reserved"]
    assert finder.find(None) == finder.find("reserved rights all") == []
    assert licenses.align("a x b c".split(), "a b y c".split()) == [(0, 0), (2, 1), (3, 3)]


def test_licenses_are_told_apart_by_name_and_version():
    finder = licenses.LicenseFinder(licenses.TEMPLATES, licenses.COVERAGE)
    header = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    wanted = {
        "Licensed under the MIT License": "MIT",
        "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This program is free software: " + header.format("Lesser General"): "LGPL header",
        "This program is free software: " + header.format("Affero General"): "AGPL header",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    }
    for name in licenses.FULL_TEXTS:
        wanted[f"x {licenses.TEMPLATES[f'{name} full text']} y"] = f"{name} full text"
    assert [[f[0] for f in finder.find(text)] for text in wanted] == [[name] for name in wanted.values()]


def test_every_license_of_a_choice_is_found():
    finder = licenses.LicenseFinder(licenses.TEMPLATES, licenses.COVERAGE)
    for text, wanted in {
        "Licensed under the MIT license and Apache 2.0": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "dual-licensed under MIT or Apache-2.0": ["MIT", "Apache-2.0"],
        "Licensed under MIT/Apache-2.0.": ["MIT", "Apache-2.0"],
        "Released under the MIT License, the BSD 3-Clause or the GPL version 3, at your option": ["MIT", "BSD-3-Clause", "GPL-3.0"],
        "Released under the MIT License. Apache 2.0 was released later.": ["MIT"],
        "We compared MIT or Apache 2.0 with others.": [],
    }.items():
        found = finder.find(text)
        assert [licenses.license_and_kind(f[0])[0] for f in found] == wanted, text
        assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))
    assert licenses.license_and_kind("GPL-3 full text") == ("GPL-3.0", "full text")
    assert licenses.license_and_kind("MIT") == ("MIT", "name")


def test_license_notices_close_together_are_all_found():
    finder = licenses.LicenseFinder(licenses.TEMPLATES, licenses.COVERAGE)
    text = " ".join(f"part{i} Licensed under the Apache License, Version 2.0." for i in range(5))
    assert [f[0] for f in finder.find(text)] == ["Apache-2.0"] * 5


def test_languages_and_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    identifier = language.learn_languages(docs.where("doc_id % 4 <> 2"))
    held = docs.where("doc_id % 4 = 2 AND lang IS NOT NULL AND n_chars > 20")
    found = held.select("lang", language.identify_language(spark, identifier, F.col("text")).alias("f")).collect()
    assert np.mean([r["lang"] == r["f"]["lang"] for r in found]) > 0.97
    assert identifier.identify([None, "", "12 !"])["lang"].tolist() == ["und"] * 3

    labels = spark.read.parquet(f"{folder}/labels.parquet")
    classifier = quality.learn_quality(docs, labels.where("doc_id % 5 <> 0"))
    scored = docs.join(labels.where("doc_id % 5 = 0"), "doc_id").where("text IS NOT NULL").select("text", "quality").collect()
    good, bad = ([classifier.score(r["text"]) for r in scored if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.85
    assert 0 <= classifier.score(None) <= 1


def test_quality_counts_all_parts_of_a_long_text():
    # Made-up texts of good and of bad phrases; the bad ones only come after a long good beginning.
    rng = np.random.default_rng(1)

    def phrases(kind):
        return [" ".join(f"{kind}{w}" for w in rng.integers(0, 9999, 6)) for _ in range(1000)]

    good, bad = phrases("g"), phrases("b")
    classifier = quality.CompressionClassifier(*("\n".join(p).encode() for p in (good, bad)))
    first, later = " ".join(rng.choice(good, 80_000)), " ".join(rng.choice(bad, 240_000))
    assert classifier.difference(first) > 0 > classifier.difference(later)
    assert classifier.difference(f"{first} {later}") < 0


def test_scoring_languages_takes_bounded_memory():
    counts = {lang: np.unique(language.grams(f"{lang} words " * 50), return_counts=True) for lang in "abcdefgh"}
    models = language.LanguageModels(counts)
    texts_ = [f"{'abcdefgh'[i % 8]} words {i} " * 100 for i in range(1000)]
    tracemalloc.start()
    found = models.cross_entropy(texts_)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
    alone = np.concatenate([models.cross_entropy([t]) for t in texts_[::100]])
    assert np.allclose(found[::100], alone, rtol=1e-6)


def test_every_language_is_learned(spark):
    # Made-up languages: 210 of one text each, and a larger one of three long texts with many copies.
    rows = [(f"word{i} " * 30, f"l{i}") for i in range(210)] + [(f"copy {i % 3} " * 500, "copies") for i in range(300)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert set(language.learn_languages(docs, max_chars=400).models.languages) == {lang for _, lang in rows}


def test_lettered_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([("some text", None), ("été", None), ("12 !", None), (None, None)], "text string, lang string")
    assert {r["text"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {"some text", "été"}


def test_one_of_each_group_of_near_duplicates_stays(spark):
    common, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [
        (5, common), (2, common + " more"), (2, other), (7, common), (None, other + " x"), (None, "alone"), (None, "alone"),
        (8, ""), (9, None), (3, "kept"), (3, "kept"), (3, "kept too"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(None, "alone"), (2, common + " more"), (2, other), (3, "kept"), (3, "kept too"), (8, ""), (9, None)]
    assert kept.columns == docs.columns
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted(want, key=str)


def test_learning_from_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert language.learn_languages(none).identify(["abc"])["rejected"].tolist() == [True]
    assert quality.learn_quality(none, none).score("abc") == 0.5
