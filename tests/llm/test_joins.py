"""Similarity joins against all-pairs versions on small tables."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spreadkit.llm.components import connected_components
from spreadkit.llm.neighbours import near_duplicates
from spreadkit.llm.similarity import _differing_bits, gram_sets_of, parity_bits, placed_groups, similar_documents


def classes(ids, linked):
    """Smallest id reachable from each one by trying all pairs."""
    low = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, n, percent):
    rng = np.random.default_rng(n)
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE  two", 5: "é two", 6: "É two"}
    base = [f"w{i}" for i in range(60)]
    for i in range(7, 60):  # one family of near copies with a few changed words each
        words = list(base)
        for at in rng.integers(0, 60, int(rng.integers(0, 4))):
            words[at] = f"x{i}-{at}"
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    want = classes(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("size", F.lit("clash"))
    got = {r["doc_id"]: (r["n_grams"], r["component_id"]) for r in similar_documents(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert similar_documents(docs.limit(0), n, percent).count() == 0


def test_every_n_gram_has_one_main_component(spark):
    # Of seven groups of each n-gram, five are in its main component and one is in two components.
    parts = [b"b", b"b", b"a", b"b", b"b", b"b", b"c"]
    rows = [(g, 7 * g + k, p, b"d" if p == b"c" else p) for g in range(50) for k, p in enumerate(parts)]
    table = spark.createDataFrame(rows, "gram long, group long, low binary, high binary").repartition(4)
    found = placed_groups(table.select("gram", "group"), table.select("group", "low", "high")).collect()
    assert {r["group"]: r["minor"] for r in found} == {group: low != b"b" for _, group, low, _ in rows}


def test_bits_never_differ_more_than_their_sets():
    rng = np.random.default_rng(6)
    base = rng.integers(-(2**63), 2**63, 3_000)
    sets = [np.unique(np.concatenate([base[:n], rng.integers(-(2**63), 2**63, more)])) for n in (0, 1, 7, 600, 3_000) for more in (0, 1, 9, 900)]
    for a, b in itertools.combinations_with_replacement(sets, 2):
        apart = len(np.setxor1d(a, b))
        bits = _differing_bits(parity_bits(a), parity_bits(b))
        assert bits <= apart and (apart != 1 or bits == 1)


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + rng.normal(scale=0.12, size=8)).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)]
    rows += [(400, None, 0), (401, [], 0), (402, [0.0] * 8, 0), (403, rows[0][1], None), (404, [float("nan")] * 8, 0), (405, [None] * 8, 0)]
    unit = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 400}
    links = {i: {j for j in unit if j != i and unit[i][1] == unit[j][1] and unit[i][0] @ unit[j][0] >= 0.93} for i in unit}
    want = classes(list(unit), lambda a, b: b in links[a])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("clash"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicates(vectors).collect()}
    assert got == {i: (len(links[i]), want[i]) if i in unit else (0, i) for i, _, _ in rows}
    assert near_duplicates(vectors.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_n_gram_sets_equal_plain_ones():
    # Made-up texts: blanks of all kinds, texts shorter than an n-gram, words around 8 and 64 bytes.
    texts = [
        None, "", " \t\n", "a", "A  b", "a\x0bB\x0cc", "a b c a b c", " d e f ", "é É b c", "a b c d",
        "abcdefgh ijk", "abcdefgh", "ijk", "x" * 64 + " b c", "x" * 65 + " b c", "x" * 64 + " " + "y" * 9 + " z",
    ]

    def plain(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    wanted = [plain(t) for t in texts]
    found = [set(s.tolist()) for s in gram_sets_of(pa.array(texts, pa.string()), 3)]
    assert [len(s) for s in found] == [len(s) for s in wanted]
    pairs = list(itertools.combinations(range(len(texts)), 2))
    assert [len(found[i] & found[j]) for i, j in pairs] == [len(wanted[i] & wanted[j]) for i, j in pairs]
    # A slice of a column gives the same sets.
    part = gram_sets_of(pa.array(texts, pa.string()).slice(5, 6), 3)
    assert [set(s.tolist()) for s in part] == found[5:11]
