"""Spelling variants against edit distances of all pairs."""

import numpy as np
import pytest

from spreadkit.llm import spellings
from spreadkit.llm.spellings import PositionIndex, letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(n):
    """Words over few letters, so that many are near each other, and chains of ever rarer ones."""
    rng = np.random.default_rng(n)
    words = {"".join(rng.choice(list("abé"), int(rng.integers(5, 10)))): int(rng.integers(1, 2_000)) for _ in range(n)}
    return words | {"wwwwww": 3_125, "wwwwwwx": 625, "wwwwwwxy": 125, "wwwwwxy": 25, "wwwwxy": 5, "z" * 5_000: 50, "z" * 5_001: 9}


def plain_variants(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[word]:
            form[word] = best
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return rows


@pytest.mark.parametrize("share", [0, 400])
def test_variants_equal_all_pairs(spark, monkeypatch, share):
    words = made_up_words(500)
    # Up to a third of the words begin alike, which makes one bin hold several blocks.
    words |= {"common" + w: 1 + n // 3 for w, n in list(words.items())[:share]}
    monkeypatch.setattr(spellings, "BLOCK_WORDS", 64)
    rows = [(w, n - 1) for w, n in words.items()] + [(w, 1) for w in words] + [(None, 100), ("", 100), ("abaaba", None)]
    table = spark.createDataFrame(rows, "word string, n long").selectExpr("*", "'clash' AS form", "1 AS bin")
    words.setdefault("abaaba", 0)
    want = plain_variants({w: n for w, n in words.items() if len(w) >= 6 and n >= 5})
    got = spelling_variants(table).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert spelling_variants(table.limit(0)).count() == 0


def test_index_finds_one_error_only():
    words = [w for w in made_up_words(300) if len(w) < 50]
    index = PositionIndex(words)
    for word in [*words, "", "a", "unknown"]:
        assert index.one_error(word) == [i for i, v in enumerate(words) if one_edit(word, v)]


def test_letter_runs(spark):
    texts = [None, "", "12 _", "Ab-cÉ d9e\nÀÿ"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r[0]: r[1] for r in table.select("i", letter_runs(table["text"])).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["ab", "cÉ", "d", "e", "Àÿ"]}
