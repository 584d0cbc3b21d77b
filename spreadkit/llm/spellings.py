"""Grouping of spelling variants: words that differ in one letter from a far more frequent word.

Words within one edit share their first or their second half, so each word is filed under both, and
only words filed together are compared. Every block of words keeps, for each position and letter, the
set of its words that have this letter there, as bits of one long integer. A word is looked up
against the whole block at once: four sets are carried from letter to letter, of the words that match so
far without an error, and with one letter replaced, added or missing. The last two read the
following and the preceding position.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadkit.llm.components import written

MIN_LETTERS = 6
MIN_COUNT = 5
# How much more frequent than a variant its main form must be.
RATIO = 5
# Filed words that are compared in one task, with as many others at most.
BLOCK_WORDS = 8_192

NEAR = "word string, near string, near_n bigint"


def letter_runs(text: Column, letters: str = "A-Za-zÀ-ÿ") -> Column:
    """All maximal runs of ``letters``, with only A to Z in lower case. Null has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(f"[{letters}]+"), F.lit(0)), F.array().cast("array<string>"))


class PositionIndex:
    """Which words of a list have a letter at a position, as bits of one integer each."""

    def __init__(self, words: list[str]):
        self.words = words
        places: dict[tuple[int, str], list[int]] = {}
        lengths: dict[int, list[int]] = {}
        for row, word in enumerate(words):
            lengths.setdefault(len(word), []).append(row)
            for place in enumerate(word):
                places.setdefault(place, []).append(row)
        self.places = {place: self._bits(rows) for place, rows in places.items()}
        self.lengths = {length: self._bits(rows) for length, rows in lengths.items()}

    def _bits(self, rows: list[int]) -> int:
        held = bytearray(len(self.words) // 8 + 1)
        for row in rows:
            held[row >> 3] |= 1 << (row & 7)
        return int.from_bytes(held, "little")

    def one_error(self, word: str) -> list[int]:
        """Rows of all words that differ from ``word`` by one replaced, added or missing letter."""
        size, at = len(word), self.places.get
        same, longer, shorter = (self.lengths.get(n, 0) for n in (size, size + 1, size - 1))
        exact = same | longer | shorter
        replaced = added = missing = 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            # A set with an error moves on by its own shift, or takes over from the exact one.
            replaced = replaced & here | exact & ~here & same
            added = (added | exact & longer) & at((i + 1, letter), 0)
            missing = missing & at((i - 1, letter), 0) | exact & shorter
            exact &= here
            if not (exact or replaced or added or missing):
                return []
        found = replaced | added | exact & longer | missing
        rows = []
        while found:
            lowest = found & -found
            rows.append(lowest.bit_length() - 1)
            found ^= lowest
        return rows


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``words`` (``word``, ``n``) that are one edit apart, in both directions.

    Returns ``word``, ``near`` and ``near_n``, the count of ``near``. A pair may come up twice.
    """
    size = F.length("word")

    def halves(shorter: Column) -> Column:
        """Where a word is filed among words of ``shorter`` letters and one more."""
        first = F.floor(shorter / 2).cast("int")
        return F.array(
            F.xxhash64(shorter, F.lit(0), F.substring("word", F.lit(1), first)),
            F.xxhash64(shorter, F.lit(1), F.substring("word", size - (shorter - first) + 1, shorter - first)),
        )

    filed = words.select("word", "n", F.explode(F.array_distinct(F.concat(halves(size), halves(size - 1)))).alias("file"))
    filed = written(filed, "filed-words")
    # Files share bins of about one block. A bin that outgrows it is compared block by block.
    bins = max(1, math.ceil(filed.count() / BLOCK_WORDS))
    binned = filed.select("word", "n", F.pmod("file", F.lit(bins)).alias("bin")).distinct()
    blocks = binned.groupBy("bin").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK_WORDS)).cast("int").alias("blocks"))
    dealt = binned.join(blocks, "bin").withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select("bin", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "word", "n")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        first = part["own"] == part["i"].iloc[0]
        held, asked = part[first], part[~first] if part["i"].iloc[0] != part["j"].iloc[0] else part
        both_ways = asked is not part
        index, counts = PositionIndex(held["word"].tolist()), held["n"].tolist()
        out = []
        for word, n in zip(asked["word"], asked["n"]):
            for row in index.one_error(word):
                out.append((word, index.words[row], counts[row]))
                if both_ways:
                    out.append((index.words[row], word, n))
        return pd.DataFrame(out, columns=["word", "near", "near_n"])

    return dealt.groupBy("bin", "i", "j").applyInPandas(compare, NEAR)


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that following ``form`` leads to from every ``word``.

    Each round doubles the steps taken. Counts grow by a factor with every step, so there are few.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(
            steps.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        if not steps.where("moved").head(1):
            return steps.select("word", "root")


def spelling_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Group ``words`` (``word``, ``n`` occurrences) with the frequent words they are variants of.

    Counts of repeated rows add up. Words with fewer than ``min_letters`` code points or ``min_count``
    occurrences are left out, and so are null words; null counts are 0. ``min_letters`` is at least 2. Returns:

    * ``word``, ``n``, and ``n_near``: words that are one replaced, added or missing letter away
    * ``form``: the most frequent of these (ties: first in code-point order) if it has at least
      ``ratio`` times the occurrences, else null; and ``form_n``, its occurrences
    * ``root``: where following forms ends; the word itself if it has none

    Words may be of any length. An empty table gives no rows. Other columns are ignored.
    """
    if min_letters < 2 or ratio < 2:
        raise ValueError(f"min_letters and ratio must be at least 2; got {min_letters} and {ratio}")
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    kept = written(counted.where(F.col("n") >= min_count), "words")
    # A word has few neighbours: their number is bounded by its length and the letters in use.
    near = F.collect_set(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    best = near_words(kept).groupBy("word").agg(near.alias("near"))
    best = best.select("word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("top"))
    known = kept.join(best, "word", "left").withColumn("frequent", -F.col("top.less") >= ratio * F.col("n"))
    known = written(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("frequent"), F.col("top.word")).alias("form"),
        F.when(F.col("frequent"), -F.col("top.less")).alias("form_n"),
    ), "forms")
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
