"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over four characters. Its n-grams are
integers of 16 bits a character, kept in sorted arrays with one column of log probabilities per
language. A text's language is the one with the lowest cross-entropy per character. A text is
rejected when even that language explains it far worse than the texts the model learned from.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spreadkit.session import materialize

ORDER = 4
BITS = 16
UNDETERMINED = "und"
# The models learn from about this many characters of each language, chosen by hash.
TRAINING_CHARS = 3_000_000
# The models' arrays grow with the square of the number of languages times the characters of each.
# With more than 18 languages, each is learned from fewer characters, so that this product stays.
MODEL_CHARS = 1_000_000_000
# So many texts of each language are always learned from, if it has them, however long they are.
FIRST_TEXTS = 16
# Rejected above this many standard deviations of the training texts' cross-entropy.
REJECT_DEVIATIONS = 6.0
# Short texts, and texts with numbers or codes among their words, vary by this many bits at least.
LEAST_DEVIATION = 0.4
# Characters scored at once, unless a single text is longer. Each takes about 100 bytes meanwhile.
BLOCK_CHARS = 200_000

GRAMS = "lang string, gram bigint, n bigint"
RESULT = "lang string, score double, cross_entropy double, rejected boolean"


def _codes(text: str) -> np.ndarray:
    """Lower-case characters as 16-bit codes, white space as one blank, with blanks around."""
    padded = " " * (ORDER - 1) + " ".join(text.lower().split()) + " "
    points = np.frombuffer(padded.encode("utf-32-le", "replace"), "<u4")
    return np.where(points < 1 << BITS, points, points % 65_521).astype(np.int64)


def grams(text: str) -> np.ndarray:
    """One packed n-gram for every character of the text and its closing blank."""
    codes = _codes(text)
    out = codes[ORDER - 1:].copy()
    for back in range(1, ORDER):
        # The first character's top bit is dropped, so that the integer stays positive.
        past = codes[ORDER - 1 - back:len(codes) - back]
        out |= (past & 0x7FFF if back == ORDER - 1 else past) << (BITS * back)
    return out


class LanguageModels:
    """Interpolated Kneser-Ney models of several languages in shared sorted arrays."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language, its distinct n-grams and how often each occurs."""
        self.languages = sorted(counts)
        self._keys: list[np.ndarray] = []
        self._logs: list[np.ndarray] = []
        self._contexts: list[np.ndarray] = []
        self._backoff: list[np.ndarray] = []
        by_order = {lang: {ORDER: counts[lang]} for lang in self.languages}
        for orders in by_order.values():
            for order in range(ORDER - 1, 0, -1):
                # A lower order counts in how many different contexts its n-grams follow.
                longer = orders[order + 1][0]
                orders[order] = np.unique(longer & ((1 << BITS * order) - 1), return_counts=True)
        for order in range(1, ORDER + 1) if self.languages else ():
            self._add_order(order, [by_order[lang][order] for lang in self.languages])

    def _add_order(self, order: int, tables: list[tuple[np.ndarray, np.ndarray]]) -> None:
        keys = np.unique(np.concatenate([k for k, _ in tables]))
        contexts = np.unique(keys >> BITS)
        kept = np.zeros((len(keys), len(tables)))
        backoff = np.ones((len(contexts), len(tables)))
        for column, (grams_, n) in enumerate(tables):
            once, twice = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
            discount = once / (once + 2 * twice) if once else 0.5
            context = np.searchsorted(contexts, grams_ >> BITS)
            total = np.bincount(context, n, len(contexts))
            kinds = np.bincount(context, minlength=len(contexts))
            kept[np.searchsorted(keys, grams_), column] = (n - discount) / total[context]
            known = total > 0
            backoff[known, column] = discount * kinds[known] / total[known]
        lower = np.exp2(self._lookup(order - 1, keys & ((1 << BITS * (order - 1)) - 1)))
        weight = backoff[np.searchsorted(contexts, keys >> BITS)]
        self._keys.append(keys)
        self._logs.append(np.log2(kept + weight * lower).astype(np.float32))
        self._contexts.append(contexts)
        self._backoff.append(np.log2(backoff))

    def _lookup(self, order: int, keys: np.ndarray) -> np.ndarray:
        """Log probabilities of n-grams, one column per language; unseen ones back off."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), -float(BITS))
        table = self._keys[order - 1]
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        out = self._logs[order - 1][at]
        missing = np.flatnonzero(table[at] != keys)
        if len(missing):
            rest = keys[missing]
            lower = self._lookup(order - 1, rest & ((1 << BITS * (order - 1)) - 1))
            contexts = self._contexts[order - 1]
            at = np.minimum(np.searchsorted(contexts, rest >> BITS), len(contexts) - 1)
            known = (contexts[at] == rest >> BITS)[:, None]
            out[missing] = lower + np.where(known, self._backoff[order - 1][at], 0.0)
        return out

    def cross_entropy(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text, one column per language."""
        out = np.empty((len(texts), len(self.languages)))
        held: list[np.ndarray] = []
        first = size = 0
        for i, text in enumerate(texts):
            held.append(grams(text))
            size += len(held[-1])
            if size >= BLOCK_CHARS or i == len(texts) - 1:
                lengths = np.array([len(h) for h in held])
                keys, inverse = np.unique(np.concatenate(held), return_inverse=True)
                logs = self._lookup(ORDER, keys)[inverse]
                starts = np.cumsum(lengths) - lengths
                sums = np.add.reduceat(logs, starts, axis=0, dtype=np.float64)
                out[first:i + 1] = -sums / lengths[:, None]
                held, first, size = [], i + 1, 0
        return out


class LanguageIdentifier:
    """Language models with the cross-entropy to expect of texts in each language."""

    def __init__(self, models: LanguageModels, mean: np.ndarray, deviation: np.ndarray):
        self.models, self.mean, self.deviation = models, mean, deviation

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        lang = np.full(len(texts), UNDETERMINED, dtype=object)
        score, entropy = np.zeros(len(texts)), np.full(len(texts), np.nan)
        rejected = np.ones(len(texts), dtype=bool)
        if lettered and self.models.languages:
            bits = self.models.cross_entropy([texts[i] for i in lettered])
            best = bits.argmin(axis=1)
            lowest = bits[np.arange(len(bits)), best]
            # Share of the best language when each weighs 2 to the minus 10 bits a character.
            share = 1 / np.exp2(-10 * (bits - lowest[:, None])).sum(axis=1)
            over = (lowest - self.mean[best]) / self.deviation[best]
            lang[lettered] = np.array(self.models.languages, dtype=object)[best]
            score[lettered] = share / (1 + np.exp(over - REJECT_DEVIATIONS))
            entropy[lettered] = lowest
            rejected[lettered] = over > REJECT_DEVIATIONS
        return pd.DataFrame({"lang": lang, "score": score, "cross_entropy": entropy, "rejected": rejected})


def training_texts(labelled: DataFrame, max_chars: int = TRAINING_CHARS) -> DataFrame:
    """``lang`` and ``text`` of the documents to learn from, some of every language that has any text.

    Texts are drawn by hash at a rate that gives about ``max_chars`` characters of different texts.
    A language of few different texts, or of very long ones, might draw none. So the hashes are
    also dealt into ``FIRST_TEXTS`` parts, and the first text of each part is always taken. Texts are
    taken whole. Copies count once.
    """
    known = labelled.select("lang", "text").where("lang IS NOT NULL AND text <> ''").withColumn("hash", F.xxhash64("text"))
    texts = known.groupBy("lang", "hash").agg(F.max(F.length("text")).alias("chars"))
    parts = texts.groupBy("lang", F.pmod("hash", F.lit(FIRST_TEXTS)).alias("part")).agg(
        F.min("hash").alias("first"), F.sum("chars").alias("chars")
    )
    languages = parts.groupBy("lang").agg(F.sum("chars").alias("chars"), F.collect_set("first").alias("first"))
    languages = materialize(languages)
    max_chars = min(max_chars, MODEL_CHARS // max(1, languages.count()) ** 2 + 1)
    draw = F.pmod(F.xxhash64("hash"), F.lit(1_000_000_000)) / 1_000_000_000
    taken = (draw < max_chars / F.col("chars")) | F.array_contains("first", F.col("hash"))
    # One row per language.
    drawn = known.join(F.broadcast(languages), "lang").where(taken).select("lang", "hash", "text")
    return materialize(drawn.dropDuplicates(["lang", "hash"]).select("lang", "text"))


def learn_languages(labelled: DataFrame, max_chars: int = TRAINING_CHARS) -> LanguageIdentifier:
    """Learn from ``text`` and ``lang`` of the given documents; nulls in either are left out.

    A language with more than ``max_chars`` characters is sampled by a hash of its texts, so the
    model's size doesn't grow with the corpus.
    """
    spark = labelled.sparkSession
    sample = training_texts(labelled, max_chars)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found, n = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found, "n": n})

    table = sample.mapInPandas(count, GRAMS).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return LanguageIdentifier(LanguageModels({}), np.zeros(0), np.ones(0))
    models = LanguageModels(
        {lang: (part["gram"].to_numpy(), part["n"].to_numpy()) for lang, part in table.sort_values("gram").groupby("lang")}
    )
    shared = spark.sparkContext.broadcast(models)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = shared.value.cross_entropy(batch["text"].tolist()).min(axis=1)
            yield pd.DataFrame({"lang": batch["lang"], "bits": bits})

    spreads = sample.mapInPandas(measure, "lang string, bits double").groupBy("lang").agg(
        F.avg("bits").alias("mean"), F.stddev_pop("bits").alias("deviation")
    )
    found = {r["lang"]: r for r in spreads.collect()}
    mean = np.array([found[lang]["mean"] for lang in models.languages])
    deviation = np.array([max(found[lang]["deviation"], LEAST_DEVIATION) for lang in models.languages])
    return LanguageIdentifier(models, mean, deviation)


def identify_language(spark, identifier: LanguageIdentifier, text: Column) -> Column:
    """Language, score (0 to 1), cross-entropy and rejection of each whole text, as a struct.

    Null texts and texts without a letter are ``und``, score 0 and are rejected.
    """
    shared = spark.sparkContext.broadcast(identifier)

    @pandas_udf(RESULT)
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.identify(texts.tolist())

    return identified(text)
