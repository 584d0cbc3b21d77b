"""Text quality by compression against labelled examples.

Two Zstandard dictionaries are built from good and from bad texts. A text that compresses better
with the bad dictionary than with the good one resembles the bad examples. Texts are compressed in
short blocks that each start from the dictionaries alone, because later parts would otherwise match
the text's own beginning and hardly count. The difference of the two sizes, normalised by the text's
length, goes through a logistic curve fitted on further labelled texts, which turns it into the
probability that the text is good.
"""

from __future__ import annotations

from functools import cached_property
from typing import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spreadkit.session import materialize

# Labelled texts of each class to learn from, at most about so many, chosen by hash.
TRAINING_ROWS = 8_000
# Three quarters of them feed the dictionaries, in pieces of so many characters from all over the texts.
PIECE_CHARS = 2_000
DICTIONARY_BYTES = 1_000_000
LEVEL = 3
BLOCK_BYTES = 4_000
LENGTH_POWER = 0.75


def build_dictionaries(*classes: list[str]) -> list[bytes]:
    """A dictionary for each class of texts, all of one size so that none has an advantage.

    Where the texts are too few to train a dictionary, the texts themselves are one.
    """
    samples = [[t.encode("utf-8", "replace") for t in texts] for texts in classes]
    size = min(DICTIONARY_BYTES, *(sum(map(len, s)) // 8 for s in samples))
    try:
        return [zstandard.train_dictionary(size, s).as_bytes() for s in samples]
    except (zstandard.ZstdError, ValueError):
        return [b"\n".join(s)[-max(size, 1):] for s in samples]


def fit_logistic(x: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of P(good) over x, by Newton steps with a small ridge."""
    spread = float(x.std()) or 1.0
    design = np.column_stack([x / spread, np.ones_like(x)])
    weights = np.zeros(2)
    ridge = np.diag([1e-4, 1e-4])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (good - p) - ridge @ weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        weights += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]) / spread, float(weights[1])


class CompressionClassifier:
    """Scores texts with a good and a bad dictionary and a calibration curve."""

    def __init__(self, good: bytes, bad: bytes, slope: float = 1.0, intercept: float = 0.0):
        self.good, self.bad, self.slope, self.intercept = good, bad, slope, intercept

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        pair = (zstandard.ZstdCompressionDict(d) for d in (self.good, self.bad))
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=d) for d in pair]

    def difference(self, text: str | None) -> float:
        """Size of all blocks with the bad dictionary minus size with the good one, normalised.

        The power of the length evens out the spread of short and of long texts.
        """
        data = (text or "").encode("utf-8", "replace")
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
        return (with_bad - with_good) / max(1, len(data)) ** LENGTH_POWER

    def score(self, text: str | None) -> float:
        value = self.slope * self.difference(text) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> CompressionClassifier:
    """Learn from the ``text`` of ``docs`` and the ``quality`` (1 good, 0 bad) in ``labels``.

    ``doc_id`` ties them together. Null texts, ids and labels are left out. With only one class of
    labels every text scores near that class, and without labels one half.
    """
    known = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return CompressionClassifier(b" " * 8, b" " * 8, 0.0, {(): 0.0, (0,): -4.0, (1,): 4.0}[tuple(sizes)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("quality") == 1, min(1.0, max_rows / sizes[1])).otherwise(min(1.0, max_rows / sizes[0]))
    chosen = known.where(draw < share).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)))
    # About 2 * max_rows ids.
    sample = materialize(
        docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE_CHARS))
    cut = F.explode(F.transform(starts, lambda at: F.substring("text", at, F.lit(PIECE_CHARS)))).alias("text")
    pieces = sample.where("part > 0").select("quality", cut).withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000)
    # Long texts have many pieces; each class gives about max_rows of all.
    held = {r["quality"]: r["count"] for r in pieces.groupBy("quality").count().collect()}
    rates = [min(1.0, max_rows / held.get(q, 1)) for q in (0, 1)]
    drawn = pieces.where(F.col("draw") < F.when(F.col("quality") == 1, rates[1]).otherwise(rates[0]))
    found = drawn.orderBy(F.xxhash64("text"), "text").select("quality", "text").toPandas()
    good, bad = build_dictionaries(*(found.loc[found["quality"] == q, "text"].tolist() for q in (1, 0)))
    shared = docs.sparkSession.sparkContext.broadcast(CompressionClassifier(good, bad))

    @pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.difference(t) for t in texts], dtype=float)

    held = sample.where("part = 0").select("quality", difference("text").alias("x")).toPandas()
    if held["quality"].nunique() < 2:
        return CompressionClassifier(good, bad, 20.0, 0.0)
    return CompressionClassifier(good, bad, *fit_logistic(held["x"].to_numpy(), held["quality"].to_numpy(float)))


def quality_score(spark, classifier: CompressionClassifier, text: Column) -> Column:
    """Probability that each whole text is good; null counts as empty."""
    shared = spark.sparkContext.broadcast(classifier)

    @pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return scored(text)
