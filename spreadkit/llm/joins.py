"""A join that spreads frequent keys over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(many: DataFrame, one: DataFrame, key: str, by: str) -> DataFrame:
    """Left join of ``many`` with ``one``, which has one small row per ``key``.

    Rows of ``many`` with the same key are dealt over tasks by a hash of column ``by``.
    """
    salted = many.withColumn("salt", F.pmod(F.xxhash64(by), F.lit(SALTS)))
    copies = one.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, [key, "salt"], "left").drop("salt")
