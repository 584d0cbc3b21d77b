"""Dealing records into parts of nearly equal size, with ids kept together where possible.

Hashing ids to parts is uneven when some ids have many records. Here the weight of everything that must
stay together is known first:

* Heavy ids, with more than a tenth of an even part, are cut into pieces. Nothing can hold them together.
* Ids with a noticeable share of the records are dealt one by one. By definition they are few.
* All other ids are dealt in groups by a hash.

These items go to the lightest part in turn, in descending order of weight. So no part exceeds an even one by
more than a single item. Only items reach the driver; their number depends on the number of parts alone.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.session import materialize

# An id is heavy with more than an even part's records divided by this.
HEAVY = 10
# Items for each part: ids with more than their share of it count one by one.
ITEMS_PER_PART = 100


def lightest_first(weights: list[int], parts: int) -> list[int]:
    """A part for every item, taking items in descending weight and always the lightest part."""
    loads = [(0, part) for part in range(parts)]
    chosen = [0] * len(weights)
    for item in sorted(range(len(weights)), key=lambda i: -weights[i]):
        load, part = heapq.heappop(loads)
        chosen[item] = part
        heapq.heappush(loads, (load + weights[item], part))
    return chosen


def heavy_ids(records: DataFrame, parts: int, n: int) -> DataFrame:
    """Ids with more than a tenth of an even part's records: ``record_id, n``."""
    return records.groupBy("record_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * parts * HEAVY > n)


def balanced_parts(records: DataFrame, parts: int, key: tuple[str, ...] = ("line_id", "token_no")) -> DataFrame:
    """Add ``part``, from 0, to ``records``, which have a ``record_id`` and are told apart by ``key``.

    All records of an id lie in one part unless the id is heavy. An empty table stays empty.
    """
    if int(parts) < 1:
        raise ValueError(f"the number of parts must be at least 1, got {parts}")
    n = records.count()
    slots = parts * ITEMS_PER_PART
    counts = records.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
    # Fewer than ``slots`` ids can have more than n / slots records each, so this table is small.
    cuts = F.when(F.col("n") * parts * HEAVY > n, F.ceil(F.col("n") * parts * 2 * HEAVY / n)).otherwise(1)
    noticed = materialize(counts.where(F.col("n") * slots > n).select("record_id", cuts.cast("int").alias("cuts")))

    group = F.when(F.col("cuts").isNull(), F.pmod(F.xxhash64("record_id"), F.lit(slots)))
    piece = F.when(F.col("cuts") > 1, F.pmod(F.xxhash64(*key), F.col("cuts"))).otherwise(0)
    placed = records.join(F.broadcast(noticed), "record_id", "left").select(
        *records.columns,
        F.coalesce(group, F.lit(-1)).cast("long").alias("item_group"),
        F.when(F.col("cuts").isNotNull(), F.col("record_id")).otherwise(0).alias("item_id"),
        F.coalesce(piece, F.lit(0)).cast("long").alias("item_piece"),
    )
    item = ["item_group", "item_id", "item_piece"]
    weights = placed.groupBy(*item).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), *item).collect()
    chosen = lightest_first([w["n"] for w in weights], parts)
    table = [(*(w[c] for c in item), part) for w, part in zip(weights, chosen)]
    deal = records.sparkSession.createDataFrame(table, "item_group bigint, item_id bigint, item_piece bigint, part int")
    return placed.join(F.broadcast(deal), item).select(*records.columns, "part")
