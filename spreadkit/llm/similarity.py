"""Exact similarity join of documents on word n-grams.

Documents link when the Jaccard similarity of their sets of n-grams reaches a threshold. The
join is a grouped prefix join. Documents with equal sets are one. Each set is ordered from rare to
frequent n-grams; two similar sets must share one within a short prefix. Sets with the same
prefix and size form a group, groups that share a prefix n-gram and whose sizes and positions
allow enough overlap are candidates, and only their members are compared in full.

Large families of near copies would give a quadratic number of candidates. Each prefix n-gram
therefore first compares its most typical group with the others. What that connects is one
component, and afterwards only pairs from different components are candidates. No link between
components is lost.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from spreadkit.llm.components import Scratch, connected_components, frees_memory, written

# The most frequent n-grams, this many at most, are ordered by frequency; the others by hash. Any
# fixed order gives the same links; this one keeps candidates few.
FREQUENT = 250_000
FREQUENT_PER_BLOCK = 50_000
LOWER = np.frombuffer(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)), np.uint8)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ODD = np.uint64(0x9E3779B97F4A7C15)
SETS = "doc_id bigint, size int, grams binary, id binary"
PREFIXES = "doc_id bigint, size int, id binary, bits binary, prefix array<bigint>"
# Hash buckets of documents to compare; the table of them is broadcast and has no more rows.
BUCKETS = 1 << 20
# Bytes of text hashed at once, unless a single text is longer. Hashing takes about 20 times as much.
BLOCK_BYTES = 1_000_000
# N-grams whose repeats are counted together in a task.
COUNTED_GRAMS = 2_000_000
# Longer words are hashed one by one.
WORD_BYTES = 64


def _mix(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ more) * ODD
    hashes ^= hashes >> np.uint64(32)
    hashes *= ODD
    return hashes ^ (hashes >> np.uint64(29))


def _word_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of every word, taken eight bytes at a time from ``data``, which ends in eight zeros."""
    out = sizes.astype(np.uint64)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    at = np.flatnonzero(sizes <= WORD_BYTES)
    done = 0
    while len(at):
        taken = eight[starts[at] + done].view("<u8")[:, 0]
        spare = np.maximum(8 - (sizes[at] - done), 0).astype(np.uint64) * np.uint64(8)
        out[at] = _mix(out[at], taken << spare)
        done += 8
        at = at[sizes[at] > done]
    for i in np.flatnonzero(sizes > WORD_BYTES):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:starts[i] + sizes[i]])
    return out


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mix(runs, words[k:len(words) - width + 1 + k])
    return runs.view(np.int64)


def gram_sets_of(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``n`` words; a shorter text is one run.

    Words are what ASCII white space separates, with A to Z in lower case. Null counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(edges[-1] - edges[0])
    lower = np.zeros(size + 8, np.uint8)
    if size:
        lower[:size] = LOWER[np.frombuffer(data, np.uint8)[edges[0]:edges[-1]]]
    edges = edges - edges[0]

    # A word begins, or ends, beside a blank or at the edge of a text.
    word = ~BLANK[lower[:size]]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = edges[(edges > 0) & (edges < size)]
    begins[inner], ends[inner - 1] = word[inner], word[inner - 1]
    starts = np.flatnonzero(begins)
    words = _word_hashes(lower, starts, np.flatnonzero(ends) + 1 - starts)
    runs = _runs(words, n) if len(words) >= n else np.empty(0, np.int64)

    out = []
    places = np.searchsorted(starts, edges).tolist()
    for first, end in zip(places, places[1:]):
        if end - first >= n:
            found = np.sort(runs[first:end - n + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            out.append(_runs(words[first:end], end - first) if end > first else runs[:0])
    return out


def _sets_of(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[list[np.ndarray], dict[str, pa.Array]]]:
    """N-gram sets of all texts, block by block, with the columns that describe them."""
    for batch in filter(len, batches):
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for first, end in zip(cuts, cuts[1:]):
            part = batch.slice(first, end - first)
            sets = gram_sets_of(part["text"], n)
            yield sets, {
                "doc_id": part["doc_id"],
                "size": pa.array([len(s) for s in sets], pa.int32()),
                "id": pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
            }


def gram_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, set size, packed n-gram hashes and the set's own hash for every document."""

    @frees_memory
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, table in _sets_of(batches, n):
            grams = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": table["doc_id"], "size": table["size"], "grams": grams, "id": table["id"]}
            )

    return docs.mapInArrow(build, SETS)


def frequent_grams(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams (sorted) and their counts, added up from every block's own."""

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams, times = np.unique(np.concatenate(sets), return_counts=True)
        kept = np.flatnonzero(times > 1)
        if len(kept) > FREQUENT_PER_BLOCK:
            kept = kept[np.argsort(-times[kept], kind="stable")[:FREQUENT_PER_BLOCK]]
        return pa.RecordBatch.from_pydict({"gram": grams[kept], "n": times[kept]})

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal sets that are counted together count once.
        different: dict[bytes, np.ndarray] = {}
        held = 0
        for sets, table in _sets_of(batches, n):
            for key, grams in zip(table["id"].to_pylist(), sets):
                if key not in different:
                    different[key] = grams
                    held += len(grams)
            if held >= COUNTED_GRAMS:
                yield repeated(list(different.values()))
                different, held = {}, 0
        if different:
            yield repeated(list(different.values()))

    counted = docs.mapInArrow(count, "gram bigint, n bigint")
    table = counted.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT).toArrow()
    table = table.sort_by("gram")
    return table["gram"].to_numpy(), table["n"].to_numpy()


def parity_bits(grams: np.ndarray) -> bytes:
    """One bit or more for each n-gram of a set, every n-gram flipping the bit that its hash names.

    Two sets differ by at least as many n-grams as their bits do.
    """
    size = max(8, 1 << int(len(grams) - 1).bit_length()) if len(grams) else 8
    flips = np.bincount(grams.view(np.uint64) & np.uint64(size - 1), minlength=size)
    return np.packbits(flips & 1, bitorder="little").tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """Differing bits of two sets; the longer bits are first folded to the shorter length."""
    if len(a) < len(b):
        a, b = b, a
    x = int.from_bytes(a, "little")
    for size in range(len(a).bit_length() - 1, len(b).bit_length() - 1, -1):
        half = 4 << size
        x = (x >> half) ^ (x & ((1 << half) - 1))
    return (x ^ int.from_bytes(b, "little")).bit_count()


def prefixes(docs: DataFrame, n: int, frequent: Broadcast, percent: int) -> DataFrame:
    """Every document's set size, set hash and the shortest prefix that a similar set must meet."""

    @frees_memory
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = frequent.value
        for sets, table in _sets_of(batches, n):
            out = []
            for grams in sets:
                length = len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0
                rank = np.zeros(len(grams), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                    rank = np.where(common[at] == grams, counts[at], 0)
                out.append(grams[np.argsort(rank, kind="stable")[:length]])
            bits = pa.array([parity_bits(s) for s in sets], pa.binary())
            yield pa.RecordBatch.from_pydict({**table, "bits": bits, "prefix": pa.array(out, pa.list_(pa.int64()))})

    return docs.mapInArrow(build, PREFIXES)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that first meet at the given positions can overlap enough."""
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.pos"), F.col(f"{b}.size") - F.col(f"{b}.pos"))
    return rest * (100 + percent) >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


@pandas_udf(IntegerType())
def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    views = ((np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)) for x, y in zip(a, b))
    return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in views], dtype="int32")


@pandas_udf(IntegerType())
def _difference(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([_differing_bits(x, y) for x, y in zip(a, b)], dtype="int32")


def _likely(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose bits differ little enough to be similar. None that are similar are lost."""
    left, right = (found.select(F.col("id").alias(s), F.col("size").alias(f"size_{s}"), F.col("bits").alias(f"bits_{s}")) for s in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("apart", _difference("bits_a", "bits_b"))
    # Sets with a similarity of p % have at most (100 - p) / (100 + p) of their n-grams apart.
    return both.where(F.expr(f"apart * {100 + percent} <= {100 - percent} * (size_a + size_b)")).select("a", "b")


def _verified(pairs: DataFrame, found: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) of sets whose similarity reaches the threshold.

    Few bits of each set rule out most pairs before whole sets are moved. Only documents in a pair are read for their n-grams. The rest are left out by a hash bucket of
    their id, before their texts are looked at.
    """
    scratch = Scratch(docs.sparkSession)
    pairs = scratch.write(_likely(pairs, found, percent), "candidates")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = scratch.write(found.join(ids, "id", "left_semi").select("id", "doc_id"), "wanted")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).alias("bucket")
    likely = docs.withColumn("bucket", bucket).join(F.broadcast(wanted.select(bucket).distinct()), "bucket", "left_semi")
    sets = gram_sets(likely.select("doc_id", "text"), n).join(wanted.select("id"), "id", "left_semi")
    sets = scratch.write(sets.select("id", "size", "grams").dropDuplicates(["id"]), "compared")
    left = sets.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    full = pairs.join(left, "a").join(right, "b").withColumn("both", _overlap("grams_a", "grams_b"))
    linked = full.where(F.expr(f"both * {100 + percent} >= {percent} * (size_a + size_b)"))
    links = written(linked.select("a", "b"), "links")
    for table in (pairs, wanted, sets):
        scratch.remove(table)
    return links


def placed_groups(index: DataFrame, pure: DataFrame) -> DataFrame:
    """The groups of every n-gram that several components share, with ``low`` and ``high`` from ``pure``.

    ``minor`` is false where a group lies within the component that most groups of the n-gram belong to.
    """
    placed = index.join(pure, "group")
    # The mode tells binary values apart even when they are equal, so it is taken of their text form.
    main = F.unhex(F.mode(F.hex("low"), True)).alias("main")
    mixed = placed.groupBy("gram").agg(F.min("low").alias("least"), F.max("high").alias("most"), main)
    return placed.join(mixed.where("least <> most"), "gram").select(
        *index.columns, "low", "high", F.expr("low <> high OR low <> main").alias("minor")
    )


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Join ``docs`` (``doc_id``, ``text``) on n-gram similarity of at least ``percent`` / 100.

    Returns per row ``doc_id``, ``n_grams`` (the set's size) and ``component_id``, the smallest
    ``doc_id`` that links reach from it. Texts without words, null texts included, have an empty
    set and link with nothing. Repeated rows keep one row each. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    scratch = Scratch(docs.sparkSession)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_grams(docs, n))
    full_sets = scratch.write(prefixes(docs, n, frequent, percent), "prefixes")
    distinct = full_sets.where("size > 0").dropDuplicates(["id"]).withColumn("group", F.xxhash64("size", "prefix"))
    distinct = scratch.write(distinct, "distinct-prefixes")
    # Prefixes take most of the room; later steps do without them.
    sets = scratch.write(full_sets.select("doc_id", "size", "id"), "sets")
    scratch.remove(full_sets)

    # Prefix n-grams that only one group has can't give a candidate. One exchange by n-gram
    # serves both the count and the join.
    index = distinct.select("group", "size", F.posexplode("prefix").alias("pos", "gram")).repartition("gram")
    typical = index.groupBy("gram").agg(
        F.min(F.struct("pos", "size", "group")).alias("t"), F.min("group").alias("least"), F.max("group").alias("most")
    ).where("least < most").select("gram", "t")
    index = scratch.write(index.join(typical, "gram"), "prefix-index")
    found = scratch.write(distinct.drop("prefix"), "distinct-sets")
    scratch.remove(distinct)
    near = index.select(
        F.struct("group", "size", "pos").alias("x"), "t"
    ).where(F.expr("x.group <> t.group") & _may_link("x", "t", percent))
    members = found.select("group", "id")
    heads = members.groupBy("group").agg(F.min("id").alias("a"), F.count("id").alias("n"))
    first = near.select(F.col("t.group").alias("head"), F.col("x.group").alias("group")).unionByName(
        heads.where("n > 1").select(F.col("group").alias("head"), "group")
    ).distinct()
    first = first.join(heads.select(F.col("group").alias("head"), "a"), "head").join(members, "group")
    first = first.where("a <> id").select("a", F.col("id").alias("b"))

    links = _verified(first, found, docs, n, percent)

    active = index.select("group").unionByName(heads.where("n > 1").select("group")).distinct()
    part = members.join(active, "group", "left_semi").join(
        connected_components(links).withColumnRenamed("node", "id"), "id", "left"
    ).select("group", "id", F.coalesce("component", "id").alias("part"))
    part = written(part, "parts")
    # A group within one component needs comparing only with other components.
    pure = part.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    placed = written(placed_groups(index.select("gram", "group", "size", "pos"), pure), "placed")
    # One side leaves out the main component of the n-gram. Both sides read that choice from one table.
    x, y = placed.where("minor").alias("x"), placed.alias("y")
    apart = F.expr("x.low <> y.low OR x.low <> x.high OR y.low <> y.high")
    once = F.expr("NOT y.minor OR x.group < y.group")
    rest = x.join(y, F.expr("x.gram = y.gram AND x.group <> y.group") & apart & once & _may_link("x", "y", percent))
    rest = rest.select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).unionByName(
        pure.where("low <> high").select(F.col("group").alias("g"), F.col("group").alias("h"))
    ).distinct()
    left = part.select(F.col("group").alias("g"), F.col("id").alias("a"), F.col("part").alias("part_a"))
    right = part.select(F.col("group").alias("h"), F.col("id").alias("b"), F.col("part").alias("part_b"))
    pairs = rest.join(left, "g").join(right, "h").where("part_a <> part_b AND (g <> h OR a < b)").select("a", "b")
    more = _verified(pairs, found, docs, n, percent)
    classes = connected_components(links.unionByName(more)).withColumnRenamed("node", "id")

    # Components of sets become components of documents: the smallest doc_id counts.
    lowest = sets.where("size > 0").groupBy("id").agg(F.min("doc_id").alias("low"))
    named = lowest.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(names, "component").select("id", "component_id")
    return sets.select("doc_id", "size", "id").join(named, "id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_grams"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
