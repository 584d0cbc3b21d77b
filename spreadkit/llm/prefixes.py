"""Prefix trie of conversations: which openings are shared, and what keeping them would save.

Every distinct sequence of first turns is a node. Equal conversations are counted together first.
The distinct ones are sorted by their turns and cut into shards of bounded size, so conversations
with a common opening lie together and no opening, however frequent, makes a shard larger. Each
shard numbers its turns densely and packs its trie into two arrays: the child of node ``s`` along
turn ``t`` is slot ``base[s] + t`` if ``check`` holds ``s`` there.

Subtrees are contiguous in that order. Only nodes on a shard's first or last conversation can go on
in another shard; they are its upper nodes. All others are complete. Upper nodes are merged over all
shards at the end: two conversations for every ``SHARD_TURNS`` turns.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.llm.components import written
from spreadkit.llm.joins import salted_join

SHARD_TURNS = 250_000
# Ids of equal conversations that are listed in one row.
IDS_PER_CHUNK = 65_536
KEY_BYTES = 16
FREE, TOP = -1, -2
# Places tried for the children of a node before they go to the end of the arrays.
TRIES = 1_024
NO_ENDS = hashlib.sha256().hexdigest()

PATHS = "path binary, sizes array<bigint>, n bigint, low bigint, ends string"
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# Upper nodes have a key; nodes right below them know their parent by its key.
NODES = (
    "key binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, size bigint, ends string"
)


class DoubleArray:
    """A trie over dense turn numbers in two arrays, ``base`` and ``check``."""

    def __init__(self, turns: int):
        self.turns = turns
        self.base = np.zeros(turns + 2, np.int64)
        self.check = np.full(turns + 2, FREE, np.int64)
        self.check[0] = TOP
        self.filled, self.end = 1, 1
        self._random = np.random.default_rng(0)

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def _free_slots(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        found = []
        while n:
            self._reserve(self.filled + n)
            part = self.filled + np.flatnonzero(self.check[self.filled:self.filled + n] == FREE)
            found.append(part)
            self.filled += n
            n -= len(part)
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def _fitting_base(self, turns: np.ndarray) -> int:
        """A base at which the slots of all ``turns`` are free."""
        self._reserve(self.end + int(turns[-1] - turns[0]) + 1)
        tried = self._random.integers(1, self.end + 1, TRIES)
        tried = tried[self.check[tried] == FREE]
        for part in np.array_split(tried, 8):
            fits = (self.check[part[:, None] + (turns - turns[0])] == FREE).all(axis=1)
            if fits.any():
                return int(part[fits.argmax()] - turns[0])
        return int(self.end - turns[0])

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add children, given as distinct pairs in order of parent, then turn."""
        owners, first, n = np.unique(parents, return_index=True, return_counts=True)
        for at, size in zip(first[n > 1].tolist(), n[n > 1].tolist()):
            family = turns[at:at + size]
            base = self._fitting_base(family)
            self.base[parents[at]] = base
            self.check[base + family] = parents[at]
            self.end = max(self.end, base + int(family[-1]) + 1)
        only = first[n == 1]
        slots = self._free_slots(len(only))
        self.base[owners[n == 1]] = slots - turns[only]
        self.check[slots] = parents[only]
        self.end = max(self.end, int(slots.max(initial=0)) + 1)

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of every node along its turn, or -1 where there is none."""
        slots = self.base[nodes] + turns
        inside = (slots >= 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def dense_turns(keys: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Numbers from 0 for distinct keys, by first appearance from the top, so siblings lie close."""
    _, codes = np.unique(keys, return_inverse=True)
    order = np.argsort(depths, kind="stable")
    _, first = np.unique(codes[order], return_index=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    return rank[codes]


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for every prefix of a path, the empty one first."""
    running = xxhash.xxh3_128()
    keys = [running.digest()]
    for at in range(0, len(path), KEY_BYTES):
        running.update(path[at:at + KEY_BYTES])
        keys.append(running.digest())
    return keys


def shard_nodes(paths: pd.DataFrame) -> pd.DataFrame:
    """All trie nodes of some distinct conversations, sorted by path, with counts within the shard."""
    lengths = paths["path"].map(len).to_numpy(np.int64) // KEY_BYTES
    starts = np.cumsum(lengths) - lengths
    depths = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    turns = dense_turns(np.frombuffer(b"".join(paths["path"]), f"S{KEY_BYTES}"), depths)
    turn_sizes = np.concatenate([np.asarray(s, np.int64) for s in paths["sizes"]])
    weights, lows = paths["n"].to_numpy(np.int64), paths["low"].to_numpy(np.int64)

    # Pack the trie level by level. Every conversation steps down to each new node of its own.
    trie = DoubleArray(len(turns))
    order = np.argsort(-lengths, kind="stable")
    at = np.zeros(len(paths), np.int64)
    levels, sizes = [at[:1].copy()], [np.zeros(1, np.int64)]
    reached = [(at.copy(), order)]
    for depth in range(int(lengths.max(initial=0))):
        order = order[:np.searchsorted(-lengths[order], -depth)]
        taken = turns[starts[order] + depth]
        _, one = np.unique(at[order] * (len(turns) + 1) + taken, return_index=True)
        trie.add(at[order][one], taken[one])
        at[order] = trie.step(at[order], taken)
        levels.append(at[order][one])
        sizes.append(turn_sizes[starts[order] + depth][one])
        reached.append((at[order], order))

    n, low = np.zeros(trie.end, np.int64), np.full(trie.end, np.iinfo(np.int64).max)
    for nodes, who in reached:
        np.add.at(n, nodes, weights[who])
        np.minimum.at(low, nodes, lows[who])
    ends = np.full(trie.end, NO_ENDS, object)
    ends[at] = paths["ends"]
    keys, upper = np.full(trie.end, None, object), np.zeros(trie.end, bool)
    for row in {0, len(paths) - 1}:
        node = at[row]
        for key in reversed(_prefix_keys(paths["path"].iloc[row])):
            keys[node], upper[node], node = key, True, trie.check[node]

    # Sum up from the deepest level. What upper nodes add themselves is known only after merging.
    children, leaves, saved = (np.zeros(trie.end, np.int64) for _ in range(3))
    for nodes, size in zip(levels[:0:-1], sizes[:0:-1]):
        inner = ~upper[nodes]
        nodes, size = nodes[inner], size[inner]
        leaves[nodes] += children[nodes] == 0
        saved[nodes] += (n[nodes] - 1) * size
        for total, part in ((children, 1), (leaves, leaves[nodes]), (saved, saved[nodes])):
            np.add.at(total, trie.check[nodes], part)

    nodes = np.concatenate(levels)
    parents = np.maximum(trie.check[nodes], 0)
    own = ~upper[parents]
    return pd.DataFrame({
        "key": keys[nodes],
        "parent": np.where(nodes == 0, None, keys[parents]),
        "conv_id": low[nodes],
        "depth": np.repeat(np.arange(len(levels)), [len(level) for level in levels]),
        "parent_conv_id": pd.Series(low[parents], dtype="Int64").where(own),
        "n_convs": n[nodes],
        "n_children": children[nodes],
        "n_leaves": leaves[nodes],
        "saved_tokens": saved[nodes],
        "size": np.concatenate(sizes),
        "ends": ends[nodes],
    })


def _finished_upper(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add what merged upper nodes themselves count for to all nodes above them."""
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    parents = pd.Index(nodes["key"]).get_indexer(nodes["parent"])
    children, leaves, saved = (nodes[c].to_numpy(np.int64, copy=True) for c in COUNTS[1:])
    gain = ((nodes["n_convs"] - 1) * nodes["size"]).to_numpy(np.int64)
    cuts = np.flatnonzero(np.diff(nodes["depth"])) + 1
    for level in np.split(np.arange(len(nodes)), cuts):
        leaves[level] += children[level] == 0
        saved[level] += gain[level]
        below = level[parents[level] >= 0]
        for total, part in ((children, 1), (leaves, leaves[below]), (saved, saved[below])):
            np.add.at(total, parents[below], part)
    above = nodes["conv_id"].astype("Int64").take(np.maximum(parents, 0)).reset_index(drop=True)
    return nodes.assign(
        n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=above.where(parents >= 0)
    )


def distinct_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Distinct conversations as ``PATHS``: a key per turn, text sizes, and who holds them.

    ``ends`` digests the ids of all conversations that are equal, in ascending order.
    """
    key = F.md5(F.concat_ws(":", F.octet_length("role").cast("string"), F.col("role"), F.col("text")))
    filled = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    turn = F.struct("turn", key.alias("key"), F.octet_length("text").cast("long").alias("size"))
    whole = filled.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        whole = named.join(whole, "conv_id", "full_outer")
    chunks = whole.select(
        "conv_id",
        F.coalesce(F.unhex(F.array_join(F.transform("t", lambda t: t["key"]), "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform("t", lambda t: t["size"]), F.array().cast("array<bigint>")).alias("sizes"),
        F.expr(f"conv_id div {IDS_PER_CHUNK}").alias("chunk"),
    ).groupBy("path", "chunk").agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, running = None, None
        for batch in batches:
            done = []
            for path, sizes, n, low, ids in batch[["path", "sizes", "n", "low", "ids"]].itertuples(index=False):
                if held is not None and held[0] == path:
                    held[2] += n
                    running.update(b"," + ids.encode())
                    continue
                if held is not None:
                    done.append([*held, running.hexdigest()])
                held, running = [path, sizes, n, low], hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["path", "sizes", "n", "low", "ends"])
        if held is not None:
            yield pd.DataFrame([[*held, running.hexdigest()]], columns=["path", "sizes", "n", "low", "ends"])

    return chunks.repartition("path").sortWithinPartitions("path", "chunk").mapInPandas(digest, PATHS)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An opening is a sequence of first turns, the empty one included. ``conversations`` (``conv_id``)
    may name further ones that have no turns. Returns:

    * ``conv_id``, the smallest id that starts with the opening, ``depth``, its turns, and
      ``parent_conv_id``, the ``conv_id`` of the opening one turn shorter (null at the top)
    * ``n_convs`` conversations that start with it, ``n_children`` openings one turn longer, and
      ``n_leaves`` openings from here on that nothing continues
    * ``saved_tokens``: UTF-8 bytes of text that need not be read again from here on if every
      opening is kept after its first use
    * ``ends_sha256`` of the comma-joined ascending ids of the conversations that end here

    Turns are in order of ``turn``, nulls first, and ties have a fixed order. Null roles and texts are
    empty. Repeated rows are turns of their own. Rows without a ``conv_id`` are left out. Texts may
    have any length; only their digests move. Empty tables give no rows. Other columns are ignored.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            turns_each = batch["path"].map(len) // KEY_BYTES + 1
            for _, part in batch.groupby((size + turns_each.cumsum()) // shard_turns):
                held.append(part)
                size += int(turns_each[part.index].sum())
                if size >= shard_turns:
                    yield shard_nodes(pd.concat(held, ignore_index=True))
                    held, size = [], 0
        if held:
            yield shard_nodes(pd.concat(held, ignore_index=True))

    paths = written(distinct_paths(turns, conversations), "conversation-paths")
    nodes = written(
        paths.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(build, NODES), "conversation-nodes"
    )
    merged = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in COUNTS],
        F.first("size").alias("size"),
        F.coalesce(F.max(F.when(F.col("ends") != NO_ENDS, F.col("ends"))), F.lit(NO_ENDS)).alias("ends"),
    )
    upper = written(merged.groupBy(F.lit(0).alias("all")).applyInPandas(_finished_upper, NODES), "upper-nodes")
    above = upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    lower = salted_join(nodes.where("key IS NULL"), above, "parent", by="conv_id")
    lower = lower.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.col("ends").alias("ends_sha256")]
    return lower.select(*columns).unionByName(upper.select(*columns))
