"""Exact near-duplicate search among embeddings with cover trees.

Vectors link when they carry the same label and their cosine reaches a threshold. Each label's
vectors are dealt into blocks, and every pair of blocks is one task. It builds a cover tree of
each block, whose levels halve the radius, and walks both trees together. Two nodes farther apart
than their covering radii and the threshold allow are dropped with all below them; two nodes so
close that all their members must link are counted at once.

A task returns one row for each vector it found links for, never the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.llm.components import connected_components, written

BLOCK_VECTORS = 5_000
# Nodes whose members make at most this many pairs are compared in full.
DIRECT_PAIRS = 4_096
# Distances computed from dot products are off by less than this.
SLACK = 1e-6
CHUNK = 256

FOUND = "id bigint, links bigint, root bigint"


@dataclass
class Node:
    """Members of a cover-tree node, its center first, and the farthest one's distance."""

    members: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def _distance(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * dots))


def _cover(points: np.ndarray, members: np.ndarray, radius: float) -> list[Node]:
    """Greedy net: every member lies within ``radius`` of a center; centers lie farther apart."""
    nodes = []
    while len(members):
        candidates = members[:CHUNK]
        far = _distance(points[members] @ points[candidates].T)
        free = np.ones(len(members), dtype=bool)
        for c in range(len(candidates)):
            if free[c]:
                inside = free & (far[:, c] <= radius)
                inside[c] = True
                free &= ~inside
                own = np.flatnonzero(inside)
                own = np.concatenate([[c], own[own != c]])
                nodes.append(Node(members[own], float(far[own[1:], c].max(initial=0.0))))
        members = members[free]
    return nodes


def cover_tree(points: np.ndarray, members: np.ndarray) -> Node:
    """Cover tree of some unit vectors; a node's center stays a center on every level below."""
    top = Node(members, float(_distance(points[members] @ points[members[0]]).max()))
    growing = [top]
    while growing:
        node = growing.pop()
        if node.radius > SLACK and len(node.members) ** 2 > DIRECT_PAIRS:
            level = 2.0 ** np.ceil(np.log2(node.radius) - 1)
            node.children = _cover(points, node.members, level)
            growing += node.children
    return top


class _Links:
    """Link counts and local components of the vectors of one task."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.counts = weights, np.zeros(len(weights), np.int64)
        self.parent = list(range(len(weights)))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)

    def within(self, a: np.ndarray) -> None:
        """All of ``a`` link with each other."""
        self.counts[a] += self.weights[a].sum() - self.weights[a]
        for i in a.tolist():
            self.join(int(a[0]), i)

    def between(self, a: np.ndarray, b: np.ndarray) -> None:
        """All of ``a`` link with all of ``b``."""
        self.counts[a] += self.weights[b].sum()
        self.counts[b] += self.weights[a].sum()
        for i in [*a.tolist(), *b.tolist()]:
            self.join(int(a[0]), i)

    def pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.counts, a, self.weights[b])
        np.add.at(self.counts, b, self.weights[a])
        for i, j in zip(a.tolist(), b.tolist()):
            self.join(i, j)


def link_trees(points: np.ndarray, a: Node, b: Node, cosine: float, links: _Links) -> None:
    """Walk two trees, or one against itself, and record every link between them."""
    reach = float(np.sqrt(2.0 - 2.0 * cosine))
    walking = [(a, b)]
    while walking:
        x, y = walking.pop()
        if x is y and 2 * x.radius < reach - SLACK:
            links.within(x.members)
        elif not (x.children or y.children):
            linked = points[x.members] @ points[y.members].T >= cosine
            i, j = np.nonzero(np.triu(linked, 1) if x is y else linked)
            links.pairs(x.members[i], y.members[j])
        else:
            _walk_down(points, x, y, reach, links, walking)


def _walk_down(points: np.ndarray, x: Node, y: Node, reach: float, links: _Links, walking: list) -> None:
    """Compare the children of two nodes by the distance of their centers."""
    xs, ys = x.children or [x], y.children or [y]
    centers = points[[n.members[0] for n in ys]].T
    radii = np.array([n.radius for n in ys])
    for start in range(0, len(xs), CHUNK):
        part = xs[start:start + CHUNK]
        far = _distance(points[[n.members[0] for n in part]] @ centers)
        bound = np.array([n.radius for n in part])[:, None] + radii
        near = far - bound <= reach + SLACK
        if x is y:
            near &= np.arange(len(ys)) >= np.arange(start, start + len(part))[:, None]
        sure = far + bound < reach - SLACK
        for i, j in zip(*(v.tolist() for v in np.nonzero(near))):
            if sure[i, j] and part[i] is not ys[j]:
                links.between(part[i].members, ys[j].members)
            else:
                walking.append((part[i], ys[j]))


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``, ``label``) whose cosine is at least ``cosine``.

    Returns per row ``vec_id``, ``n_links`` (other rows it links with directly) and
    ``component_id``, the smallest ``vec_id`` that links reach. Only equal labels and vectors of
    equal length are compared. Rows with a null label, and vectors that are null, empty or zero or
    hold null, NaN or infinite components, link with nothing. Equal vectors count one by one
    but are compared once. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64("label", "embedding").alias("h"), F.xxhash64("embedding", "label", F.lit(1)).alias("g")))
    rows = rows.withColumn("key", key)
    distinct = written(
        rows.where("key IS NOT NULL").groupBy("key").agg(
            F.min("vec_id").alias("id"),
            F.count(F.lit(1)).alias("weight"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        ),
        "vectors",
    )
    sized = distinct.withColumn("dims", F.size("embedding"))
    blocks = sized.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sized.join(blocks, ["label", "dims"]).withColumn("own", own).withColumn("other", other).select(
        "label", "dims", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "own", "id", "weight", "embedding",
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(part["embedding"].to_numpy()).astype(np.float64)
        points /= np.abs(points).max(axis=1)[:, None]
        points /= np.linalg.norm(points, axis=1)[:, None]
        links = _Links(part["weight"].to_numpy(np.int64))
        blocks = [cover_tree(points, np.flatnonzero(part["own"] == b)) for b in part["own"].unique()]
        if part["i"].iloc[0] == part["j"].iloc[0]:
            link_trees(points, blocks[0], blocks[0], cosine, links)
        elif len(blocks) == 2:
            link_trees(points, *blocks, cosine, links)
        found = np.flatnonzero(links.counts)
        ids = part["id"].to_numpy(np.int64)
        roots = ids[[links.root(int(i)) for i in found]] if len(found) else ids[:0]
        return pd.DataFrame({"id": ids[found], "links": links.counts[found], "root": roots})

    found = written(dealt.groupBy("label", "dims", "i", "j").applyInPandas(compare, FOUND), "vector-links")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.select("key", "id", "weight").join(counts, "id", "left").join(
        classes.withColumnRenamed("node", "id"), "id", "left"
    ).select("key", "weight", "links", F.coalesce("component", "id").alias("component"))
    return rows.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id",
        (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
