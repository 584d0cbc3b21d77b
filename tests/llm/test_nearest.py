"""Nearest neighbours against all distances."""

import numpy as np

from spreadkit.llm.nearest import Block, chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def test_chi_square_values():
    # Values of printed tables.
    assert round(chi_square_quantile(0.95, 8), 3) == 15.507
    assert round(chi_square_quantile(0.5, 2), 3) == 1.386


def test_neighbours_are_near_and_exact(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3_000, 12)) * rng.uniform(0.2, 2, size=(3_000, 1))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    # Many copies of one vector, repeated rows, another length, and rows that take no part.
    rows += [(5_000 + i, rows[100][1]) for i in range(40)] + rows[:20]
    rows += [(6_000, [1.0, 2.0]), (6_001, [1.0, 2.5]), (None, rows[0][1])]
    rows += [(6_100, None), (6_200, []), (6_300, [0.0] * 12), (6_400, [float("nan")] * 12), (6_500, [None] * 12)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' AS key", "0 AS cell").repartition(4)
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))

    usable = {i: np.array(v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    assert set(got) == {i for i in usable if i % 100 == 0}
    right = wanted = 0
    for query, hits in got.items():
        far = {i: float(np.sqrt(((v - usable[query]) ** 2).sum())) for i, v in usable.items() if len(v) == len(usable[query]) and i != query}
        want = sorted((d, i) for i, d in far.items())[:10]
        hits = sorted(hits)
        assert [h[0] for h in hits] == list(range(1, len(want) + 1))
        assert [(s, i) for _, i, s in hits] == sorted((far[i], i) for _, i, _ in hits)
        right += len({i for _, i in want} & {i for _, i, _ in hits})
        wanted += len(want)
    assert right >= 0.95 * wanted
    assert [i for _, i, _ in sorted(got[100])] == list(range(5_000, 5_010))
    assert got[6_000] == [(1, 6_001, 0.5)]


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(0, [1.0])], SCHEMA)
    for vectors, queries in ((none, none), (none, one), (one, none), (one, one)):
        assert nearest_neighbours(vectors, queries).count() == 0


def test_a_search_without_doubt_is_exact():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2_000, 6))
    block = Block(points, np.arange(2_000))
    for query in rng.normal(size=(20, 6)):
        rows, dist = block.search(query, 5, np.inf, reach=np.inf)
        true = np.sqrt(((points - query) ** 2).sum(axis=1))
        assert rows.tolist() == np.argsort(true)[:5].tolist() and np.array_equal(dist, true[rows])
