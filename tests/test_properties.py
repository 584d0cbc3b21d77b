"""Laws the operators must satisfy, on the small tables and on random point sets."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spreadkit.operators import centers as K
from spreadkit.operators import counting as C
from spreadkit.operators import farthest as FP
from spreadkit.operators import sampling as S
from spreadkit.operators import selection as SEL
from spreadkit.operators.diameter import centers_diameter, diameter_estimate
from spreadkit.plans import labels, pickups, vectors
from tests import brute


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_two_round_count_does_not_depend_on_k(spark, sf_dir):
    recs = labels.records(spark, sf_dir)
    want = _rows(C.class_counts(recs), "class", "n")
    for k in (1, 3, 7, 64):
        assert _rows(C.class_counts_bucketed(recs, k), "class", "n") == want
    total = sum(n for _, n in want)
    assert sum(r["n"] for r in C.partition_sizes(recs, 7).collect()) == total


def test_layout_does_not_change_counts(spark, sf_dir):
    recs = labels.records(spark, sf_dir)
    shuffled = recs.repartition(13, F.rand(5))
    assert _rows(C.class_counts(recs), "class", "n") == _rows(C.class_counts(shuffled), "class", "n")


def test_estimates_within_factor_two(spark, sf_dir):
    pts = pickups.points(spark, sf_dir)
    exact = pickups.pickup_diameter_exact(spark, sf_dir).collect()[0][0]
    sampled = S.diameter_sampled(pts, 10, 3, 2).collect()[0][0]
    kc = centers_diameter(K.farthest_first(pts, 2, 4), 2).collect()[0][0]
    est = diameter_estimate(pts, 2).collect()[0]["diameter_estimate"]
    for value in (sampled, kc, est):
        assert exact / 2 <= value <= exact
    fv = vectors.points(spark, sf_dir)
    exact_v = FP.diameter_exact(fv, 16).collect()[0][0]
    est_v = diameter_estimate(fv, 16).collect()[0]["diameter_estimate"]
    assert exact_v / 2 <= est_v <= exact_v


def test_traversal_prefix_and_single_group_coreset(spark, sf_dir):
    fv = vectors.points(spark, sf_dir)
    five = [r["id"] for r in sorted(K.farthest_first(fv, 16, 5).collect(), key=lambda r: r["rank"])]
    six = [r["id"] for r in sorted(K.farthest_first(fv, 16, 6).collect(), key=lambda r: r["rank"])]
    assert six[:5] == five
    core = SEL.coreset(fv, 16, 5, 1)
    assert [r["id"] for r in sorted(core.collect(), key=lambda r: r["rank"])] == five


def test_two_round_equals_matching_when_groups_are_small(spark, sf_dir):
    fv = vectors.points(spark, sf_dir).orderBy("id").limit(40)
    fv = spark.createDataFrame(fv.collect(), fv.schema)
    direct = SEL.greedy_matching(fv, 16, 6)
    two_round = SEL.diversity_select(fv, 16, 6, 8)
    assert _rows(direct, "rank", "id") == _rows(two_round, "rank", "id")


coords = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)).map(lambda t: (float(t[0]), float(t[1]))),
    min_size=1, max_size=14,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9), st.integers(-9, 9)), min_size=4, max_size=9, unique=True),
       st.integers(2, 4))
def test_matching_scores_at_least_half_the_optimum(spark, pts, k):
    from itertools import combinations

    as_dict = {i: [float(v) for v in c] for i, c in enumerate(pts)}

    def score(ids):
        pairs = list(combinations(ids, 2))
        return sum(math.sqrt(brute.sq(as_dict[a], as_dict[b])) for a, b in pairs) / len(pairs)

    df = spark.createDataFrame([(i, v) for i, v in as_dict.items()], "id bigint, vec array<double>")
    picked = [r["id"] for r in SEL.greedy_matching_bounded(df, 3, k).collect()]
    best = max(score(c) for c in combinations(as_dict, k))
    assert score(picked) >= best / 2
