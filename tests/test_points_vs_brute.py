"""Pickup and feature-vector reports against plain-Python brute-force computations."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from spreadkit.plans import pickups, vectors
from tests import brute


@pytest.fixture(scope="module")
def lines(sf_dir):
    return pq.read_table(f"{sf_dir}/pickup_lines.parquet").to_pylist()


@pytest.fixture(scope="module")
def pts(lines):
    out = {}
    for r in lines:
        reason, vec = brute.judge_line(r["line"], 2)
        if reason is None:
            out[r["line_id"]] = vec
    return out


@pytest.fixture(scope="module")
def fvecs(sf_dir):
    out = {}
    for r in pq.read_table(f"{sf_dir}/feature_vectors.parquet").to_pylist():
        v = r["vec"]
        if v is None or len(v) != 16 or any(x is None for x in v) or any(not math.isfinite(x) for x in v):
            continue
        out[r["vec_id"]] = [float(x) for x in v]
    return out


def _all_pairs_max(points: dict):
    ids = sorted(points)
    arr = np.array([points[i] for i in ids])
    best, pair = -1.0, None
    for s in range(0, len(ids), 1024):
        blk = arr[s:s + 1024]
        m = np.zeros((len(blk), len(ids)))
        for j in range(arr.shape[1]):
            diff = blk[:, j][:, None] - arr[:, j][None, :]
            m += diff * diff
        for r in range(len(blk)):
            m[r, : s + r + 1] = -1.0
        mx = m.max()
        if mx > best:
            best = mx
            rr, cc = np.nonzero(m == mx)
            pair = min((ids[s + a], ids[b]) for a, b in zip(rr, cc))
        elif mx == best:
            rr, cc = np.nonzero(m == mx)
            pair = min(pair, min((ids[s + a], ids[b]) for a, b in zip(rr, cc)))
    return best, pair


def test_read_points_and_rejects(spark, sf_dir, lines):
    got = {r["id"]: list(r["vec"]) for r in pickups.pickup_points(spark, sf_dir).collect()}
    rej = {r["line_id"]: r["reason"] for r in pickups.pickup_line_rejects(spark, sf_dir).collect()}
    for r in lines:
        reason, vec = brute.judge_line(r["line"], 2)
        if reason is None:
            assert got[r["line_id"]] == vec, r["line"]
        else:
            assert rej[r["line_id"]] == reason, r["line"]
    assert len(got) + len(rej) == len(lines)


def test_hull_and_diameter(spark, sf_dir, pts):
    hull = sorted(pickups.pickup_convex_hull(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in hull] == brute.convex_hull(pts)
    best, pair = _all_pairs_max(pts)
    d = pickups.pickup_diameter_exact(spark, sf_dir).collect()[0]["diameter"]
    assert d == math.sqrt(best)
    fp = pickups.farthest_pickup_pair(spark, sf_dir).collect()[0]
    assert (fp["id_a"], fp["id_b"]) == pair


def test_sampling(spark, sf_dir, pts):
    order = sorted(pts, key=lambda i: (brute.md5_key(7, i), i))[:100]
    got = sorted(pickups.sample_pickups(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in got] == order
    rest = [i for i in pts if i not in set(order)]
    best = max(brute.sq(pts[a], pts[b]) for a in order for b in rest)
    assert pickups.pickup_diameter_sampled(spark, sf_dir).collect()[0]["diameter"] == math.sqrt(best)


def test_k_center_and_coverage(spark, sf_dir, pts):
    want = brute.k_center(pts, 8)
    got = sorted(pickups.pickup_k_center(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in got] == want
    first = sorted(pts, key=lambda i: (brute.md5_key(7, i), i))[0]
    seeded = sorted(pickups.pickup_k_center_seeded(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in seeded] == brute.k_center(pts, 8, first=first)
    cover = pickups.kcenter_coverage_radius(spark, sf_dir).collect()[0]
    near = {i: min(math.sqrt(brute.sq(pts[i], pts[c])) for c in want) for i in pts}
    radius = max(near.values())
    assert cover["radius"] == radius
    assert cover["id"] == min(i for i in pts if near[i] == radius)


def test_nearest_depot(spark, sf_dir, pts):
    depots = pq.read_table(f"{sf_dir}/depots.parquet").to_pylist()
    got = {r["id"]: (r["depot_id"], r["dist"]) for r in pickups.nearest_depot(spark, sf_dir).collect()}
    for i, v in pts.items():
        best = min((math.sqrt(brute.sq(v, [dp["lat"], dp["lon"]])), dp["depot_id"]) for dp in depots)
        assert got[i] == (best[1], best[0])


def test_vector_pairs(spark, sf_dir, fvecs):
    best, pair = _all_pairs_max(fvecs)
    fp = vectors.farthest_vector_pair(spark, sf_dir).collect()[0]
    assert (fp["id_a"], fp["id_b"]) == pair
    assert vectors.vector_diameter_exact(spark, sf_dir).collect()[0]["diameter"] == math.sqrt(best)
    ids = sorted(fvecs)
    total, n = 0.0, 0
    for a in range(len(ids)):
        for b in range(a + 1, len(ids)):
            total += math.sqrt(brute.sq(fvecs[ids[a]], fvecs[ids[b]]))
            n += 1
    avg = vectors.vector_avg_distance(spark, sf_dir).collect()[0]["avg_distance"]
    assert avg == pytest.approx(total / n, rel=1e-12)


def test_vector_selection(spark, sf_dir, fvecs):
    got = sorted(vectors.vector_k_center(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in got] == brute.k_center(fvecs, 8)
    match = sorted(vectors.vector_greedy_matching(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in match] == brute.greedy_matching(fvecs, 8)
    core = vectors.vector_coreset(spark, sf_dir).collect()
    core_ids = {}
    for bucket in range(16):
        grp = {i: v for i, v in fvecs.items() if i % 16 == bucket}
        want = brute.k_center(grp, 8)
        have = [r["id"] for r in sorted((r for r in core if r["bucket"] == bucket), key=lambda r: r["rank"])]
        assert have == want
        core_ids.update({i: fvecs[i] for i in want})
    sel = sorted(vectors.vector_diversity_select(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in sel] == brute.greedy_matching(core_ids, 8)


@pytest.fixture(scope="module")
def fvecs_with_collection(sf_dir):
    out = {}
    for r in pq.read_table(f"{sf_dir}/feature_vectors.parquet").to_pylist():
        v = r["vec"]
        if v is None or len(v) != 16 or any(x is None for x in v) or any(not math.isfinite(x) for x in v):
            continue
        out[r["vec_id"]] = (r["collection"], [float(x) for x in v])
    return out


def _mean_pair_distance(points: dict):
    ids = sorted(points)
    dists = [math.sqrt(brute.sq(points[a], points[b])) for i, a in enumerate(ids) for b in ids[i + 1:]]
    return sum(dists) / len(dists) if dists else None


def test_center_assignment(spark, sf_dir, fvecs):
    centers = brute.k_center(fvecs, 8)
    got = {r["id"]: (r["center_id"], r["dist"]) for r in vectors.vector_center_assignment(spark, sf_dir).collect()}
    for i, v in fvecs.items():
        best = min((math.sqrt(brute.sq(v, fvecs[c])), rank, c) for rank, c in enumerate(centers))
        assert got[i] == (best[2], best[0])


def test_collections(spark, sf_dir, fvecs_with_collection):
    by_coll = {}
    for i, (coll, v) in fvecs_with_collection.items():
        if coll is not None:
            by_coll.setdefault(coll, {})[i] = v
    picked = {}
    for r in vectors.diversity_by_collection(spark, sf_dir).collect():
        picked.setdefault(r["collection"], []).append((r["rank"], r["id"]))
    spread = {r["collection"]: (r["n_points"], r["diameter_kcenter"]) for r in vectors.collection_spread(spark, sf_dir).collect()}
    assert set(picked) == set(by_coll) == set(spread)
    for coll, pts in by_coll.items():
        core = {}
        for bucket in range(16):
            grp = {i: v for i, v in pts.items() if i % 16 == bucket}
            core.update({i: pts[i] for i in brute.k_center(grp, 8)})
        assert [i for _, i in sorted(picked[coll])] == brute.greedy_matching(core, 8)
        centers = brute.k_center(pts, 8)
        diam = max((math.sqrt(brute.sq(pts[a], pts[b])) for a in centers for b in centers), default=0.0)
        assert spread[coll] == (len(pts), diam)


def test_scores(spark, sf_dir, fvecs):
    match = brute.greedy_matching(fvecs, 8)
    score = vectors.greedy_matching_score(spark, sf_dir).collect()[0]["score"]
    assert score == pytest.approx(_mean_pair_distance({i: fvecs[i] for i in match}), rel=1e-12)
    core = {}
    for bucket in range(16):
        grp = {i: v for i, v in fvecs.items() if i % 16 == bucket}
        core.update({i: fvecs[i] for i in brute.k_center(grp, 8)})
    sel = brute.greedy_matching(core, 8)
    row = vectors.diversity_score(spark, sf_dir).collect()[0]
    assert row["n_points"] == len(fvecs)
    assert row["score"] == pytest.approx(_mean_pair_distance({i: fvecs[i] for i in sel}), rel=1e-12)


def _diameter(points: dict):
    ids = sorted(points)
    return max((math.sqrt(brute.sq(points[a], points[b])) for i, a in enumerate(ids) for b in ids[i + 1:]), default=0.0)


def test_spread_by_day_and_file(spark, sf_dir, lines, pts):
    import datetime

    groups_day, groups_file = {}, {}
    for r in lines:
        if r["line_id"] in pts:
            day = r["landed_at"].astimezone(datetime.timezone.utc).date()
            groups_day.setdefault(day, {})[r["line_id"]] = pts[r["line_id"]]
            groups_file.setdefault(r["path"], {})[r["line_id"]] = pts[r["line_id"]]
    for report, groups, key in ((pickups.daily_pickup_spread, groups_day, "day"), (pickups.pickup_spread_by_file, groups_file, "path")):
        got = {r[key]: (r["n_points"], r["n_vertices"], r["diameter"]) for r in report(spark, sf_dir).collect()}
        assert set(got) == set(groups)
        for g, members in groups.items():
            hull = brute.convex_hull(members)
            best = max((brute.sq(members[a], members[b]) for a in hull for b in hull), default=0.0)
            assert got[g] == (len(members), len(hull), math.sqrt(best))


def test_pair_list_and_reports(spark, sf_dir, fvecs):
    got = {(r["id_a"], r["id_b"]): r["dist"] for r in vectors.vector_pair_distances(spark, sf_dir).collect()}
    ids = sorted(fvecs)
    assert len(got) == len(ids) * (len(ids) - 1) // 2
    for i, a in enumerate(ids[:40]):
        for b in ids[i + 1:]:
            assert got[(a, b)] == math.sqrt(brute.sq(fvecs[a], fvecs[b]))
    rep = {r["method"]: (r["k"], r["diameter"]) for r in vectors.vector_diameter_report(spark, sf_dir).collect()}
    exact = _diameter(fvecs)
    sample = sorted(fvecs, key=lambda i: (brute.md5_key(7, i), i))[:100]
    rest = [i for i in fvecs if i not in set(sample)]
    sampled = math.sqrt(max(brute.sq(fvecs[a], fvecs[b]) for a in sample for b in rest))
    centers = brute.k_center(fvecs, 8)
    kc = max(math.sqrt(brute.sq(fvecs[a], fvecs[b])) for a in centers for b in centers)
    assert rep == {"exact": (None, exact), "sampled": (100, sampled), "kcenter": (8, kc)}


def test_vector_line_jobs(spark, sf_dir):
    from spreadkit.plans import jobs

    rows = pq.read_table(f"{sf_dir}/vector_lines.parquet").to_pylist()
    pts = {}
    for r in rows:
        reason, vec = brute.judge_line(r["line"], 8)
        if reason is None:
            pts[r["line_id"]] = vec
    core = {}
    for bucket in range(16):
        grp = {i: v for i, v in pts.items() if i % 16 == bucket}
        core.update({i: pts[i] for i in brute.k_center(grp, 8)})
    picked = sorted(vectors.diversity_job(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["id"] for r in picked] == brute.greedy_matching(core, 8)
    rep = jobs.diversity_job(spark, spark.read.parquet(f"{sf_dir}/vector_lines.parquet"))
    assert rep.values["n_points"] == len(pts)
    assert sum(rep.values["rejected"].values()) == len(rows) - len(pts)
    report = {r["method"]: r["diameter"] for r in vectors.vector_line_diameter_report(spark, sf_dir).collect()}
    assert report["exact"] == _diameter(pts)


def test_round_robin_sizes_cover_all_records(spark, sf_dir):
    from spreadkit.plans import labels

    sizes = [r["n"] for r in labels.partition_sizes_round_robin(spark, sf_dir).collect()]
    assert len(sizes) <= 7 and sum(sizes) == labels.records(spark, sf_dir).count()
    assert max(sizes) - min(sizes) <= max(sizes) * 0.2


def test_many_tiles(spark, sf_dir, fvecs):
    from spreadkit.operators import farthest as FP
    from spreadkit.operators import pairs as P
    from spreadkit.operators import selection as SEL

    pts = vectors.points(spark, sf_dir)
    best, pair = _all_pairs_max(fvecs)
    for block_rows in (7, 40):
        fp = FP.farthest_pair(pts, 16, block_rows=block_rows).collect()[0]
        assert (fp["id_a"], fp["id_b"], fp["dist"]) == (pair[0], pair[1], math.sqrt(best))
        assert FP.diameter_exact(pts, 16, block_rows=block_rows).collect()[0][0] == math.sqrt(best)
        n = len(fvecs)
        assert P.pairwise_distances(pts, 16, block_rows=block_rows).count() == n * (n - 1) // 2
        for k in (5, 8):
            got = sorted(SEL.greedy_matching(pts, 16, k, block_rows=block_rows).collect(), key=lambda r: r["rank"])
            assert [r["id"] for r in got] == brute.greedy_matching(fvecs, k)
    ids = sorted(fvecs)
    total = sum(math.sqrt(brute.sq(fvecs[a], fvecs[b])) for i, a in enumerate(ids) for b in ids[i + 1:])
    avg = P.avg_pairwise_distance(pts, 16, block_rows=13).collect()[0][0]
    assert avg == pytest.approx(total / (len(ids) * (len(ids) - 1) / 2), rel=1e-12)
