"""NumPy kernels that run inside Spark tasks (``mapInPandas`` / ``applyInPandas``).

Only work that the DataFrame API cannot express row by row lives here: planar convex hulls,
farthest-first traversal inside a bounded group, greedy matching on a bounded candidate set,
and block-pair reductions over all pairs of points. Spark partitions and shuffles the work;
each call sees one partition or one bounded group.

Squared distances are accumulated one dimension at a time, in dimension order, exactly like
the Spark expression in :mod:`spreadkit.functions.columns`, so both paths agree bit for bit.
"""

from __future__ import annotations

import numpy as np

# Error bound of the floating-point orientation test (Shewchuk's ccwerrboundA).
_CCW_ERRBOUND = (3.0 + 16.0 * 2.0**-53) * 2.0**-53


# ---------------------------------------------------------------------------------------------
# Exact orientation and monotone-chain hull


def orient(ox: float, oy: float, ax: float, ay: float, bx: float, by: float) -> int:
    """Sign of the cross product (a - o) x (b - o), exact for any doubles.

    The floating-point value decides whenever it is farther from zero than its rounding
    error bound; otherwise the sign is recomputed with exact rationals.
    """
    detl = (ax - ox) * (by - oy)
    detr = (ay - oy) * (bx - ox)
    det = detl - detr
    bound = _CCW_ERRBOUND * (abs(detl) + abs(detr))
    if det > bound:
        return 1
    if det < -bound:
        return -1
    return _exact_orient(ox, oy, ax, ay, bx, by)


def _exact_orient(ox: float, oy: float, ax: float, ay: float, bx: float, by: float) -> int:
    """The same sign in exact integer arithmetic.

    Every finite double is an integer over a power of two, so scaling all six coordinates to
    the largest denominator makes them exact integers; the sign is unchanged by the scale.
    """
    ratios = [float(v).as_integer_ratio() for v in (ox, oy, ax, ay, bx, by)]
    den = max(d for _, d in ratios)
    o_x, o_y, a_x, a_y, b_x, b_y = (num * (den // d) for num, d in ratios)
    exact = (a_x - o_x) * (b_y - o_y) - (a_y - o_y) * (b_x - o_x)
    return (exact > 0) - (exact < 0)


def _unique_points(ids: np.ndarray, xs: np.ndarray, ys: np.ndarray):
    """Points sorted by (x, y); coincident points collapse to the one with the lowest id."""
    order = np.lexsort((ids, ys, xs))
    ids, xs, ys = ids[order], xs[order], ys[order]
    if len(ids) > 1:
        keep = np.ones(len(ids), dtype=bool)
        keep[1:] = (xs[1:] != xs[:-1]) | (ys[1:] != ys[:-1])
        ids, xs, ys = ids[keep], xs[keep], ys[keep]
    return ids, xs, ys


def _chain(ids, xs, ys):
    """Andrew's monotone chain over unique sorted points; collinear points are dropped."""
    n = len(ids)
    if n <= 2:
        return list(range(n))
    lower: list[int] = []
    for i in range(n):
        while len(lower) >= 2 and orient(xs[lower[-2]], ys[lower[-2]], xs[lower[-1]], ys[lower[-1]], xs[i], ys[i]) <= 0:
            lower.pop()
        lower.append(i)
    upper: list[int] = []
    for i in range(n - 1, -1, -1):
        while len(upper) >= 2 and orient(xs[upper[-2]], ys[upper[-2]], xs[upper[-1]], ys[upper[-1]], xs[i], ys[i]) <= 0:
            upper.pop()
        upper.append(i)
    return lower[:-1] + upper[:-1]


def _strictly_inside(cand: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Mask of points strictly inside the hull of the points ``cand`` (by a margin above the
    rounding error of the orientation test); all False if that hull has no area."""
    cx, cy = xs[cand], ys[cand]
    order = np.lexsort((cy, cx))
    cid, ux, uy = _unique_points(np.arange(len(cand))[order], cx[order], cy[order])
    poly = _chain(cid, ux, uy)
    inside = np.ones(len(xs), dtype=bool)
    if len(poly) < 3:
        return ~inside
    px, py = ux[poly], uy[poly]
    for j in range(len(px)):
        ax, ay = px[j], py[j]
        bx, by = px[(j + 1) % len(px)], py[(j + 1) % len(px)]
        detl = (bx - ax) * (ys - ay)
        detr = (by - ay) * (xs - ax)
        det = detl - detr
        inside &= det > _CCW_ERRBOUND * (np.abs(detl) + np.abs(detr))
    return inside


def _prefilter(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Mask of points that may lie on the hull.

    Any polygon spanned by input points lies inside the hull, so a point strictly inside
    such a polygon cannot be a hull vertex. First the extreme points in eight directions
    (Akl-Toussaint), then the hull of an evenly strided subsample of the survivors, which
    hugs the boundary far more closely.
    """
    n = len(xs)
    if n < 64:
        return np.ones(n, dtype=bool)
    extremes = {int(np.argmin(xs)), int(np.argmax(xs)), int(np.argmin(ys)), int(np.argmax(ys)),
                int(np.argmin(xs + ys)), int(np.argmax(xs + ys)), int(np.argmin(xs - ys)), int(np.argmax(xs - ys))}
    keep = ~_strictly_inside(np.array(sorted(extremes)), xs, ys)
    survivors = np.nonzero(keep)[0]
    if len(survivors) > 4096:
        sample = survivors[:: len(survivors) // 2048]
        keep &= ~_strictly_inside(sample, xs, ys)
    return keep


def hull_vertices(ids: np.ndarray, xs: np.ndarray, ys: np.ndarray):
    """Convex hull vertices, counter-clockwise from the smallest (x, y).

    Returns ``(ids, xs, ys)`` of the vertices; coincident points are represented by their
    lowest id and points on an edge between two vertices are not vertices.
    """
    ids = np.asarray(ids, dtype=np.int64)
    xs = np.asarray(xs, dtype=np.float64)
    ys = np.asarray(ys, dtype=np.float64)
    keep = _prefilter(xs, ys)
    ids, xs, ys = _unique_points(ids[keep], xs[keep], ys[keep])
    idx = _chain(ids, xs, ys)
    return ids[idx], xs[idx], ys[idx]


# ---------------------------------------------------------------------------------------------
# Distances


def sq_dist_to(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``points`` to ``center``, summed in dimension order."""
    acc = np.zeros(points.shape[0], dtype=np.float64)
    for j in range(points.shape[1]):
        diff = points[:, j] - center[j]
        acc += diff * diff
    return acc


def sq_dist_block(a: np.ndarray, b: np.ndarray, rows_per_chunk: int = 32) -> np.ndarray:
    """Matrix of squared distances between rows of ``a`` and rows of ``b`` (dimension order).

    Works on row chunks with in-place arithmetic so the working set stays in cache; every
    entry is still ``((a0-b0)^2 + (a1-b1)^2) + ...`` in dimension order.
    """
    n, m = a.shape[0], b.shape[0]
    acc = np.zeros((n, m), dtype=np.float64)
    bt = np.ascontiguousarray(b.T)
    tmp = np.empty((min(rows_per_chunk, max(n, 1)), m), dtype=np.float64)
    for start in range(0, n, rows_per_chunk):
        stop = min(n, start + rows_per_chunk)
        out = acc[start:stop]
        t = tmp[: stop - start]
        for j in range(a.shape[1]):
            np.subtract(a[start:stop, j][:, None], bt[j][None, :], out=t)
            np.multiply(t, t, out=t)
            np.add(out, t, out=out)
    return acc


def sum_of_distances(a: np.ndarray, b: np.ndarray, same: bool, rows: int = 128, columns: int = 2048) -> float:
    """Sum of the distances between rows of ``a`` and of ``b``; if both are the ``same`` set, each pair counts once.

    Squared distances come from one matrix product per piece, ``|a|^2 + |b|^2 - 2ab``, which is several times
    faster than differences. It loses digits where points lie close together compared with their
    distance from the middle. Those pairs are computed again from their differences.
    """
    middle = b.mean(axis=0) if len(b) else 0.0
    sets = []
    for points in (a, b):
        norms = ((points - middle) ** 2).sum(axis=1)
        order = np.argsort(norms)  # so that a few far points share their pieces
        sets.append((points[order], points[order] - middle, norms[order]))
    (a, a0, a_sq), (b, b0, b_sq) = sets
    left = np.column_stack([-2 * a0, a_sq, np.ones(len(a))])
    right = np.ascontiguousarray(np.column_stack([b0, np.ones(len(b)), b_sq]).T)
    total = 0.0
    for i in range(0, len(a), rows):
        for j in range(i // columns * columns if same else 0, len(b), columns):
            sq = left[i:i + rows] @ right[:, j:j + columns]
            least = 1e-4 * (a_sq[i:i + rows].max() + b_sq[j:j + columns].max())
            if not sq.min() >= least:  # also if a sum is beyond the range of numbers
                r, c = np.nonzero(~(sq >= least))
                if len(r) > sq.size // 16:
                    sq = sq_dist_block(a[i:i + rows], b[j:j + columns])
                else:
                    sq[r, c] = ((a[i + r] - b[j + c]) ** 2).sum(axis=1)
            if same and j < i + rows:
                sq[np.arange(j, j + sq.shape[1]) <= np.arange(i, i + len(sq))[:, None]] = 0.0
            total += float(np.sqrt(sq, out=sq).sum())
    return total


def _farthest_later(pts: np.ndarray, rows: np.ndarray, free: np.ndarray, rows_per_chunk: int = 64):
    """For each of ``rows`` the largest squared distance to a free later row, and the first such row."""
    sq, partner = np.empty(len(rows)), np.empty(len(rows), dtype=np.int64)
    later = np.arange(len(pts))
    for start in range(0, len(rows), rows_per_chunk):
        chunk = rows[start:start + rows_per_chunk]
        block = np.where(free & (later > chunk[:, None]), sq_dist_block(pts[chunk], pts), -np.inf)
        best = block.argmax(axis=1)
        partner[start:start + len(chunk)] = best
        sq[start:start + len(chunk)] = block[np.arange(len(chunk)), best]
    return sq, partner


def greedy_matching(ids: np.ndarray, pts: np.ndarray, k: int) -> list[int]:
    """Greedy matching on a set bounded by parameters: positions of the picked points in rank order.

    If ``k >= n`` every point is returned by ascending id. Otherwise ``k // 2`` times the
    unpicked pair with the largest squared distance is taken (ties to the smallest lower id,
    then the smallest higher id), lower id first; an odd ``k`` adds the lowest unpicked id.

    Each point remembers only its farthest partner of a higher id, so memory grows with the
    number of points, not of pairs. After a pick, points that lost their partner look again.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    if k >= n:
        return [int(i) for i in order]
    pts = pts[order]
    free = np.ones(n, dtype=bool)
    sq, partner = _farthest_later(pts, np.arange(n), free)
    picked: list[int] = []
    for _ in range(k // 2):
        a = int(np.argmax(sq))  # first maximum = lowest id, since rows are sorted by id
        b = int(partner[a])
        picked += [a, b]
        free[[a, b]] = False
        sq[[a, b]] = -np.inf
        lost = np.flatnonzero(free & ((partner == a) | (partner == b)))
        sq[lost], partner[lost] = _farthest_later(pts, lost, free)
    if k % 2 == 1:
        picked.append(int(np.flatnonzero(free)[0]))
    return [int(order[p]) for p in picked]
