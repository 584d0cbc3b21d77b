"""Plain-Python brute-force implementations used to check the distributed operators.

They follow the written rules directly (loops over lists, exact sorting, no tiling or
pruning) so that a disagreement points at the Spark side.
"""

from __future__ import annotations

import hashlib
import math
import re
from fractions import Fraction

import numpy as np

NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def judge_line(line: str, d: int):
    if not any(ord(ch) > 0x20 for ch in line):
        return "blank", None
    body = line.rstrip(",") if line.endswith(",") else line
    while body.endswith(","):
        body = body[:-1]
    fields = body.split(",")
    if len(fields) != d:
        return "field_count", None
    values = []
    for f in fields:
        s = f
        while s and ord(s[0]) <= 0x20:
            s = s[1:]
        while s and ord(s[-1]) <= 0x20:
            s = s[:-1]
        if not NUMBER.fullmatch(s):
            return "bad_number", None
        v = float(s)
        if not math.isfinite(v):
            return "bad_number", None
        values.append(v)
    return None, values


def tokenize(line: str):
    out = []
    cur = 0
    toks = [t for t in line.split(" ") if t != ""]
    for i, t in enumerate(toks):
        if re.fullmatch(r"[0-9]+", t, flags=re.ASCII):
            cur = int(t)
        else:
            out.append((i, cur, t))
    return out


def sq(a, b):
    acc = 0.0
    for x, y in zip(a, b):
        diff = x - y
        acc += diff * diff
    return acc


def md5_key(seed, i):
    return hashlib.md5(f"{seed}:{i}".encode()).hexdigest()


def k_center(points: dict, k: int, first=None):
    ids = sorted(points)
    if not ids:
        return []
    picked = [ids[0] if first is None else first]
    near = {i: math.sqrt(sq(points[i], points[picked[0]])) for i in ids}
    while len(picked) < min(k, len(ids)):
        best = None
        for i in ids:
            if i in picked:
                continue
            if best is None or near[i] > near[best]:
                best = i
        picked.append(best)
        for i in ids:
            near[i] = min(near[i], math.sqrt(sq(points[i], points[best])))
    return picked


def greedy_matching(points: dict, k: int):
    ids = sorted(points)
    if k >= len(ids):
        return ids
    arr = np.array([points[i] for i in ids], dtype=np.float64)
    n = len(ids)
    m = np.zeros((n, n))
    for j in range(arr.shape[1]):
        diff = arr[:, j][:, None] - arr[:, j][None, :]
        m += diff * diff
    picked = []
    used = set()
    for _ in range(k // 2):
        best = None
        for a in range(n):
            if a in used:
                continue
            row = m[a].copy()
            for u in used:
                row[u] = -1.0
            row[: a + 1] = -1.0
            b = int(np.argmax(row))
            if row[b] < 0:
                continue
            if best is None or row[b] > best[0]:
                best = (row[b], a, b)
        picked += [ids[best[1]], ids[best[2]]]
        used.update((best[1], best[2]))
    if k % 2:
        picked.append(next(ids[i] for i in range(n) if i not in used))
    return picked


def orient(o, a, b):
    ox, oy = Fraction(o[0]), Fraction(o[1])
    v = (Fraction(a[0]) - ox) * (Fraction(b[1]) - oy) - (Fraction(a[1]) - oy) * (Fraction(b[0]) - ox)
    return (v > 0) - (v < 0)


def convex_hull(points: dict):
    """Exact hull with rational arithmetic: list of ids, counter-clockwise from min (x, y)."""
    rep = {}
    for i in sorted(points):
        key = (points[i][0], points[i][1])
        if key not in rep:
            rep[key] = i
    pts = sorted(rep)
    if len(pts) <= 2:
        return [rep[p] for p in pts]
    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and orient(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and orient(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return [rep[p] for p in lower[:-1] + upper[:-1]]
