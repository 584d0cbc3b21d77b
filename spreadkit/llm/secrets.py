"""Finding and removing credentials in documents.

Strong patterns stand alone: assignments such as ``password = ...``, access identifiers and long
hexadecimal strings. Weak candidates, such as a bare 40-character key or an endpoint, mean
nothing by themselves. They are reported only when complementary parts occur together: an
interval join ties each candidate to access identifiers whose scope covers it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Kinds in the order in which spans with the same start are listed.
STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "key", "endpoint")
# Characters before and after an access identifier within which its other parts are looked for.
SCOPE_CHARS = 300

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?")

SPANS = "array<struct<kind:string,start:int,end:int,access:int>>"


def _near(starts: list[int], begin: int, end: int, scope: int) -> int | None:
    """The position nearest to a span among sorted ``starts`` whose scope covers it, or None."""
    at = bisect_left(starts, begin)
    best = [s for s in starts[max(0, at - 1):at + 1] if s - scope <= begin and end <= s + scope]
    return min(best, key=lambda s: abs(s - begin), default=None)


def find_spans(text: str | None, scope: int = SCOPE_CHARS) -> list[tuple]:
    """Credential spans (kind, start, end, access identifier's start or None) of one text.

    Positions are code points, ends exclusive. Matches of one kind don't overlap.
    """
    text = text or ""
    spans = [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = [m.span() for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span(), None) for m in LONG_HEX.finditer(text)]
    if access:
        starts = [s for s, _ in access]
        spans += [("access", s, e, s) for s, e in access]
        keys = []
        for m in KEY.finditer(text):
            mixed = re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])
            owner = _near(starts, *m.span(), scope) if mixed else None
            if owner is not None:
                keys.append(("key", *m.span(), owner))
        # An endpoint completes a credential only where an identifier and a secret are.
        secrets = sorted(s[1] for s in [*spans, *keys] if s[0] != "access")
        spans += keys
        for m in ENDPOINT.finditer(text):
            owner = _near(starts, *m.span(), scope)
            if owner is not None and _near(secrets, *m.span(), scope) is not None:
                spans.append(("endpoint", *m.span(), owner))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, scope: int = SCOPE_CHARS) -> Column:
    """Credential spans of each whole text; null and empty texts have none."""

    @pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[dict(zip(("kind", "start", "end", "access"), s)) for s in find_spans(t, scope)] for t in texts],
                dtype=object,
            )

    return spans(text)


def redacted(text: str, spans: list[tuple]) -> str:
    """``text`` with every maximal run of overlapping spans replaced by its first kind."""
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()} REMOVED]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Replace credentials in ``text`` by the name of their kind; no document is dropped.

    Null texts stay null. Other columns are kept, whatever their names.
    """

    @pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [None if t is None else redacted(t, find_spans(t, scope)) for t in texts], dtype=object
            )

    return docs.withColumn("text", clean(F.col("text")))
