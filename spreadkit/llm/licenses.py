"""Finding license notices in documents by patience alignment.

Words that occur once in a stretch of text and once in a template anchor the alignment; the
longest run of anchors in the same order stays, and the gaps between them are aligned in the same
way. The share of the template's words that align is its coverage.

Stretches worth aligning lie around the words that tell a license from others, which every notice
must have. Without such words they lie around rare ones: a notice that covers enough of a template
must hold one of its least frequent words. Each stretch holds about one copy, so notices repeated
close together are all found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files
from typing import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Notices as they commonly stand in files, by SPDX identifier or description. The words between « and »
# tell a license from others; a notice must have them in one piece.
TEMPLATES: dict[str, str | list[str]] = {
    "Apache-2.0": ["Licensed under the «Apache License, Version 2.0»."],
    "Apache-2.0 header": (
        "Licensed under the «Apache License, Version 2.0» (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "CC-BY-4.0": ["Licensed under «CC BY 4.0»."],
    "CC-BY-NC-4.0": ["Licensed under «CC BY-NC 4.0»."],
    "CC-BY-SA-4.0": ["Licensed under «CC BY-SA 4.0»."],
    "GPL-3.0": ["This work is licensed under the «GNU General Public License, version 3»."],
    "MIT": ["Released under the «MIT License»."],
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    ),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "All rights reserved": "All rights reserved.",
}
# What notices call the licenses.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache License v2.0"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
for _version in ("1.1", "2.0"):
    NAMES[f"MPL-{_version}"] = [
        f"{name} {v}{_version}" for name in ("Mozilla Public License", "MPL") for v in ("version ", "v", "")
    ]
for _kind, _long, _versions in (
    ("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")), ("AGPL", "Affero General", ("3.0",)),
):
    _names = [f"GNU {_long} Public License", f"GNU {_kind}", _kind]
    NAMES[_kind] = _names
    for _version in _versions:
        _short = {_version, _version.removesuffix(".0")}
        NAMES[f"{_kind}-{_version}"] = [f"{n} {v}{s}" for n in _names for v in ("version ", "v", "") for s in sorted(_short)]
        NAMES[f"{_kind}-{_version}"] += [f"{_kind}v{s}" for s in sorted(_short)]
        TEMPLATES[f"{_kind}-{_version} header"] = (
            f"you can redistribute it and/or modify it under the terms of the «GNU {_long} Public License as published "
            f"by the Free Software Foundation, either version {_version.removesuffix('.0')}» of the License, or at your "
            "option any later version"
        )
    TEMPLATES[f"{_kind} header"] = (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        f"the «GNU {_long} Public License» as published by the Free Software Foundation"
    )
for _code, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("3.0", "4.0"):
        NAMES[f"CC-{_code}-{_version}"] = [
            f"CC {_code} {_version}", f"CC-{_code} {_version}", f"CC-{_code}-{_version}", f"Creative Commons {_long} {_version}",
        ]
LEADS = [
    f"{verb} under {the}" for verb in ("", "licensed", "released", "distributed", "available")
    for the in ("", "the", "a", "an", "the terms of the")
]
# These may also stand before a bare identifier.
IDENTIFIER_LEADS = [
    "SPDX-License-Identifier:", "License:",
    *(f"{verb} under" for verb in ("licensed", "dual-licensed", "released", "distributed", "available")),
]
# Begins templates that count only right after another notice, as in "MIT or Apache-2.0".
JOINED = "…"
JOINING = [f"{word} {the}" for word in ("", "and", "or") for the in ("", "the")]
for _license, _names in NAMES.items():
    _notices = TEMPLATES.setdefault(_license, [])
    _identifiers = [f"{_license}{end}" for end in ("", "-only", "-or-later")]
    _notices += [f"{lead} «{name}»" for name in _names for lead in LEADS]
    _notices += [f"{lead} «{name}»" for name in _identifiers for lead in IDENTIFIER_LEADS]
    _notices += [f"{JOINED} {lead} «{name}»" for name in [*_names, *_identifiers] for lead in JOINING]
# Full texts, each with the words that tell it from similar ones.
FULL_TEXTS = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic": "The Artistic License",
    "BSD-2-Clause": "Redistributions in binary form must reproduce",
    "BSD-3-Clause": "endorse or promote products",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1": "GNU General Public License Version 1",
    "GPL-2": "GNU General Public License Version 2",
    "GPL-3": "GNU General Public License Version 3",
    "ISC": "provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3": "GNU Lesser General Public License Version 3",
    "MIT": "copies or substantial portions of the Software",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
for _license, _telling in FULL_TEXTS.items():
    _text = files("spreadkit.llm").joinpath("license_texts", f"{_license}.txt").read_text("utf-8")
    TEMPLATES[f"{_license} full text"] = re.sub(r"\W+".join(_telling.split()), r"«\g<0>»", _text, count=1, flags=re.I)
COVERAGE = 0.85
WORD = re.compile(r"[^\W_]+(?:[.+-][^\W_]+)*")

# What may stand between a notice and one joined to it.
BETWEEN = re.compile(r"[\s,/]*")

FOUND = "array<struct<license:string,kind:string,start:int,end:int,coverage:double>>"
KINDS = ("full text", "header", "text")


def license_and_kind(name: str) -> tuple[str, str]:
    """The license that a template's name stands for, and whether it is named, or quoted by header or text."""
    kind = next((k for k in KINDS if name.endswith(f" {k}")), "name")
    license = name.removesuffix(f" {kind}")
    return re.sub(r"(GPL-\d)\Z", r"\1.0", license), kind


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence, of pairs ordered by the first item, in which the second rises."""
    tails: list[int] = []
    at: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tails, b)
        back.append(at[k - 1] if k else -1)
        tails[k:k + 1], at[k:k + 1] = [b], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Patience alignment: positions (text, template) of the words that match, ascending."""
    done, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        # Equal words at a gap's ends belong together, unique or not.
        while a < b and c < d and text[a] == template[c]:
            done.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            done.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: j for j, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = _longest_rising(
            [(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place]
        )
        if anchors:
            done += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(done)


class Template:
    def __init__(self, name: str, text: str, coverage: float):
        pieces = re.split("[«»]", text.lower().replace("licence", "license"))
        parts = [WORD.findall(piece) for piece in (pieces if len(pieces) == 3 else ("", "", text.lower()))]
        self.name, self.words = name, sum(parts, [])
        self.joined = text.startswith(JOINED)
        self.telling, self.begin = parts[1], len(parts[0])
        self.spare = int(len(self.words) * (1 - coverage))
        self.places: dict[str, list[int]] = {}
        for j, word in enumerate(self.words):
            if not self.telling or self.begin <= j < self.begin + len(self.telling):
                self.places.setdefault(word, []).append(j)
        # The longest word that every notice has, if any is certain.
        self.key = max(self.telling, key=len, default="")

    def around(self, words: list[str], i: int, j: int, low: int, high: int, slack: int) -> list[tuple[int, int]]:
        """The alignment in which text word ``i`` is template word ``j``, within ``low`` to ``high``."""
        if self.telling and words[max(0, i - j + self.begin):i - j + self.begin + len(self.telling)] != self.telling:
            return []
        # Both parts are aligned outwards, so that what stands next to the word comes first.
        left = align(words[max(low, i - j - slack):i][::-1], self.words[:j][::-1])
        right = align(words[i + 1:min(high, i + len(self.words) - j + slack)], self.words[j + 1:])
        return [(i - 1 - a, j - 1 - b) for a, b in left[::-1]] + [(i, j)] + [(i + 1 + a, j + 1 + b) for a, b in right]


class LicenseFinder:
    def __init__(self, templates: dict[str, str | list[str]], coverage: float):
        self.coverage = coverage
        self.by_key: dict[str, list[Template]] = {}
        for name, texts in templates.items():
            for text in [texts] if isinstance(texts, str) else texts:
                template = Template(name, text, coverage)
                self.by_key.setdefault(template.key, []).append(template)

    def _may_hold(self, text: str, template: Template) -> bool:
        """Whether enough of the template's words occur anywhere in the text."""
        if template.telling:
            return all(word in text for word in template.telling)
        spare = template.spare
        for word in sorted(template.words, key=len, reverse=True):
            if word not in text:
                spare -= 1
                if spare < 0:
                    return False
        return True

    def _notices(self, words: list[str], at: dict[str, list[int]], template: Template) -> list[tuple[int, int, float]]:
        """First word, end and coverage of every notice that aligns with the template."""
        rare = sorted(template.places, key=lambda w: len(at.get(w, ())))
        starts = sorted((i, w) for w in rare[:1 if template.telling else template.spare + 1] for i in at.get(w, ()))
        size = len(template.words)
        found: list[tuple[int, int, float]] = []
        # Stretches of about the template's length hold one copy each. Longer ones, between the notices
        # found so far, allow for inserted words.
        for slack in (template.spare, size):
            for i, word in starts:
                k = bisect_left(found, (i + 1,))
                low, high = found[k - 1][1] if k else 0, found[k][0] if k < len(found) else len(words)
                if i < low:
                    continue
                for j in template.places[word]:
                    matched = template.around(words, i, j, low, high, slack)
                    if len(matched) >= self.coverage * size and matched[-1][0] - matched[0][0] < 2 * size:
                        found.insert(k, (matched[0][0], matched[-1][0] + 1, len(matched) / size))
                        break
        return found

    def find(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Notices (template, start, end, coverage); where several overlap, the one with most words in a row."""
        low = (text or "").lower()
        if len(low) != len(text or ""):  # a letter whose lower case has more characters
            low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        low = low.replace("licence", "license")
        likely = [t for key, group in self.by_key.items() if key in low for t in group if self._may_hold(low, t)]
        if not likely:
            return []
        spans = [m.span() for m in WORD.finditer(low)]
        words = [low[a:b] for a, b in spans]
        at: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            at.setdefault(word, []).append(i)

        def matches(joined: bool) -> list[tuple[float, str, int, int, float]]:
            # Words that match weigh for a notice, words between them against it.
            return [
                (2 * share * len(t.words) - (end - first), t.name, spans[first][0], spans[end - 1][1], share)
                for t in likely if t.joined == joined for first, end, share in self._notices(words, at, t)
            ]

        kept: list[tuple[str, int, int, float]] = []
        for _, name, start, end, share in sorted(matches(False), key=lambda f: (-f[0], f[2], f[1])):
            if all(end <= s or e <= start for _, s, e, _ in kept):
                kept.append((name, start, end, share))
        kept.sort(key=lambda k: k[1])
        return self._with_joined(low, kept, matches(True)) if kept else []

    @staticmethod
    def _with_joined(
        text: str, kept: list[tuple[str, int, int, float]], joined: list[tuple[float, str, int, int, float]]
    ) -> list[tuple[str, int, int, float]]:
        """Add further licenses named right after a notice, one after the other; the longest name counts."""
        joined.sort(key=lambda f: (f[2], -f[0], f[1]))
        starts, out = [f[2] for f in joined], []
        for i, notice in enumerate(kept):
            out.append(notice)
            limit = kept[i + 1][1] if i + 1 < len(kept) else len(text)
            while True:
                end = BETWEEN.match(text, out[-1][2]).end()
                k = bisect_left(starts, end)
                while k < len(joined) and starts[k] == end and joined[k][3] > limit:
                    k += 1
                if k == len(joined) or starts[k] != end:
                    break
                out.append(joined[k][1:])
        return out


def license_notices(text: Column, templates: dict[str, str | list[str]] = TEMPLATES, coverage: float = COVERAGE) -> Column:
    """License notices of each whole text, with positions in characters; null texts have none.

    ``license`` is the license's identifier, ``kind`` how it is stated: by name, header or text. Each license of a
    choice ("MIT or Apache-2.0") is a notice. Time grows with a text's length, also for very long ones.
    """

    @pandas_udf(FOUND)
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = LicenseFinder(templates, coverage)
        for texts in batches:
            rows = [[(*license_and_kind(name), *place) for name, *place in finder.find(t)] for t in texts]
            fields = ("license", "kind", "start", "end", "coverage")
            yield pd.Series([[dict(zip(fields, r)) for r in found] for found in rows], dtype=object)

    return notices(text)
