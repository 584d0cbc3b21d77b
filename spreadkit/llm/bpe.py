"""Byte-pair encoding and decoding with a published vocabulary file.

The file is a byte-level BPE in the JSON layout of the ``tokenizers`` library: a vocabulary, a
ranked merge list and added tokens. Merging runs on a priority queue of merge ranks over a
doubly linked list of symbols. Words repeat, so each worker keeps a bounded cache of merged
words and of whole space-separated chunks.

Ids travel as binary, four little-endian bytes each, the layout of token shards on disk.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from functools import lru_cache
from typing import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

VOCABULARY = "byte_bpe_50k.json"
# Entries of each cache, about 150 bytes apiece.
CACHE_ENTRIES = 400_000
CACHED_CHUNK_CHARS = 64
# Words with one leading space, digit runs, symbol runs, and white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_path(folder: str | None, name: str) -> str:
    """The vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character standing for each byte value in a byte-level vocabulary."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class _Chunks(dict):
    """Packed ids of space-separated chunks; computed on first use, emptied when full."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk: str) -> bytes | None:
        # White space at a chunk's edge may belong to a longer run, which must be seen whole.
        runs_on = chunk in ("", " ") or chunk[-1].isspace() or chunk[1:2].isspace()
        ids = None if runs_on else self._encode(chunk)
        if len(chunk) <= CACHED_CHUNK_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = ids
        return ids


class BytePairCodec:
    """Encodes texts to packed ids and decodes them, as the vocabulary file defines."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as fh:
            spec = json.load(fh)
        vocab = spec["model"]["vocab"]
        self._byte_id = [vocab[s] for s in byte_symbols()]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        ranked = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._rank = {(a, b): rank for rank, (a, b, _) in enumerate(ranked)}
        self._merged = [merged for _, _, merged in ranked]
        value = {s: b for b, s in enumerate(byte_symbols())}
        self._bytes = {i: bytes(value[c] for c in token) for token, i in vocab.items()}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._bytes.update({i: token.encode() for token, i in added.items()})
        self._added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self._split_added = (
            regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        )
        self._words: dict[str, bytes] = {}
        self._chunks = _Chunks(self._encode_words)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: always apply the best-ranked merge, leftmost first."""
        symbols = [self._byte_id[b] for b in word]
        n = len(symbols)
        rank_of, merged_by = self._rank.get, self._merged
        # An entry holds rank and position in one integer, which sorts like the pair.
        queue = [
            rank * n + i
            for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := rank_of(pair)) is not None
        ]
        if not queue:
            return symbols
        heapq.heapify(queue)
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = following[i]
            if j >= n or symbols[i] < 0:
                continue
            # An earlier merge may have changed this pair: the entry is then stale.
            now = rank_of((symbols[i], symbols[j]))
            if now is None or merged_by[now] != merged_by[rank]:
                continue
            symbols[i], symbols[j] = merged_by[rank], -1
            following[i] = after = following[j]
            if after < n:
                preceding[after] = i
                if (rank := rank_of((symbols[i], symbols[after]))) is not None:
                    heapq.heappush(queue, rank * n + i)
            before = preceding[i]
            if before >= 0 and (rank := rank_of((symbols[before], symbols[i]))) is not None:
                heapq.heappush(queue, rank * n + before)
        return [s for s in symbols if s >= 0]

    def _encode_words(self, text: str) -> bytes:
        words, out = self._words, []
        for word in WORDS.findall(text):
            ids = words.get(word)
            if ids is None:
                ids = array("I", self.merge(word.encode())).tobytes()
                if len(word) <= CACHED_CHUNK_CHARS:
                    if len(words) >= CACHE_ENTRIES:
                        words.clear()
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def _encode_plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        chunks = self._chunks
        try:
            return b"".join([chunks[first], *map(chunks.__getitem__, map(" ".__add__, rest))])
        except TypeError:  # a run of white space: split the text as a whole
            return self._encode_words(text)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self._split_added is None:
            return self._encode_plain(text)
        return b"".join(
            self._added.get(part) or self._encode_plain(part)
            for part in self._split_added.split(text)
            if part
        )

    def decode(self, ids: bytes | None) -> str:
        """Concatenated vocabulary strings; bytes that aren't UTF-8 become U+FFFD."""
        values = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self._bytes.__getitem__, values)).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode(text: Column, folder: str | None = None, name: str = VOCABULARY) -> Column:
    """Packed token ids of each whole text (binary); null and empty texts give no ids.

    Strings of added tokens inside a text become those tokens' ids, and no other ids are added.
    """

    @pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = codec(tokenizer_path(folder, name))
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, folder: str | None = None, name: str = VOCABULARY) -> Column:
    """Text of packed token ids; null gives the empty text. An id outside the vocabulary fails."""

    @pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = codec(tokenizer_path(folder, name))
        for packed in batches:
            yield pd.Series([decoder.decode(i) for i in packed], dtype=object)

    return decoded(ids)


def round_trip(text: Column, folder: str | None = None, name: str = VOCABULARY) -> Column:
    """Ids of each whole text and the text they decode to, in one pass over the texts."""

    @pandas_udf("ids binary, decoded string")
    def tried(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        both = codec(tokenizer_path(folder, name))
        for texts in batches:
            ids = [both.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [both.decode(i) for i in ids]})

    return tried(text)
