"""Packing token sequences of fixed length with balanced attention cost.

A sequence's training cost is linear in its tokens plus quadratic in each piece of a document it
holds, as attention stays within a piece. Documents are taken in descending length, and each goes
to the sequence with the lowest cost so far that still has room for it. A document without room
anywhere is cut: it fills the cheapest open sequence and its rest is placed in turn.

Packing happens where documents are read: every task packs blocks of bounded size on its own, so
no tokens are shuffled and a repeated task repeats only its own sequences.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadkit.llm.bpe import byte_symbols, tokenizer_path
from spreadkit.llm.components import frees_memory

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
# Tokens packed together; bounds a task's memory and leaves about 2,000 sequences to balance.
BLOCK_TOKENS = 4_000_000
# Cost of a piece of n tokens, up to a factor: n + QUADRATIC * n * n.
QUADRATIC = 1 / 4096
# Entries of a task's caches, about 150 bytes apiece. Chunks other than plain words take longer to
# encode, so they have a cache of their own and stay when words are forgotten.
CACHED_WORDS = 250_000
CACHED_CHUNKS = 20_000
CACHED_CHUNK_BYTES = 64
# Texts encoded together, unless a single one is longer.
ENCODED_CHARS = 2_000_000
# Pieces that leave a task together, of at most SEQUENCE_TOKENS ids each.
WRITTEN_PIECES = 1_000
# Latin letters or ASCII punctuation alone: the vocabulary neither changes nor divides these, except for case.
PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-/:-@\[-`{-~]+")
BYTES = np.arange(256)
PUNCTUATION = np.isin(BYTES, [b for b in range(33, 127) if not chr(b).isalnum()])
LETTER_OR_DIGIT = np.isin(BYTES, [b for b in range(128) if chr(b).isalnum()])
# In UTF-8, the letters from À to ÿ are this byte and one of those.
LATIN = 0xC3
LATIN_LETTER = (BYTES >= 0x80) & (BYTES < 0xC0) & (BYTES != 0x97) & (BYTES != 0xB7)

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def spread_words(texts: pa.Array) -> list[bytes]:
    """The texts with a blank between each letter or digit and punctuation after it, in lower case.

    The vocabulary always divides texts there, so their ids stay the same. Only capitals from A to Z
    change, and only where no accent can follow that would combine with the small letter alone.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if edges[0] == edges[-1]:
        return [b""] * len(texts)
    found = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]]
    after = np.append(found[1:], np.uint8(32))
    lower = found + ((found - np.uint8(65) < 26) & ((after < 0x80) | (after == LATIN))) * np.uint8(32)
    cuts = np.flatnonzero(PUNCTUATION[after])
    last = found[cuts]
    latin = LATIN_LETTER[last] & (found[cuts - 1] == LATIN) & (cuts > 0)
    cuts = cuts[LETTER_OR_DIGIT[last] | latin] + 1
    spread = np.insert(lower, cuts, np.uint8(32)).tobytes()
    edges = edges - edges[0]
    edges = (edges + np.searchsorted(cuts, edges)).tolist()
    return [spread[begin:end] for begin, end in zip(edges, edges[1:])]


class _Cache(dict):
    """Packed ids of chunks, encoded on first use. Frequent ones come up early, so the later half is forgotten."""

    def __init__(self, encode: Callable[[bytes], bytes], most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self._encode(chunk)
        if len(chunk) <= CACHED_CHUNK_BYTES:
            if len(self) >= self._most:
                for _ in range(self._most // 2):
                    self.popitem()
            self[chunk] = ids
        return ids


class WordTokenizer:
    """Token ids of texts under a vocabulary that drops white space.

    White space never joins words there, so ids of a chunk between white space don't depend on
    its neighbours and are cached. The library encodes only chunks not seen before.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._symbols = dict(enumerate(byte_symbols()))
        self._packed = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = "|".join(map(re.escape, added))
        self._words = _Cache(self._word, CACHED_WORDS)
        self._chunks = _Cache(lambda chunk: self._library(chunk.decode()), CACHED_CHUNKS)

    def forget(self) -> None:
        """Empty the caches. Other work of the same Python worker then has their room."""
        self._words.clear()
        self._chunks.clear()

    def _library(self, text: str) -> bytes:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found[0].ids).tobytes()

    def _word(self, chunk: bytes) -> bytes:
        """Ids of a chunk. Plain words need no preparation but lower case before the vocabulary's merges."""
        word = chunk.decode()
        if not (chunk.isalpha() or PLAIN_WORD.fullmatch(word)):
            return self._chunks[chunk]
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._symbols)
        return b"".join([self._packed[t.id] for t in self._model.tokenize(word)])

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null counts as empty."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        ids = self._words.__getitem__
        out = [b"".join(map(ids, text.split())) for text in spread_words(texts)]
        if self._added:
            # Added tokens are found in whole texts, before anything else.
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, self._added)).to_pylist():
                out[i] = self._library(texts[i].as_py())
        return [np.frombuffer(packed, "<u4") for packed in out]


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def sequence_room(tokens: int, size: int) -> np.ndarray:
    """Lengths of the sequences that hold ``tokens`` exactly: full ones, then powers of two."""
    full, rest = divmod(tokens, size)
    tail = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return np.array([size] * full + tail, dtype=np.int64)


def assign(lengths: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths in sequences of ``size`` tokens.

    Returns pieces (document, start, length, sequence, offset). Every token lies in one piece.
    """
    room = sequence_room(int(lengths.sum()), size)
    used, cost = np.zeros_like(room), np.zeros(len(room))
    pieces = []

    def put(doc: int, start: int, length: int, seq: int) -> None:
        pieces.append((doc, start, length, seq, int(used[seq])))
        used[seq] += length
        room[seq] -= length
        cost[seq] += length + QUADRATIC * length * length

    # Whole sequences of long documents first: they leave nothing to choose.
    rests, seq = [], 0
    for doc, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= size:
            put(doc, start, size, seq)
            start, seq = start + size, seq + 1
        if length > start:
            rests.append((length - start, doc, start))
    rests.sort(key=lambda r: (-r[0], r[1]))
    for length, doc, start in rests:
        while length:
            fitting = np.where(room >= length, cost, np.inf)
            seq = int(fitting.argmin())
            if room[seq] < length:
                seq = int(np.where(room > 0, cost, np.inf).argmin())
            part = min(length, int(room[seq]))
            put(doc, start, part, seq)
            start, length = start + part, length - part
    return pieces


def pack(
    docs: DataFrame,
    folder: str | None = None,
    name: str = VOCABULARY,
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack the ``text`` of every document (``doc_id``, ``text``) into training sequences.

    Each document is its token ids and a closing id. The result has one row per piece: where it
    starts in its document, its length, the document's tokens in all, its sequence and offset
    there, and its ids (packed, four little-endian bytes each). A block's last tokens go to
    sequences whose lengths are powers of two, so no sequence needs padding.

    Null and empty texts are documents of the closing id alone. Repeated rows and ids are
    packed row by row. An empty table gives no rows. Other columns are ignored.
    """

    @frees_memory
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path(folder, name))
        next_sequence = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, next_sequence
            lengths = np.array([len(t) for t in tokens], dtype=np.int64)
            pieces = assign(lengths, size)
            for first in range(0, len(pieces), WRITTEN_PIECES):
                docs_, starts, sizes, sequences, offsets = zip(*pieces[first:first + WRITTEN_PIECES])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[doc] for doc in docs_], pa.int64()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(sizes, pa.int64()),
                    "doc_tokens": pa.array(lengths[list(docs_)]),
                    "sequence_id": pa.array([next_sequence + seq for seq in sequences], pa.int64()),
                    "offset": pa.array(offsets, pa.int64()),
                    "ids": pa.array([tokens[d][s:s + n].tobytes() for d, s, n in zip(docs_, starts, sizes)], pa.binary()),
                })
            next_sequence += len(sequence_room(int(lengths.sum()), size))
            ids.clear()
            tokens.clear()
            held = 0

        closing = np.array([END_ID], "<u4")
        for batch in filter(len, batches):
            # Only one block of texts at a time is taken apart.
            chars = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(chars, dtype=np.int64) // ENCODED_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            for first, end in zip(cuts, cuts[1:]):
                part = batch.slice(first, end - first)
                ids += part["doc_id"].to_pylist()
                for found in tokenizer.encode(part["text"]):
                    tokens.append(np.concatenate([found, closing]))
                    held += len(found) + 1
                if held >= BLOCK_TOKENS:
                    yield from flush()
        if held:
            yield from flush()
        tokenizer.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)
