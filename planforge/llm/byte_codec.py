"""Byte-level BPE encoding by two-tier lookup, and decoding.

Most words of a text are tokens themselves.  A minimal perfect hash over the
vocabulary tells their ids: every token has a slot of its own, so one
comparison decides.  The other words are merged byte by byte.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from planforge.llm import bpe_text
from planforge.llm.worker_memory import WordMemory, keep_tool

# Keys that share a displacement on average.
IN_BUCKET = 4
# Texts that are encoded together.
ENCODED_TEXTS = 500


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, whose lines hold a token in base64 and its rank, by rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    if sorted(ranks) != list(range(len(ranks))) or len(set(ranks.values())) < len(ranks):
        raise ValueError(f"{path} has missing ranks or repeated tokens")
    return [ranks[rank] for rank in range(len(ranks))]


class PerfectHash:
    """Gives each of n known keys its own number below n, and any other key some number below n.

    Keys fall into buckets by their hash.  Each bucket, the fullest first, gets
    the first displacement that sends all its keys to free slots; buckets of
    one key take the slots that are left.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self._size = max(len(keys), 1)
        self._shifts = np.zeros(-(-self._size // IN_BUCKET), np.int64)
        hashes = self._hashes(keys)
        buckets = hashes % np.uint64(len(self._shifts))
        order = np.argsort(buckets, kind="stable")
        firsts = np.flatnonzero(np.r_[True, np.diff(buckets[order]) > 0]) if len(keys) else np.array([], int)
        members = sorted(np.split(order, firsts[1:]), key=len, reverse=True) if len(keys) else []
        free = np.ones(self._size, bool)
        single = []
        for own in members:
            if len(own) == 1:
                single.append(int(buckets[own[0]]))
                continue
            start, tried = 0, 8
            while True:
                slots = self._slots(hashes[own], np.arange(start, start + tried)[:, None])
                fitting = [at for at in np.flatnonzero(free[slots].all(axis=1)).tolist() if len(set(slots[at].tolist())) == len(own)]
                if fitting:
                    break
                start, tried = start + tried, 2 * tried
            self._shifts[buckets[own[0]]] = start + fitting[0]
            free[slots[fitting[0]]] = False
        self._shifts[single] = -1 - np.flatnonzero(free)[: len(single)]

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.array([xxh3_64_intdigest(key) for key in keys], np.uint64)

    def _slots(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(self._size)).astype(np.int64)

    def __call__(self, keys: list[bytes]) -> np.ndarray:
        hashes = self._hashes(keys)
        shifts = self._shifts[(hashes % np.uint64(len(self._shifts))).astype(np.int64)]
        return np.where(shifts < 0, -1 - shifts, self._slots(hashes, np.maximum(shifts, 0)))


class ByteVocabulary:
    """The tokens of a rank file, found by perfect hash or merged from bytes."""

    def __init__(self, path: str) -> None:
        self.tokens = read_ranks(path)
        self._slot_of = PerfectHash(self.tokens)
        self._ids = np.zeros(len(self.tokens), np.int32)
        self._ids[self._slot_of(self.tokens)] = np.arange(len(self.tokens))
        self._ranks = {token: rank for rank, token in enumerate(self.tokens)}

    def ids(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word: its own id if it is a token, else those of its merged bytes."""
        found = self._ids[self._slot_of(words)].tolist()
        return [[i] if self.tokens[i] == word else self._merged(word) for i, word in zip(found, words)]

    def _merged(self, word: bytes) -> list[int]:
        """Merge neighbours until none make a token, those of the lowest rank first and the leftmost of equals.

        The symbols form a linked list.  A heap holds the rank and place of
        each pair; what it pops is stale if the pair there has changed.
        """
        rank_of = self._ranks.get
        end = len(word)
        symbols = [word[at : at + 1] for at in range(end)]
        pairs = [rank_of(word[at : at + 2], -1) for at in range(end - 1)] + [-1]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [rank * end + at for at, rank in enumerate(pairs) if rank >= 0]
        heapify(heap)
        while heap:
            rank, at = divmod(heappop(heap), end)
            if pairs[at] != rank:
                continue
            symbols[at] = merged = self.tokens[rank]
            right = after[at]
            symbols[right], pairs[right], pairs[at] = b"", -1, -1
            following = after[at] = after[right]
            if following < end:
                before[following] = at
                pairs[at] = rank = rank_of(merged + symbols[following], -1)
                if rank >= 0:
                    heappush(heap, rank * end + at)
            if (leading := before[at]) >= 0:
                pairs[leading] = rank = rank_of(symbols[leading] + merged, -1)
                if rank >= 0:
                    heappush(heap, rank * end + leading)
        return [self._ranks[symbol] for symbol in symbols if symbol]


class ByteEncoder:
    """Token ids of whole texts as 32-bit integers; each different word is looked up once."""

    def __init__(self, path: str) -> None:
        self.vocabulary = ByteVocabulary(path)
        self._words = regex.compile(bpe_text.WORDS)
        self._spaced = WordMemory()

    def _encoded(self, parts: list[str]) -> list[bytes]:
        cut = [[word.encode() for word in self._words.findall(part)] for part in parts]
        words = list(set().union(*cut))
        ids = dict(zip(words, self.vocabulary.ids(words)))
        return [np.array([i for word in own for i in ids[word]], np.int32).tobytes() for own in cut]

    def __call__(self, texts: list[str]) -> list[bytes]:
        self._spaced.make_room()
        parts = [bpe_text.cut_at_spaces(text) for text in texts]
        firsts = self._encoded([spaced.pop(0) for spaced in parts])
        new = list(set().union(*parts).difference(self._spaced))
        self._spaced.remember(new, self._encoded([" " + part for part in new]))
        return [first + b"".join(map(self._spaced.__getitem__, spaced)) for first, spaced in zip(firsts, parts)]


def encode(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add each row's whole text as token ids, without special tokens.

    Null and empty texts have no ids, and strings that look like special
    tokens are ordinary text.  All rows are kept, repeated ones too; a column
    already named ``into`` is replaced.
    """
    column_names = [c for c in docs.columns if c.lower() != into.lower()]
    schema = docs.select(*column_names, F.lit(None).cast("array<int>").alias(into)).schema
    column = [c.lower() for c in column_names].index(text.lower())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep_tool(ByteEncoder, ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_TEXTS):
                part = batch.slice(at, ENCODED_TEXTS)
                found = encoder([t or "" for t in part.column(column).to_pylist()])
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=schema.names)

    return docs.select(*column_names).mapInArrow(encoded, schema)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; null for null ids.

    Bytes, since a token can end within a character.  Those of a whole text
    are its UTF-8 form.
    """
    column_names = [c for c in encoded.columns if c.lower() != into.lower()]
    schema = encoded.select(*column_names, F.lit(None).cast("binary").alias(into)).schema
    column = [c.lower() for c in column_names].index(ids.lower())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(read_ranks(ranks_path), pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_TEXTS):
                part = batch.slice(at, ENCODED_TEXTS)
                rows = part.column(column)
                ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
                lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), tokens.take(rows.flatten()))
                joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
                joined = pc.if_else(rows.is_valid(), joined, None).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, joined], names=schema.names)

    return encoded.select(*column_names).mapInArrow(decoded, schema)
