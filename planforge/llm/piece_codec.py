"""SentencePiece encoding by a suffix array, and decoding.

The different words of many texts are put in one string.  Its suffixes are
sorted, every vocabulary piece finds its occurrences among them by binary
search, and the occurrences, ordered by position, tell which neighbouring
symbols of a word can merge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.llm.token_counts import merged_length
from planforge.llm.worker_memory import STAGE_BYTES, WordMemory, keep_tool, release_tool

SPACE = "▁"
# Characters that are indexed together, and letters from which on a word is merged by itself.
INDEXED = 40_000
LONG_WORD = 48
_SPACED = re.compile(f"{SPACE}+[^{SPACE}]*")
# Runs of letters, with the spaces before them, and of other characters.
_RUNS = regex.compile(rf"{SPACE}*\p{{L}}+|\P{{L}}+")
_NEVER = np.iinfo(np.int64).max


class PieceVocabulary:
    """The pieces of a BPE SentencePiece model with byte fallback and unchanged text."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model_path)
        ids = range(library.vocab_size())
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.pieces = {library.id_to_piece(i): i for i in plain}
        if len(self.bytes) < 256 or any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError(f"{model_path} lacks byte pieces or has pieces over several words")
        scores = {i: library.get_score(i) for i in plain}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[scores[i]] for piece, i in self.pieces.items()}
        self.contents = [b""] * len(ids)
        for byte, i in self.bytes.items():
            self.contents[i] = bytes([byte])
        for piece, i in self.pieces.items():
            self.contents[i] = piece.replace(SPACE, " ").encode()

    def __contains__(self, pair: tuple[str, str]) -> bool:
        return pair[0] + pair[1] in self.ranks

    def __getitem__(self, pair: tuple[str, str]) -> int:
        return self.ranks[pair[0] + pair[1]]


class PieceIndex:
    """Finds all occurrences of all pieces in a string."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        pieces = sorted(vocabulary.pieces)
        self._letters = np.array(sorted({ord(c) for p in pieces for c in p}))
        self.longest = -(-max(map(len, pieces)) // 4) * 4
        self._lengths = np.array([len(p) for p in pieces])
        codes = np.zeros((len(pieces), self.longest), np.uint64)
        codes[np.arange(self.longest) < self._lengths[:, None]] = self._codes("".join(pieces))
        past = np.where(np.arange(self.longest) < self._lengths[:, None], codes, np.uint64(0xFFFF))
        self._from, self._to = self._packed(codes), self._packed(past)
        self.ranks = np.array([vocabulary.ranks[p] for p in pieces])
        self.ids = np.array([vocabulary.pieces[p] for p in pieces])

    def _codes(self, text: str) -> np.ndarray:
        """Characters as 1, 2, ... in their order; 0 for those in no piece."""
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        slots = np.minimum(np.searchsorted(self._letters, letters), len(self._letters) - 1)
        return np.where(self._letters[slots] == letters, slots + 1, 0).astype(np.uint64)

    @staticmethod
    def _packed(codes: np.ndarray) -> list[np.ndarray]:
        """Four characters in each number, so that numbers compare as texts."""
        shifts = np.array([48, 32, 16, 0], np.uint64)
        return [(codes[:, i : i + 4] << shifts).sum(axis=1, dtype=np.uint64) for i in range(0, codes.shape[1], 4)]

    @staticmethod
    def _place(suffixes: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """Binary search of all wanted texts among the sorted suffixes."""
        low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(suffixes[0]))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = np.minimum(middle, len(suffixes[0]) - 1)
            smaller, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for have, want in zip(suffixes, wanted):
                smaller |= equal & (have[at] < want)
                equal &= have[at] == want
            right = open_ & (smaller | equal if after else smaller)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    def occurrences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Keys ``position * (longest + 1) + length`` in order, and the pieces there."""
        codes = np.r_[self._codes(text), np.zeros(self.longest, np.uint64)]
        keys = self._packed(np.lib.stride_tricks.sliding_window_view(codes, self.longest)[: len(text)])
        suffixes = np.lexsort(keys[::-1])
        keys = [k[suffixes] for k in keys]
        low, high = self._place(keys, self._from, False), self._place(keys, self._to, True)
        counts = high - low
        pieces = np.repeat(np.arange(len(counts)), counts)
        places = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        edges = suffixes[places] * (self.longest + 1) + self._lengths[pieces]
        # Sorted as single numbers, which is faster than by an order of places.
        bits = len(counts).bit_length()
        both = np.sort(edges << bits | pieces)
        return both >> bits, both & ((1 << bits) - 1)


class PieceEncoder:
    """Piece ids of whole texts, equal to the library's."""

    def __init__(self, model_path: str) -> None:
        self.vocabulary = PieceVocabulary(model_path)
        self._index = PieceIndex(self.vocabulary)
        self._words = WordMemory(STAGE_BYTES)
        # Where no piece joins letters with other characters, nothing merges across a run's ends.
        self._has_runs = all(_RUNS.fullmatch(piece) for piece in self.vocabulary.pieces)

    def _single(self, letter: str) -> list[int]:
        known = self.vocabulary.pieces.get(letter)
        return [self.vocabulary.bytes[b] for b in letter.encode()] if known is None else [known]

    def _long(self, word: str) -> bytes:
        symbols = list(word)
        merged_length(symbols, self.vocabulary)
        ids = [i for s in symbols if s for i in ([self.vocabulary.pieces[s]] if s in self.vocabulary.pieces else self._single(s))]
        return np.array(ids, np.int32).tobytes()

    def _merged(self, words: list[str]) -> list[bytes]:
        """Relax the occurrences: in each round every word merges its best pair of neighbours, the leftmost of equals."""
        text = "".join(words)
        edges, pieces = self._index.occurrences(text)
        width = self._index.longest + 1
        lengths = np.array([len(w) for w in words])

        def piece_at(start: np.ndarray, length: np.ndarray) -> np.ndarray:
            keys = start * width + length
            slots = np.minimum(np.searchsorted(edges, keys), len(edges) - 1)
            return np.where((length < width) & (edges[slots] == keys), pieces[slots], -1)

        if not len(edges):
            return [np.array([i for c in w for i in self._single(c)], np.int32).tobytes() for w in words]
        start, word_of = np.arange(len(text)), np.repeat(np.arange(len(words)), lengths)
        word = word_of
        ends = np.cumsum(lengths)
        done = [start[:0]]

        def pair_ranks(at: np.ndarray) -> np.ndarray:
            """Rank of merging each symbol with the next one of its word."""
            after = np.minimum(at + 1, len(start) - 1)
            beyond = np.where((at + 2 < len(start)) & (word[np.minimum(at + 2, len(start) - 1)] == word[at]), start[np.minimum(at + 2, len(start) - 1)], ends[word[at]])
            found = piece_at(start[at], beyond - start[at])
            return np.where((after > at) & (word[after] == word[at]) & (found >= 0), self._index.ranks[found], _NEVER)

        ranks = pair_ranks(np.arange(len(start)))
        while len(start):
            firsts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[firsts, len(word)])
            best = np.minimum.reduceat(ranks, firsts)
            alive = np.repeat(best < _NEVER, sizes)
            done.append(start[~alive])
            is_best = (ranks == np.repeat(best, sizes)) & alive
            at = np.flatnonzero(is_best)
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
            keep = alive.copy()
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            at = moved[at]
            start, word, ranks = start[keep], word[keep], ranks[keep]
            before = at[(at > 0) & (word[np.maximum(at - 1, 0)] == word[at])] - 1
            for changed in (at, before):
                if len(changed):
                    ranks[changed] = pair_ranks(changed)
        start = np.sort(np.concatenate(done))
        found = piece_at(start, np.diff(np.r_[start, len(text)]))
        ids = np.where(found >= 0, self._index.ids[found], -1).astype(np.int32)
        bounds = np.searchsorted(start, np.r_[0, ends])
        data, places = ids.tobytes(), (bounds * ids.itemsize).tolist()
        merged = [data[a:b] for a, b in zip(places, places[1:])]
        for at in np.unique(word_of[start[ids < 0]]).tolist():  # words with characters that only bytes stand for
            own = slice(bounds[at], bounds[at + 1])
            merged[at] = np.array([x for i, s in zip(ids[own], start[own]) for x in ([i] if i >= 0 else self._single(text[s]))], np.int32).tobytes()
        return merged

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        self._words.make_room()
        parts = []
        for text in texts:
            text = SPACE + text.replace(" ", SPACE) if text else ""
            parts.append(_SPACED.findall(text) if SPACE + SPACE in text else [SPACE + w for w in text.split(SPACE)[1:]])
        new = set().union(*parts).difference(self._words)
        joined = {}
        if self._has_runs:
            joined = {w: runs for w in new if not w[1:].isalpha() and len(runs := _RUNS.findall(w)) > 1}
            new = new.difference(joined).union(set().union(*joined.values()).difference(self._words))
        long = [w for w in new if len(w) > LONG_WORD]
        self._words.remember(long, map(self._long, long))
        short = [w for w in new if len(w) <= LONG_WORD]
        for at in range(0, len(short), INDEXED // 10):
            some = short[at : at + INDEXED // 10]
            self._words.remember(some, self._merged(some))
        self._words.remember(joined, (b"".join(map(self._words.__getitem__, runs)) for runs in joined.values()))
        return [b"".join(map(self._words.__getitem__, words)) for words in parts]


def encode(docs: DataFrame, model_path: str, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """Add each row's whole text as piece ids, without begin and end marks.

    Null and empty texts have no ids.  All rows are kept; a column already
    named ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias(into)).schema
    column = [c.lower() for c in kept].index(text.lower())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep_tool(PieceEncoder, model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = encoder([t or "" for t in part.column(column).to_pylist()])
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=schema.names)

    return docs.select(*kept).mapInArrow(encoded, schema)


@cache
def _contents(model_path: str) -> pa.Array:
    """The bytes that each piece id stands for."""
    return pa.array(PieceVocabulary(model_path).contents, pa.large_binary())


def decode(encoded: DataFrame, model_path: str, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text that each row's piece ids stand for; null for null ids.

    It is the encoded text again, but for the character U+2581, which the
    vocabulary uses for spaces.
    """
    kept = [c for c in encoded.columns if c.lower() != into.lower()]
    schema = encoded.select(*kept, F.lit(None).cast("string").alias(into)).schema
    column = [c.lower() for c in kept].index(ids.lower())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tool(but=PieceEncoder)  # which the same worker may need for its next task
        contents = _contents(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = part.column(column)
                ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), contents.take(rows.flatten())), pa.scalar(b"", pa.large_binary()))
                texts = [own.decode(errors="replace")[1:] if known else None for own, known in zip(joined.to_pylist(), rows.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*kept).mapInArrow(decoded, schema)
