"""Counting the tokens of texts without producing them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planforge.llm import bpe_text
from planforge.llm.worker_memory import WordMemory, keep_tool


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when byte-pair merging is done.

    The symbols form a linked list and a heap holds its adjacent pairs by
    rank, the leftmost first among equals.  A popped pair whose symbols have
    changed meanwhile is skipped; every other pop is one merge.
    """
    left = len(symbols)
    after = list(range(1, left + 1))
    before = list(range(-1, left - 1))
    heap = []
    for at, pair in enumerate(zip(symbols, symbols[1:])):
        if pair in ranks:
            heap.append((ranks[pair], at, pair))
    heapify(heap)
    end = len(symbols)
    while heap:
        _, at, pair = heappop(heap)
        right = after[at]
        if right >= end or symbols[at] != pair[0] or symbols[right] != pair[1]:
            continue
        symbols[at] += symbols[right]
        symbols[right] = ""
        left -= 1
        following = after[at] = after[right]
        if following < end:
            before[following] = at
            pair = (symbols[at], symbols[following])
            if pair in ranks:
                heappush(heap, (ranks[pair], at, pair))
        if (leading := before[at]) >= 0:
            pair = (symbols[leading], symbols[at])
            if pair in ranks:
                heappush(heap, (ranks[pair], leading, pair))
    return left


class TokenCounter:
    """Token counts of whole texts, equal to those of the tokenizer's library."""

    def __init__(self, tokenizer_path: str) -> None:
        spec = bpe_text.load(tokenizer_path)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self._symbols = bpe_text.byte_symbols()
        self._words = regex.compile(bpe_text.WORDS)
        special = bpe_text.special_strings(spec)
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._spaced = WordMemory()
        self._spaced.compute = lambda part: self._count(" " + part)

    def _count(self, text: str) -> int:
        symbols = self._symbols
        return sum(
            merged_length([symbols[b] for b in word.encode()], self._ranks) for word in self._words.findall(text)
        )

    def __call__(self, text: str) -> int:
        self._spaced.make_room()
        stretches = self._special.split(text)
        total = len(stretches) - 1  # each special string is one token
        for stretch in stretches:
            first, *spaced = bpe_text.cut_at_spaces(stretch)
            total += self._count(first) + sum(map(self._spaced.__getitem__, spaced))
        return total


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each row's whole text as column ``into``.

    A null or empty text has 0 tokens.  No begin, end or padding token counts.
    Every row is kept, repeated ones too; a column already named ``into`` is
    replaced.
    """
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    schema = docs.select(*kept).withColumn(into, F.lit(0).cast("long")).schema
    texts = kept.index(next(c for c in kept if c.lower() == text.lower()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = keep_tool(TokenCounter, tokenizer_path)
        for batch in batches:
            counts = pa.array([counter(t.as_py() or "") for t in batch.column(texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=schema.names)

    return docs.select(*kept).mapInArrow(counted, schema)


def utf8_length(text: str) -> Column:
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
