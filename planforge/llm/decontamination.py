"""Benchmark passages in training documents, found by winnowing.

Of every few word sequences in a row, the one with the least hash is kept as
a fingerprint, in documents and benchmark items alike.  A shared span of
``SPAN`` words holds at least one fingerprint that both sides keep; equal
fingerprints are then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planforge.llm.worker_memory import release_tool
from planforge.session import shared_dir

# Words of a shared span, and of a fingerprinted sequence within it.
SPAN = 13
GRAM = 5
# The benchmark's fingerprints as documents are first tested against them: one bit for each hash of so many bits.
FILTER_BITS = 24

_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
# Words are runs of digits, letters and all non-ASCII characters; A-Z are lower-cased.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 ** 64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        found.append(np.multiply.accumulate(factors))
    return found[0], found[1]


class Words:
    """The words of a text, and hashes of sequences of them."""

    def __init__(self, text: bytes) -> None:
        self._joined = b" ".join(text.translate(_WORD_BYTES).split())
        letters = np.frombuffer(self._joined, np.uint8)
        spaces = np.flatnonzero(letters == 32)
        self._starts = np.r_[0, spaces + 1] if self._joined else spaces
        self._ends = np.r_[spaces, len(letters)] if self._joined else spaces
        self._powers = _powers(max(16, len(letters).bit_length()))
        self._sums = np.r_[np.uint64(0), np.cumsum(letters * self._powers[0][: len(letters)])]

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, span: slice) -> list[str]:
        a, b, _ = span.indices(len(self))
        return self._joined[self._starts[a] : self._ends[b - 1]].decode().split(" ") if a < b else []

    def hashes(self, size: int) -> np.ndarray:
        """One hash for each sequence of ``size`` words."""
        if len(self) < size:
            return np.zeros(0, np.uint64)
        starts, ends = self._starts[: len(self) - size + 1], self._ends[size - 1 :]
        found = (self._sums[ends] - self._sums[starts]) * self._powers[1][starts]
        return (found ^ (found >> np.uint64(31))) * np.uint64(_MIX) ^ (found >> np.uint64(17))

    def around(self, at: int) -> dict:
        """The words before and from ``at`` on that a span over a fingerprint there can reach, nearest first."""
        return {"before": self[max(0, at - SPAN + GRAM) : at][::-1], "after": self[at : at + SPAN]}


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places whose hash is the least of a window as long as a shared span's sequences; equal ones all count."""
    window = SPAN - GRAM + 1
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)
    padded = np.r_[np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)]
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(padded, window).max(axis=1) == hashes)


_AROUND = "before array<string>, after array<string>"


def _items(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """Fingerprints of the benchmark: ``gram``, its words around, and how many words must agree.

    An item shorter than a shared span has its whole word sequence as its
    only fingerprint, marked by ``short``.
    """

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = Words(content or b"")
                short = len(words) if len(words) < SPAN else 0
                hashes = words.hashes(short or GRAM)
                places = [0] if short else winnow(hashes)
                for at in places:
                    around = {"before": [], "after": words[0:]} if short else words.around(at)
                    rows.append({"gram": hashes[at : at + 1].view(np.int64)[0] ^ short, "item": item, "short": short, "least": short or SPAN} | around)
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("gram", pa.int64()), ("item", pa.string()), ("short", pa.int32()), ("least", pa.int32())]
        + [(c, pa.list_(pa.string())) for c in ("before", "after")]
    )
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
    return rows.mapInArrow(fingerprinted, f"gram long, item string, short int, least int, {_AROUND}")


def _agreeing(one: str, other: str) -> Column:
    """How many leading elements of two arrays are equal."""
    first_other = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(one))


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` of every row of ``docs``.

    A word is hit if it lies in a span of 13 words that a benchmark item has
    too, or in an occurrence of all words of a shorter item.  ``items`` are
    the ids of those items as sorted strings; items without an id hit words
    but aren't listed, and items without words hit nothing.  Null and empty
    documents have no words.  Repeated rows are all returned.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    items = _items(benchmark, item_id, text).checkpoint()
    lengths = sorted(r.short for r in items.select("short").where("short > 0").distinct().collect())
    # The filter has a fixed size, whatever the benchmark's.
    words = items.groupBy(F.expr(f"(gram & {(1 << FILTER_BITS) - 1}) >> 6").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(gram & 63)))").alias("bits")
    )
    known = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words.collect():
        known[row.word] = row.bits
    shipped = spark.sparkContext.broadcast(known)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tool()
        bits = shipped.value.view(np.uint64)

        def seen(hashes: np.ndarray) -> np.ndarray:
            low = hashes & np.uint64((1 << FILTER_BITS) - 1)
            return np.flatnonzero(bits[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1))

        for batch in batches:
            counts, found = [], []
            for content in batch.column(1):
                words = Words(content.as_py() or b"")
                counts.append(len(words))
                hashes = words.hashes(GRAM)
                places = winnow(hashes)
                places = places[seen(hashes[places])]
                hits = [{"gram": int(hashes[at : at + 1].view(np.int64)[0]), "at": int(at)} | words.around(at) for at in places]
                for size in lengths:
                    hashes = words.hashes(size) ^ np.uint64(size)
                    hits += [
                        {"gram": int(hashes[at : at + 1].view(np.int64)[0]), "at": int(at), "before": [], "after": words[at : at + size]}
                        for at in seen(hashes)
                    ]
                found.append(hits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, hit_type)], names=["doc_id", "n_words", "hits"]
            )

    strings = pa.list_(pa.string())
    hit_type = pa.list_(pa.struct([("gram", pa.int64()), ("at", pa.int64()), ("before", strings), ("after", strings)]))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    docs = rows.mapInArrow(
        scanned, f"doc_id {kind}, n_words long, hits array<struct<gram: long, at: long, before: array<string>, after: array<string>>>"
    ).checkpoint().withColumn("row", F.monotonically_increasing_id())

    hits = docs.select("row", F.inline("hits"))
    spans = (
        hits.alias("d").join(items.alias("i"), "gram")
        .withColumns({"left": _agreeing("d.before", "i.before"), "right": _agreeing("d.after", "i.after")})
        .where("left + right >= least")
        .select("row", "item", F.struct((F.col("at") - F.col("left")).alias("a"), (F.col("at") + F.col("right")).alias("b")).alias("span"))
    )
    covered = "aggregate(array_sort(collect_set(span)), named_struct('n', 0L, 'end', 0L), (x, s) -> named_struct('n', x.n + greatest(0L, s.b - greatest(s.a, x.end)), 'end', greatest(x.end, s.b)), x -> x.n)"
    hit = spans.groupBy("row").agg(F.expr(covered).alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    return docs.join(hit, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated() -> Column:
    """Benchmark words make up a twentieth of the document or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
