"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.llm.worker_memory import release_tool
from planforge.operators.components import connected_components
from planforge.session import shared_dir

HASH_SEED = 42
# Fingerprints of 64 bits are cut into so many blocks beyond the allowed bits...
SPARE_BLOCKS = 2
# ...and a tree holds at most so many fingerprints; fuller buckets are linked in another way.
TREE_SIZE = 20_000
# Pairs of a fingerprint and a tree node that are looked at together.
_PAIRS = 2_000_000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; no words: 0.

    Words are lower-cased (A-Z) and parted by ASCII white space; a text with
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[: -shingle_words]]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    counts = np.zeros((8, 256), np.int64)
    for at in range(0, len(starts), 100_000):
        spans = zip(starts[at : at + 100_000], ends[at : at + 100_000])
        hashes = b"".join([xxhash.xxh64_digest(joined[a : b - 1], HASH_SEED) for a, b in spans])
        columns = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(columns.ravel(), minlength=2048).reshape(8, 256)
    bits = 2 * (counts @ _BYTE_BITS).ravel() > len(starts)
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tool()
        for batch in batches:
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    schema = rows.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(hashed, schema)


class BKForest:
    """One BK-tree for each bucket, built level by level for all of them at once.

    The first value of a bucket is its root; the others become its children's
    subtrees by their distance in bits, and so on.  Values are distinct within
    their bucket and rows are sorted by bucket.
    """

    def __init__(self, buckets: np.ndarray, values: np.ndarray) -> None:
        n = len(values)
        self.values = values.view(np.uint64)
        _, first, self._bucket = np.unique(buckets, return_index=True, return_inverse=True)
        self.root = first[self._bucket]
        self.size = np.bincount(self._bucket)[self._bucket]
        self._edge = np.full(n, -1, np.int64)  # parent * 65 + distance to it; -1 for roots
        rows, parents = np.arange(n), self.root
        while (left := rows != parents).any():
            rows, parents = rows[left], parents[left]
            edges = parents * 65 + np.bitwise_count(self.values[rows] ^ self.values[parents])
            order = np.argsort(edges, kind="stable")
            rows, edges = rows[order], edges[order]
            starts = np.flatnonzero(np.r_[True, edges[1:] != edges[:-1]])
            nodes = rows[starts]
            self._edge[nodes] = edges[starts]
            parents = np.repeat(nodes, np.diff(np.r_[starts, len(rows)]))
        self._children = np.argsort(self._edge, kind="stable")
        self._edges = self._edge[self._children]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of rows within ``radius`` bits in the same bucket, some at a time."""
        blocks = np.cumsum(self.size) // _PAIRS
        for rows in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
            nodes = self.root[rows]
            while len(rows):
                apart = np.bitwise_count(self.values[rows] ^ self.values[nodes]).astype(np.int64)
                near = (apart <= radius) & (rows != nodes)
                yield rows[near], nodes[near]
                low = np.searchsorted(self._edges, nodes * 65 + np.maximum(apart - radius, 0))
                high = np.searchsorted(self._edges, nodes * 65 + np.minimum(apart + radius, 64), "right")
                counts = high - low
                rows = np.repeat(rows, counts)
                steps = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                nodes = self._children[np.repeat(low, counts) + steps]

    def clusters(self, radius: int) -> np.ndarray:
        """For every row the first row that links lead to."""
        first = np.arange(len(self.values))
        for a, b in self.links(radius):
            while True:
                a_first, b_first = first[a], first[b]
                apart = a_first != b_first
                if not apart.any():
                    break
                a, b = a[apart], b[apart]
                np.minimum.at(first, np.maximum(a_first, b_first)[apart], np.minimum(a_first, b_first)[apart])
                while (nearer := first[first]).tobytes() != first.tobytes():
                    first = nearer
        return first


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int, tree_size: int) -> Iterator[pa.RecordBatch]:
    """Links that hold each bucket's clusters together; null links for values of overfull buckets.

    Rows come sorted by bucket.  At most one unfinished bucket is kept between
    batches, and of an overfull one nothing.
    """

    def linked(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        _, which, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
        crowded, shared = sizes[which] > tree_size, (sizes > 1)[which]
        own = values[shared & ~crowded]
        hubs = own[BKForest(buckets[shared & ~crowded], own).clusters(radius)] if len(own) else own
        far = hubs != own
        src = np.r_[own[far], values[crowded]]
        dst = pa.array(np.r_[hubs[far], values[crowded]], mask=np.r_[np.zeros(far.sum(), bool), np.ones(crowded.sum(), bool)])
        return pa.RecordBatch.from_arrays([pa.array(src), dst], names=["src", "dst"])

    buckets = values = np.zeros(0, np.int64)
    overfull = None
    for batch in batches:
        buckets = np.r_[buckets, batch.column(0).to_numpy()]
        values = np.r_[values, batch.column(1).to_numpy()]
        if overfull is not None and len(buckets):
            more = np.searchsorted(buckets, overfull, "right")
            yield pa.RecordBatch.from_arrays([pa.array(values[:more]), pa.nulls(more, pa.int64())], names=["src", "dst"])
            buckets, values = buckets[more:], values[more:]
            overfull = overfull if not len(buckets) else None
        if not len(buckets):
            continue
        last = np.searchsorted(buckets, buckets[-1])
        if len(buckets) - last > tree_size:
            overfull, last = buckets[-1], len(buckets)
        if last:
            yield linked(buckets[:last], values[:last])
        buckets, values = buckets[last:], values[last:]
    if len(buckets):
        yield linked(buckets, values)


def _crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that are too many for a tree, in time proportional to their number.

    Two fingerprints differ in at most 2 h bits if some value lies within h
    bits of both (for an odd number: within h of one and h + 1 of the other).
    Every fingerprint is put under all values that near; those under one value
    are linked through it.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = [sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    flips = F.array(*(F.lit(m - (m >> 63 << 64)) for m in masks))
    between = crowd.select("src", F.explode(flips).alias("flip")).select(
        "src", F.expr("src ^ flip").alias("between"), (F.bit_count("flip") <= near).alias("near")
    )
    return (
        between.groupBy("between")
        .agg(F.min(F.when(F.col("near"), F.col("src"))).alias("dst"), F.collect_set("src").alias("around"))
        .where("dst is not null and size(around) > 1")
        .select(F.explode("around").alias("src"), "dst")
        .distinct()
    )


def fingerprint_links(values: DataFrame, max_bits: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    With two blocks more than differing bits, two fingerprints agree on two
    whole blocks at least, so they meet in the bucket of some pair of blocks.
    Each bucket is searched through a BK-tree.  The links join the same
    fingerprints into groups as all pairs would, but are at most one for each
    fingerprint and bucket.
    """
    blocks = max_bits + SPARE_BLOCKS
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))))
        for i, m in enumerate(a | b for a, b in combinations(masks, 2))
    ]
    buckets = values.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint").repartition("bucket")
    found = (
        buckets.sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _bucket_links(batches, max_bits, tree_size), "src long, dst long")
        .distinct()
        .checkpoint()
    )
    return found.where("dst is not null").union(_crowd_links(found.where("dst is null").select("src"), max_bits))


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text", tree_size: int = TREE_SIZE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents reachable
    over fingerprints that differ in at most ``max_bits`` bits.  Texts without
    words, null ones too, share fingerprint zero.  Repeated rows are all
    returned; a null ``doc_id`` counts only if its group has no other.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, doc_id, text).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(values.select("fingerprint"), max_bits, tree_size))
    grouped = values.join(groups, values["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
