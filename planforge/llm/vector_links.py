"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and the vectors near it form its cap.  Near vectors
lie in common caps, so only vectors within the same cap are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.operators.components import connected_components
from planforge.session import shared_dir

# A cap holds about so many unrelated vectors, however many there are in all.
IN_CAP = 64
# Independent sets of filters, and in how many caps of each set every vector lies.  Of 4,000 pairs with
# a cosine of 0.9, none was missed among 10,000 vectors and at most 3 among 1,000,000.
FILTER_SETS = 8
CAPS = 4
# More vectors than this in one cap are compared in blocks of this size.
BLOCK = 2048


class CapFilters:
    """A set of directions: all pairs of a random codeword for each half of the dimensions.

    The product structure lets a vector find the directions nearest to it
    without looking at all of them.  Vectors are turned at random before they
    are halved, so that near ones are near in both halves, whichever
    dimensions they differ in.
    """

    def __init__(self, dims: int, vectors: int, seed: int) -> None:
        self.codewords = max(CAPS, math.ceil(math.sqrt(vectors * CAPS / IN_CAP)))
        self._half = (dims + 1) // 2
        random = np.random.default_rng([dims, seed])
        codes = [random.standard_normal((self.codewords, n)) for n in (self._half, dims - self._half)]
        self._codes = [c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-300) for c in codes]
        self._turn = np.linalg.qr(random.standard_normal((dims, dims)))[0]
        # A pair of codewords ranked i-th and j-th is beaten by (i + 1) (j + 1) - 1 others at least.
        places = [(i, j) for i in range(CAPS) for j in range(CAPS) if (i + 1) * (j + 1) <= CAPS]
        self._left, self._right = np.array(places).T

    def passed(self, unit: np.ndarray) -> np.ndarray:
        """For each unit vector the numbers of the ``CAPS`` directions that it exceeds a common height in."""
        unit = unit @ self._turn
        scores = [unit[:, : self._half] @ self._codes[0].T, unit[:, self._half :] @ self._codes[1].T]
        best = [np.argsort(-s, axis=1, kind="stable")[:, :CAPS] for s in scores]
        left, right = (np.take_along_axis(s, b, 1) for s, b in zip(scores, best))
        nearest = np.argsort(-(left[:, self._left] + right[:, self._right]), axis=1, kind="stable")[:, :CAPS]
        left, right = best[0][:, self._left], best[1][:, self._right]
        return np.take_along_axis(left * self.codewords + right, nearest, 1)


def _unit(vectors: pa.Array, dims: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _filtered(batches: Iterator[pa.RecordBatch], vectors: int) -> Iterator[pa.RecordBatch]:
    """Add the filters of each vector; those of other dimensions and sets have other numbers."""
    filters: dict[int, list[CapFilters]] = {}
    for batch in batches:
        sizes = np.array(batch.column("vector").value_lengths())
        for dims in np.unique(sizes):
            own = batch.filter(pa.array(sizes == dims))
            if dims not in filters:
                filters[dims] = [CapFilters(int(dims), vectors, seed) for seed in range(FILTER_SETS)]
            unit = _unit(own.column("vector"), dims)
            passed = np.hstack([f.passed(unit) + (seed << 40) for seed, f in enumerate(filters[dims])]) + (int(dims) << 44)
            ends = np.arange(0, passed.size + 1, passed.shape[1])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(passed.ravel()))
            yield pa.RecordBatch.from_arrays([*own.columns, lists], names=["id", "copies", "vector", "filters"])


def _compared(group: pa.Table, min_cosine: float) -> pa.Table:
    """Links within one cap's vectors, or between two blocks of them.

    Pairs that meet in several caps count in the first one only.
    """
    first, second = group["first"][0].as_py(), group["second"][0].as_py()
    lists = group["filters"].combine_chunks()
    unit = _unit(group["vector"].combine_chunks(), len(group["vector"][0]))
    near = unit @ unit.T >= min_cosine
    np.fill_diagonal(near, False)
    if first != second:
        block = group["block"].to_numpy()
        near &= block[:, None] != block[None, :]
    own = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(own, own)]
    # Which of the linked vectors share a filter with a lower number?
    lengths = np.array(lists.value_lengths())
    rows, passed = np.repeat(np.arange(len(lengths)), lengths), lists.flatten().to_numpy()
    earlier = (passed < group["filter"][0].as_py()) & np.isin(rows, own)
    _, which = np.unique(passed[earlier], return_inverse=True)
    marks = np.zeros((len(own), which.max(initial=-1) + 1), np.float32)
    marks[np.searchsorted(own, rows[earlier]), which] = 1
    counted = near & (marks @ marks.T == 0)
    hubs, before = np.arange(len(own)), None
    while before is None or (hubs != before).any():
        before = hubs
        hubs = np.minimum(hubs, np.where(near, hubs, len(own)).min(axis=1, initial=len(own)))
    ids, copies = group["id"].to_numpy()[own], group["copies"].to_numpy()[own]
    return pa.table({"id": ids, "links": counted @ copies, "hub": ids[hubs]})


def link_vectors(vectors: DataFrame, min_cosine: float, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest id reachable over such
    links and ``kept`` marks its row.  Null and zero vectors, vectors with a
    null or non-finite component and vectors of different length link with
    nothing.  Equal vectors are compared once and count as often as they come.
    Rows that share an id count as different vectors.  Rows without an id count
    too: their component is that of the ids they are linked with, or null, and
    only in the latter case they are kept.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    finite = "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.expr(f"case when {finite} then vector end"))
    # Vectors without any id get numbers beyond the largest one.
    largest = F.lit(rows.agg(F.max("vec_id")).first()[0] or 0)
    own_id = F.coalesce(F.min("vec_id"), largest + 1 + F.monotonically_increasing_id())
    different = rows.where("vector is not null").groupBy("vector").agg(own_id.alias("id"), F.count("*").alias("copies")).checkpoint()
    n = different.count()
    filtered = different.select("id", "copies", "vector").mapInArrow(
        lambda batches: _filtered(batches, n), "id long, copies long, vector array<double>, filters array<long>"
    ).checkpoint()
    behind = filtered.select("*", F.explode("filters").alias("filter"))
    full = filtered.select(F.explode("filters").alias("filter")).groupBy("filter").count().where(F.col("count") > BLOCK)
    blocks = behind.join(full, "filter", "left").withColumn("blocks", F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int"))
    blocks = blocks.withColumn("block", F.expr("int(pmod(xxhash64(id), blocks))"))
    pairs = blocks.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
    )
    found = (
        pairs.groupBy("filter", "first", "second")
        .applyInArrow(lambda group: _compared(group, min_cosine), "id long, links long, hub long")
        .checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct())
    described = (
        different.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.when(F.col("component").isNull(), F.col("vec_id")).when(F.col("component") <= largest, F.col("component"))
    return rows.join(described, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
