"""Even shards of a corpus by sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand together.
Splitters drawn from a size-weighted sample cut that order into small ranges,
and ranges that turn out overfull are cut again between texts.  Texts whose
copies overfill a range go to a shard with room for all of them.  The
others fill the room that is left, in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from planforge.session import shared_dir

# A shard consists of so many ranges at least.  Larger corpora have a range for so many bytes, up to a
# number of ranges that bounds what the driver and broadcasts hold.
RANGES_PER_SHARD = 64
RANGE_BYTES = 64 << 20
MOST_RANGES = 1 << 14
# Expected sampled keys for each range.
SAMPLED_PER_RANGE = 16


def shard(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's UTF-8 length and 1 more, the text of a null being
    empty.  All shards have nearly the same total size.  Equal texts share a
    shard.  Only texts whose copies no shard has room for are cut, by
    ``doc_id``.
    Slots count from 0 within each shard.  Rows equal in id and text take
    neighbouring slots.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("key"),
    ).checkpoint()
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = max(shards * RANGES_PER_SHARD, min(total // RANGE_BYTES, MOST_RANGES))

    # A row is drawn with a chance in proportion to its size.
    chance = F.col("size") * (ranges * SAMPLED_PER_RANGE / max(total, 1))
    drawn = keyed.where(F.pmod(F.xxhash64("key", "doc_id"), F.lit(1 << 30)) < chance * (1 << 30))
    sample = np.sort(np.array([r.key for r in drawn.select("key").collect()], np.int64))
    splitters = np.unique(sample[SAMPLED_PER_RANGE // 2 :: SAMPLED_PER_RANGE])

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy()))

    # A text that alone overfills a range is taken out of it.  There are fewer such texts than ranges.
    most = max(1, 2 * total // ranges)
    large = keyed.groupBy("key").agg(F.sum("size").alias("copies_size")).where(F.col("copies_size") > most).collect()
    whole, room = _shards_with_room({r.key: r.copies_size for r in large}, [total / shards] * shards)
    alone = spark.createDataFrame([(r.key, r.key, whole.get(r.key)) for r in large], "key long, alone long, whole int")
    ranged = keyed.join(F.broadcast(alone), "key", "left").withColumn("range", F.struct(range_of("key").alias("number"), "alone", "whole"))
    # A part is a range or, where that is overfull, one of its cuts.
    sizes = ranged.groupBy("range").agg(F.ceil(F.sum("size") / most).cast("long").alias("cuts")).where("cuts > 1")
    cut = F.expr("if(cuts is null, 0, pmod(if(alone is null, xxhash64(key, 1), xxhash64(doc_id, 1)), cuts))")
    parts = ranged.join(F.broadcast(sizes), "range", "left").withColumn("part", F.struct("range", cut.alias("cut")))
    in_part = Window.partitionBy("part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("before", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
    together = F.min("before").over(Window.partitionBy("part", "key"))
    placed = placed.select("doc_id", "size", "text_crc32", "key", "part", together.alias("before"))

    # Only what has no shard yet takes part in the order that fills the shards' room.
    sizes = parts.withColumn("size", F.when(F.col("part.range.whole").isNull(), F.col("size")).otherwise(0))
    bases = _running_total(sizes.groupBy("part").agg(F.sum("size").alias("size")), "size")
    full = [F.col("before") + F.col("base") >= edge for edge in np.cumsum(room)[:-1].tolist()]
    filled = sum((f.cast("int") for f in full), F.lit(0))
    located = placed.join(bases, "part").withColumn("shard", F.coalesce("part.range.whole", filled)).drop("base").checkpoint()
    counted = located.groupBy("part", "shard").agg(F.count("*").alias("rows"))
    slots = _running_total(counted, "rows", "shard")
    in_cut = Window.partitionBy("part", "shard").orderBy("key", "doc_id")
    return located.withColumn("row", F.row_number().over(in_cut)).join(slots, ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("row") - 1).alias("slot")
    )


def _shards_with_room(sizes: dict[int, int], room: list[float]) -> tuple[dict[int, int], list[float]]:
    """A shard for each text that fits one whole, the largest first into the emptiest; the room left in each."""
    room, found = [*room], {}
    for key in sorted(sizes, key=lambda k: (-sizes[k], k)):
        emptiest = max(range(len(room)), key=room.__getitem__)
        if sizes[key] <= room[emptiest]:
            found[key] = emptiest
            room[emptiest] -= sizes[key]
    return found, room


def _running_total(parts: DataFrame, what: str, *within: str) -> DataFrame:
    """Add ``base``: the total of all parts before, in order.  There are few parts: their number is set by the total size."""
    before = Window.partitionBy(*within or [F.lit(0)]).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", *within, F.coalesce(F.sum(what).over(before), F.lit(0)).alias("base"))
