"""Connected components of link tables, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (``src``, ``dst``) but the smallest ones themselves.

    Returned are ``node`` and ``component``.  Each round first ties every
    node's larger neighbours, then its smaller ones, to the smallest node next
    to it, until all links lead to their component's smallest node.  Links of
    a node to itself and null ends are ignored.
    """
    shared_dir(links.sparkSession)  # where checkpoints go
    stars = (
        links.where("src != dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("hub"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.union(stars.select("hub", "node"))
        nearest = both.groupBy("node").agg(F.least("node", F.min("hub")).alias("nearest"))
        larger = (
            both.where("hub > node").join(nearest, "node").select(F.col("hub").alias("node"), F.col("nearest").alias("hub"))
        ).distinct()
        nearest = larger.groupBy("node").agg(F.min("hub").alias("nearest"))
        moved = F.explode(F.array(*(F.struct(F.col(c).alias("node"), F.col("nearest").alias("hub")) for c in ("node", "hub"))))
        stars = larger.join(nearest, "node").select(moved.alias("link")).select("link.*").where("node != hub").distinct().checkpoint()
    return stars.select("node", F.col("hub").alias("component"))


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, hub))")).first())
