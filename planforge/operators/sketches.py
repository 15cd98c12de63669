"""Approximate distinct counts and quantiles from mergeable sketches.

Each task builds a sketch per group from its own rows and only the sketches
are shuffled, so a group holding a large share of the rows costs one small
sketch per task instead of a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: list[str], value: Column | str, alias: str,
                    lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``by`` group.

    A HyperLogLog sketch with 2^lg_k slots (relative standard error about
    0.8% at the default).  Small sets are held as exact coupon lists, so
    counts up to a few hundred come out exact after rounding.  Groups with
    only NULL values report 0.
    """
    v = F.col(value) if isinstance(value, str) else value
    sketch = F.hll_sketch_agg(v, lg_k)
    return df.groupBy(*by).agg(
        F.coalesce(F.round(F.hll_sketch_estimate(sketch)), F.lit(0.0)).cast("double").alias(alias)
    )


def approx_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the non-NULL ``value`` per group.

    Each result is one of the input values, with a rank error of at most
    n / accuracy.  Groups without a non-NULL value are left out.
    """
    qs = list(quantiles.values())
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, qs, accuracy).alias("_Q")
    )
    return agg.select(
        *by, *[F.col("_Q")[i].alias(name) for i, name in enumerate(quantiles)]
    )
