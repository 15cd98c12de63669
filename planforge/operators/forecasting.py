"""A starting draft for next year's plan from the plan's history.

Method (seasonal naive with a clipped year-on-year trend), per normalised
(PRODUCT, METRIC):

1. History: for each year and month, the mean of the non-NULL figures over
   all forecast versions that plan it (a consensus of the versions).
2. Base year L: the series' latest year with a figure.  The draft is for one
   year, by default the one after the plan's latest figure; a series that
   ended earlier is carried forward from its own base year.
3. Growth g: the sum of L's months divided by the sum of the same months in
   L - 1, counting only months filled in both years, clipped to
   [min_growth, max_growth]; 1 when no such month exists or the earlier sum
   is not positive.
4. Draft month m: g times L's figure for m; when L lacks m, g times the mean
   of m over all years; NULL when m never had a figure.

All steps are keyed by (PRODUCT, METRIC); a series holds at most one row
per forecast version, year and month, so no step gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from planforge.operators.reshape import months_long
from planforge.schema import MONTHS, PLAN_KEYS

SERIES = ["PRODUCT", "METRIC"]


def next_year_draft(plan: DataFrame, version: str = "DRAFT", min_growth: float = 0.5,
                    max_growth: float = 2.0, year: int | None = None) -> DataFrame:
    """Plan rows for ``year``, one per (PRODUCT, METRIC), FORECAST ``version``.

    ``plan`` must have normalised keys.  Output: the plan columns plus
    BASE_YEAR (L) and GROWTH (g).  Figures are computed in double precision
    (the draft is a proposal) and rounded to four places.

    Two shuffles: the history aggregation (map-side combined), then one on
    (PRODUCT, METRIC) that every later step reuses; per-series values are
    windows over that partitioning, whose groups hold at most one row per
    year and month.
    """
    series = Window.partitionBy(*SERIES)
    long = months_long(plan, PLAN_KEYS).where(F.col("VALUE").isNotNull())
    if year is None:
        year = (long.agg(F.max("YEAR")).first()[0] or 0) + 1
    hist = long.groupBy(*SERIES, "YEAR", "MONTH").agg(F.avg(F.col("VALUE").cast("double")).alias("V"))
    hist = hist.withColumn("L", F.max("YEAR").over(series)).withColumn("REL", F.col("YEAR") - F.col("L"))
    per_month = hist.groupBy(*SERIES, "L", "MONTH").agg(
        F.max(F.when(F.col("REL") == 0, F.col("V"))).alias("CUR"),
        F.max(F.when(F.col("REL") == -1, F.col("V"))).alias("PREV"),
        F.avg("V").alias("MEAN"),
    )
    both = F.col("CUR").isNotNull() & F.col("PREV").isNotNull()
    s_cur = F.sum(F.when(both, F.col("CUR"))).over(series)
    s_prev = F.sum(F.when(both, F.col("PREV"))).over(series)
    g = F.when(s_prev > 0, s_cur / s_prev).otherwise(F.lit(1.0))
    drafted = per_month.withColumn("GROWTH", F.least(F.greatest(g, F.lit(min_growth)), F.lit(max_growth)))
    drafted = drafted.withColumn("NEXT", F.coalesce(F.col("CUR"), F.col("MEAN")) * F.col("GROWTH"))
    wide = drafted.groupBy(*SERIES, "L", "GROWTH").agg(
        *[F.max(F.when(F.col("MONTH") == i + 1, F.col("NEXT"))).alias(m) for i, m in enumerate(MONTHS)]
    )
    return wide.select(
        F.lit(version).alias("FORECAST"), F.lit(year).cast("int").alias("YEAR"), *SERIES,
        *[F.round(F.col(m), 4).cast("decimal(18,4)").alias(m) for m in MONTHS],
        F.col("L").cast("int").alias("BASE_YEAR"), "GROWTH",
    )
