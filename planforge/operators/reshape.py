"""Reshaping the wide plan: months to rows, row totals, version comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.schema import MONTHS, PLAN_KEYS


def months_long(df: DataFrame, keys: list[str] = PLAN_KEYS, measures: list[str] = MONTHS) -> DataFrame:
    """One row per row and month: keys, MONTH (1-12) and VALUE; NULL months kept."""
    months = F.array(*[F.struct(F.lit(i + 1).alias("MONTH"), F.col(m).alias("VALUE"))
                       for i, m in enumerate(measures)])
    return df.select(*keys, F.inline(months))


def annual_totals(df: DataFrame, keys: list[str] = PLAN_KEYS, measures: list[str] = MONTHS) -> DataFrame:
    """Per row: TOTAL, the exact sum of its non-NULL months (NULL if none),
    and FILLED, the number of non-NULL months.  A row-wise expression; no
    shuffle."""
    filled = sum(F.col(m).isNotNull().cast("int") for m in measures)
    total = F.when(filled > 0, sum(F.coalesce(F.col(m), F.lit(0)) for m in measures))
    return df.select(*keys, total.cast("decimal(28,4)").alias("TOTAL"), filled.cast("int").alias("FILLED"))


def version_compare(df: DataFrame, a: str, b: str, by: str = "FORECAST",
                    keys: list[str] = ("YEAR", "PRODUCT", "METRIC"),
                    measures: list[str] = MONTHS) -> DataFrame:
    """Month-by-month comparison of two values of ``by`` (two forecast versions).

    One row per key present in either version and month: VALUE_A, VALUE_B and
    DELTA = VALUE_B - VALUE_A.  A pivot of the two versions by aggregation
    (one shuffle on the key), then months to rows.
    """
    keys = list(keys)
    sel = df.where(F.col(by).isin(a, b))
    side_a = F.col(by) == F.lit(a)
    wide = sel.groupBy(*keys).agg(
        *[F.max(F.when(side_a, F.col(m))).alias(f"_A_{m}") for m in measures],
        *[F.max(F.when(~side_a, F.col(m))).alias(f"_B_{m}") for m in measures],
    )
    months = F.array(*[
        F.struct(F.lit(i + 1).alias("MONTH"), F.col(f"_A_{m}").alias("VALUE_A"), F.col(f"_B_{m}").alias("VALUE_B"))
        for i, m in enumerate(measures)
    ])
    return wide.select(*keys, F.inline(months)).withColumn(
        "DELTA", (F.col("VALUE_B") - F.col("VALUE_A")).cast("decimal(19,4)")
    )
