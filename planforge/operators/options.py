"""Allowed-value lists for the plan's key columns, stored as a long table
(COLUMN_NAME, VALUE)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planforge.functions.text import strip_ws
from planforge.schema import PLAN_KEYS


class EmptyOptionsError(ValueError):
    """An edit would leave no allowed values; the stored table stays as it was."""


def options_for(options: DataFrame, column: str) -> DataFrame:
    """The stored values of one column: repeats, NULL and blank values included."""
    return options.where(F.col("COLUMN_NAME") == F.lit(column)).select("VALUE")


def drop_blank_options(options: DataFrame) -> DataFrame:
    """Drop NULL and empty values; no trimming, so a lone space stays."""
    v = F.col("VALUE")
    return options.where(v.isNotNull() & (v != F.lit("")))


def keep_columns(options: DataFrame, columns: list[str] = PLAN_KEYS) -> DataFrame:
    """Rows whose COLUMN_NAME is exactly one of ``columns``."""
    return options.where(F.col("COLUMN_NAME").isin(*columns))


def stack_options(lists: dict[str, DataFrame]) -> DataFrame:
    """Tag each column's value list (a one-column VALUE frame) with the
    column's name and stack them into (COLUMN_NAME, VALUE)."""
    frames = [
        df.select(F.lit(name).alias("COLUMN_NAME"), F.col("VALUE").cast("string").alias("VALUE"))
        for name, df in lists.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def options_map(spark: SparkSession, options: DataFrame, columns: list[str] = PLAN_KEYS) -> DataFrame:
    """One row per requested column: COLUMN_NAME and VALUES, its values sorted
    ascending (NULLs first), repeats kept, empty when it has none.

    Each column's list is bounded by the allowed-value table, which holds one
    row per allowed value; it is gathered per column after a shuffle.
    """
    wanted = spark.createDataFrame([(c,) for c in columns], T.StructType([T.StructField("COLUMN_NAME", T.StringType())]))
    # collect_list skips NULLs, so NULL values are counted and put back in front.
    per_col = keep_columns(options, columns).groupBy("COLUMN_NAME").agg(
        F.collect_list("VALUE").alias("_V"),
        F.count(F.when(F.col("VALUE").isNull(), 1)).alias("_NULLS"),
    )
    joined = wanted.join(per_col, "COLUMN_NAME", "left")
    nulls = F.array_repeat(F.lit(None).cast("string"), F.coalesce(F.col("_NULLS"), F.lit(0)).cast("int"))
    values = F.concat(nulls, F.array_sort(F.coalesce(F.col("_V"), F.array().cast("array<string>"))))
    return joined.select("COLUMN_NAME", values.alias("VALUES"))


def edited_options(options: DataFrame, columns: list[str] = PLAN_KEYS) -> DataFrame:
    """The table content an edit of the lists would save: rows of the listed
    columns only, NULL and empty values dropped."""
    return drop_blank_options(keep_columns(options, columns)).select(
        "COLUMN_NAME", F.col("VALUE").cast("string").alias("VALUE")
    )


def extended_options(options: DataFrame, draft: DataFrame, columns: list[str] = PLAN_KEYS) -> DataFrame:
    """The edited lists plus the key values that only ``draft`` uses.

    Draft values are trimmed; NULL and empty ones are left out.  A value is
    new if no listed value equals it without regard to case and outer spaces.
    Of new values that differ in case only, the first by code point is added.
    Listed values stay as stored.
    """
    listed = edited_options(options, columns)
    used = drop_blank_options(
        stack_options({c: draft.select(strip_ws(F.col(c).cast("string")).alias("VALUE")).distinct() for c in columns})
    )
    new = used.groupBy("COLUMN_NAME", F.lower("VALUE").alias("_FOLDED")).agg(F.min("VALUE").alias("VALUE"))
    known = listed.select("COLUMN_NAME", F.lower(strip_ws("VALUE")).alias("_FOLDED")).distinct()
    return listed.unionByName(new.join(known, ["COLUMN_NAME", "_FOLDED"], "left_anti").select("COLUMN_NAME", "VALUE"))
