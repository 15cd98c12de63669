"""Row selection helpers: key lookups, previews and ordering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planforge.operators.keys import key_match
from planforge.schema import PLAN_KEYS


def lookup_by_key(df: DataFrame, **key_values) -> DataFrame:
    """Rows whose key columns equal the given values exactly (NULL matches nothing).

    Values travel as literals, never as SQL text; the equalities reach the
    Parquet scan as pushed filters.
    """
    cond = reduce(lambda a, b: a & b, [F.col(k.upper()) == F.lit(v) for k, v in key_values.items()])
    return df.where(cond)


def key_conflicts(df: DataFrame, incoming: DataFrame, keys: list[str] = PLAN_KEYS) -> DataFrame:
    """Stored rows holding a key (null-safe) of the incoming rows, each once."""
    return key_match(df, incoming, keys, "left_semi", distinct_other=True)


def composite_key(df: DataFrame, keys: list[str] = PLAN_KEYS, name: str = "_PK") -> DataFrame:
    """Add the key packed as one struct column (never a concatenated string,
    which could make different keys collide)."""
    return df.withColumn(name, F.struct(*keys))


def sort_by_year(df: DataFrame, year: str = "YEAR") -> DataFrame:
    """Ascending by year with NULL last."""
    return df.orderBy(F.asc_nulls_last(year))


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the choice is repeatable (a
    top-n that Spark plans as a per-task limit, then a final one)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
