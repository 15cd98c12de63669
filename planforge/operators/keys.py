"""Key handling for keyed tables: normalisation, null-safe matching, uniqueness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planforge.functions.text import strip_ws, whole_number
from planforge.schema import PLAN_KEYS, TEXT_KEYS


class DuplicateKeyError(ValueError):
    """A table that must be unique on its key repeats a key.

    ``rows`` is a DataFrame of the offending rows (lazy; not collected).
    """

    def __init__(self, message: str, rows: DataFrame | None = None):
        super().__init__(message)
        self.rows = rows


def normalize_keys(df: DataFrame, text_keys: list[str] = TEXT_KEYS, year: str | None = "YEAR") -> DataFrame:
    """Trim white space (Unicode spaces too) from the text keys and make the
    year an int; case is kept and NULL stays NULL.  Idempotent."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in text_keys:
            out.append(strip_ws(c).alias(c))
        elif c == year:
            y = whole_number(c) if types[c] == "string" else F.col(c).cast(T.IntegerType())
            out.append(y.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def drop_null_keys(df: DataFrame, keys: list[str] = PLAN_KEYS) -> DataFrame:
    """Drop rows with a NULL in any key part; empty text is kept."""
    return df.dropna(how="any", subset=list(keys))


def same_key(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str] | None = None,
             null_safe: bool = True) -> Column:
    """Join condition over the key columns; null-safe (NULL equals NULL) by default."""
    right_keys = right_keys or keys
    if null_safe:
        parts = [left[a].eqNullSafe(right[b]) for a, b in zip(keys, right_keys)]
    else:
        parts = [left[a] == right[b] for a, b in zip(keys, right_keys)]
    return reduce(lambda a, b: a & b, parts)


def key_match(df: DataFrame, other: DataFrame, keys: list[str], how: str,
              null_safe: bool = True, other_keys: list[str] | None = None,
              distinct_other: bool = False) -> DataFrame:
    """Semi or anti join of ``df`` against the keys of ``other``.

    Only the key columns of ``other`` are read.  A null-safe key still plans
    as a hash or sort-merge join: Spark rewrites ``<=>`` into equi-join keys.
    With ``distinct_other`` the key side is first reduced to distinct keys
    (map-side combined), so a key repeated many times there, such as one
    that receives most edit events, does not make a hot join partition.
    """
    other_keys = other_keys or keys
    right = other.select(*[F.col(k).alias(f"_R{i}") for i, k in enumerate(other_keys)])
    if distinct_other:
        right = right.distinct()
    cond = same_key(df, right, keys, [f"_R{i}" for i in range(len(keys))], null_safe)
    return df.join(right, cond, how)


def key_counts(df: DataFrame, keys: list[str], alias: str = "COPIES") -> DataFrame:
    """Rows per key value (NULL parts group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def duplicate_rows(df: DataFrame, keys: list[str], alias: str = "COPIES",
                   match_on: list[str] | None = None) -> DataFrame:
    """Every row whose key occurs in more than one row, all copies, with the
    number of rows sharing it.

    The count is an aggregation with map-side combine and only repeated keys
    are joined back, so a key held by a large share of the rows does not end
    up in one task.  ``match_on`` names columns holding the key to compare
    when it differs from the columns to report (e.g. normalised copies).
    """
    match_on = match_on or keys
    repeated = key_counts(df, match_on, alias).where(F.col(alias) > 1)
    right = repeated.select(*[F.col(k).alias(f"_R{i}") for i, k in enumerate(match_on)], alias)
    cond = same_key(df, right, match_on, [f"_R{i}" for i in range(len(match_on))])
    return df.join(right, cond, "inner").drop(*[f"_R{i}" for i in range(len(match_on))])


def fail_if(condition: Column, message: str) -> Column:
    """A filter predicate that is true, or stops the job with ``message``.

    Used as ``df.where(fail_if(...))`` so that a guard travels inside the plan
    that writes a result: a violation aborts the write before anything is
    committed, and the success path needs no extra pass over the data.
    """
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True))


DUPLICATE_KEY_MESSAGE = "PLANFORGE_DUPLICATE_KEY"
