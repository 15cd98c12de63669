"""Rule checks on a draft of the plan: NULL keys, repeated keys, allowed
values and the minimum of the monthly figures.  Each check reports offending
cells or rows as a DataFrame; nothing is collected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.functions.text import strip_ws
from planforge.operators.keys import key_counts
from planforge.schema import MONTHS, PLAN_KEYS, TEXT_KEYS


def null_key_rows(df: DataFrame, keys: list[str] = PLAN_KEYS) -> DataFrame:
    """Rows with a NULL in any key part (empty text does not count)."""
    return df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))


def _cells(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per input row and checked column: keys, COLUMN_NAME, VALUE as text."""
    cells = df.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("string").alias("VALUE"))
            for c in columns
        ])).alias("_C"),
    )
    return cells.select(*keys, "_C.COLUMN_NAME", "_C.VALUE")


def disallowed_values(df: DataFrame, options: DataFrame, columns: list[str] = PLAN_KEYS) -> DataFrame:
    """Distinct (COLUMN_NAME, VALUE) of the key cells whose non-NULL value is not allowed.

    Cells are reduced to distinct values before the first shuffle, so neither
    the size of the table nor a value in most of its rows matters there.
    """
    used = _cells(df, [], columns).where(F.col("VALUE").isNotNull()).distinct()
    return used.join(options.select("COLUMN_NAME", "VALUE"), ["COLUMN_NAME", "VALUE"], "left_anti")


def domain_violations(df: DataFrame, options: DataFrame, columns: list[str] = PLAN_KEYS,
                      keys: list[str] = PLAN_KEYS) -> DataFrame:
    """Key cells whose non-NULL value is not allowed for their column.

    ``options`` holds (COLUMN_NAME, VALUE).  Matching is exact.  Listed
    columns that ``df`` lacks are skipped; a column without allowed values
    makes every non-NULL cell a violation.  Only the disallowed values, few as
    a rule, are joined back to the cells.
    """
    columns = [c for c in columns if c in df.columns]
    cells = _cells(df, keys, columns)
    return cells.join(disallowed_values(df, options, columns), ["COLUMN_NAME", "VALUE"]).select(cells.columns)


def range_violations(df: DataFrame, keys: list[str] = PLAN_KEYS, measures: list[str] = MONTHS,
                     minimum: float = 0) -> DataFrame:
    """Measure cells below ``minimum`` (NULL is allowed): keys, MONTH, VALUE."""
    long = df.unpivot(keys, measures, "MONTH", "VALUE")
    return long.where(F.col("VALUE") < F.lit(minimum))


def trimmed_key(keys: list[str] = PLAN_KEYS, text_keys: list[str] = TEXT_KEYS) -> list:
    return [strip_ws(k).alias(f"_T_{k}") if k in text_keys else F.col(k).alias(f"_T_{k}") for k in keys]


def validation_report(df: DataFrame, options: DataFrame, keys: list[str] = PLAN_KEYS,
                      measures: list[str] = MONTHS, minimum: float = 0) -> DataFrame:
    """Every rule violation of every row: RULE, the row's raw keys,
    COLUMN_NAME and VALUE.  A row with several faults appears once per fault.

    Rules: 'null_key' (a NULL key part), 'duplicate_key' (the trimmed key,
    NULL equal to NULL, occurs in more than one row), 'domain' (a key value
    not allowed for its column) and 'range' (a month below ``minimum``).

    The cell rules share one pass: each row yields its key cells and only its
    months below the minimum, which are joined once with the disallowed values.
    The repeated-key rule is an aggregation joined back on repeated keys only.
    """
    key_cells = [
        F.struct(F.lit("key").alias("KIND"), F.lit(k).alias("COLUMN_NAME"), F.col(k).cast("string").alias("VALUE"))
        for k in keys
    ]
    month_cells = F.filter(
        F.array(*[
            F.struct(F.lit("month").alias("KIND"), F.lit(m).alias("COLUMN_NAME"),
                     F.col(m).cast("string").alias("VALUE"), (F.col(m) < F.lit(minimum)).alias("_LOW"))
            for m in measures
        ]),
        lambda c: c["_LOW"],
    )
    month_cells = F.transform(month_cells, lambda c: F.struct(c["KIND"], c["COLUMN_NAME"], c["VALUE"]))
    cells = df.select(*keys, F.explode(F.concat(F.array(*key_cells), month_cells)).alias("_C")).select(
        *keys, "_C.KIND", "_C.COLUMN_NAME", "_C.VALUE"
    )
    bad = disallowed_values(df, options, keys).select(
        F.lit("key").alias("KIND"), "COLUMN_NAME", "VALUE", F.lit(True).alias("_BAD")
    )
    checked = cells.join(bad, ["KIND", "COLUMN_NAME", "VALUE"], "left")
    rule = (
        F.when((F.col("KIND") == "key") & F.col("VALUE").isNull(), F.lit("null_key"))
        .when((F.col("KIND") == "key") & F.col("_BAD"), F.lit("domain"))
        .when(F.col("KIND") == "month", F.lit("range"))
    )
    cell_faults = checked.select(rule.alias("RULE"), *keys, "COLUMN_NAME", "VALUE").where(F.col("RULE").isNotNull())

    t_keys = [f"_T_{k}" for k in keys]
    with_t = df.select(*keys, *trimmed_key(keys))
    repeated = key_counts(with_t, t_keys, "_N").where(F.col("_N") > 1).drop("_N")
    right = repeated.select(*[F.col(t).alias(f"_R{t}") for t in t_keys])
    dups = with_t.join(
        right, reduce(lambda a, b: a & b, [with_t[t].eqNullSafe(right[f"_R{t}"]) for t in t_keys]), "inner"
    ).select(F.lit("duplicate_key").alias("RULE"), *keys,
             F.lit(None).cast("string").alias("COLUMN_NAME"), F.lit(None).cast("string").alias("VALUE"))
    return cell_faults.unionByName(dups)


def split_clean(df: DataFrame, report: DataFrame, keys: list[str] = PLAN_KEYS) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (clean, quarantined) rows by the violations in ``report``.

    A row is identified by its raw key, null-safe; rows sharing a raw key
    share their fate.
    """
    bad = report.select(*keys).distinct()
    from planforge.operators.keys import key_match

    return key_match(df, bad, keys, "left_anti"), key_match(df, bad, keys, "left_semi")
