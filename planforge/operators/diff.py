"""Comparison of a draft with a base table by key.

The full comparison is one aggregation over the union of both sides, grouped
by the normalised key: grouping treats NULL key parts as equal (null-safe),
map-side combine applies, and each side's months come through as ``max`` over
at most one row.  No join is needed, and one shuffle on the key does all the
work.  Key-only questions (added, removed, common rows) are semi and anti
joins that keep every row of the side they return.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planforge.operators.keys import DUPLICATE_KEY_MESSAGE, fail_if, key_match
from planforge.schema import MONTHS, PLAN_KEYS

ADDED, REMOVED, UPDATED, UNCHANGED = "added", "removed", "updated", "unchanged"


def added_rows(base: DataFrame, draft: DataFrame, keys: list[str] = PLAN_KEYS) -> DataFrame:
    """Draft rows whose key the base lacks (null-safe)."""
    return key_match(draft, base, keys, "left_anti")


def removed_rows(base: DataFrame, draft: DataFrame, keys: list[str] = PLAN_KEYS) -> DataFrame:
    """Base rows whose key the draft lacks (null-safe)."""
    return key_match(base, draft, keys, "left_anti")


def common_rows(base: DataFrame, draft: DataFrame, keys: list[str] = PLAN_KEYS) -> DataFrame:
    """Draft rows whose key the base holds, each draft row at most once."""
    return key_match(draft, base, keys, "left_semi")


def _months_differ(measures: list[str]) -> Column:
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"_B_{m}").eqNullSafe(F.col(f"_D_{m}")) for m in measures],
    )


def _rows_differ(measures: list[str]) -> Column:
    """Whether any two of the aggregated rows have a different month."""
    filled = {m: F.count(m) for m in measures}
    return reduce(
        lambda a, b: a | b,
        [F.coalesce(F.min(m) != F.max(m), F.lit(False)) | ((filled[m] > 0) & (filled[m] < F.count("*"))) for m in measures],
    )


def compare(base: DataFrame, draft: DataFrame, keys: list[str] = PLAN_KEYS,
            measures: list[str] = MONTHS, require_unique: bool = True) -> DataFrame:
    """One row per key on either side: its CHANGE_TYPE, side counts and both
    sides' measures (``_B_<m>``, ``_D_<m>``).

    With ``require_unique`` a key repeated on either side stops the job.
    Without it, a key whose rows on both sides aren't all alike is updated.
    """
    side = F.col("_SIDE")
    both = base.select(*keys, *measures, F.lit(0).alias("_SIDE")).unionByName(
        draft.select(*keys, *measures, F.lit(1).alias("_SIDE"))
    )
    agg = both.groupBy(*keys).agg(
        F.count(F.when(side == 0, 1)).alias("_NB"),
        F.count(F.when(side == 1, 1)).alias("_ND"),
        *[F.max(F.when(side == 0, F.col(m))).alias(f"_B_{m}") for m in measures],
        *[F.max(F.when(side == 1, F.col(m))).alias(f"_D_{m}") for m in measures],
        *([] if require_unique else [_rows_differ(measures).alias("_DIFFER")]),
    )
    if require_unique:
        agg = agg.where(
            fail_if((F.col("_NB") > 1) | (F.col("_ND") > 1),
                    f"{DUPLICATE_KEY_MESSAGE}: a side of the comparison repeats a key")
        )
    change = (
        F.when(F.col("_NB") == 0, F.lit(ADDED))
        .when(F.col("_ND") == 0, F.lit(REMOVED))
        .when(_months_differ(measures) if require_unique else F.col("_DIFFER"), F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return agg.withColumn("CHANGE_TYPE", change)


def diff_tables(base: DataFrame, draft: DataFrame, keys: list[str] = PLAN_KEYS,
                measures: list[str] = MONTHS) -> DataFrame:
    """Added, removed and updated rows with a CHANGE_TYPE column.

    Removed rows carry the base's measures, the others the draft's.
    Unchanged keys are left out.  Fails if either side repeats a key.
    """
    cmp = compare(base, draft, keys, measures).where(F.col("CHANGE_TYPE") != UNCHANGED)
    removed = F.col("CHANGE_TYPE") == REMOVED
    return cmp.select(
        "CHANGE_TYPE", *keys,
        *[F.when(removed, F.col(f"_B_{m}")).otherwise(F.col(f"_D_{m}")).alias(m) for m in measures],
    )


def updated_rows(base: DataFrame, draft: DataFrame, keys: list[str] = PLAN_KEYS,
                 measures: list[str] = MONTHS, image: str = "after") -> DataFrame:
    """Keys on both sides whose measures differ, with the draft's values
    (``image='after'``) or the base's (``image='before'``)."""
    prefix = "_D_" if image == "after" else "_B_"
    cmp = compare(base, draft, keys, measures).where(F.col("CHANGE_TYPE") == UPDATED)
    return cmp.select(*keys, *[F.col(f"{prefix}{m}").alias(m) for m in measures])


def has_changes(base: DataFrame, draft: DataFrame, keys: list[str] = PLAN_KEYS,
                measures: list[str] = MONTHS) -> DataFrame:
    """One row, HAS_CHANGES: whether any key is added, removed or updated.

    Row order and column order do not matter.
    """
    cmp = compare(base, draft, keys, measures, require_unique=False)
    changed = F.max((F.col("CHANGE_TYPE") != UNCHANGED).cast("int"))
    return cmp.agg(F.coalesce(changed == 1, F.lit(False)).alias("HAS_CHANGES"))


def change_summary(base: DataFrame, draft: DataFrame, by: str = "FORECAST",
                   keys: list[str] = PLAN_KEYS, measures: list[str] = MONTHS) -> DataFrame:
    """Counts of added, removed, updated and unchanged keys per ``by`` value.

    The second aggregation runs on the per-key result with map-side combine,
    so a version holding a large share of the keys is not a hot partition.
    """
    cmp = compare(base, draft, keys, measures, require_unique=False)
    ct = F.col("CHANGE_TYPE")
    return cmp.groupBy(by).agg(
        *[F.count(F.when(ct == t, 1)).alias(t.upper()) for t in (ADDED, REMOVED, UPDATED, UNCHANGED)]
    )
