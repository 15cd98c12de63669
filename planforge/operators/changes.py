"""Set-based table changes: upsert, delete, insert and the full save.

Parquet tables have no row-level MERGE, UPDATE or DELETE, so each change is
expressed as the table's new content: anti joins drop replaced or deleted
keys and a union adds the new rows.  Callers write the result through
``TableStore.replace``, which stages it before swapping it in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planforge.operators.keys import (
    DUPLICATE_KEY_MESSAGE,
    DuplicateKeyError,
    drop_null_keys,
    duplicate_rows,
    fail_if,
    key_match,
    normalize_keys,
)
from planforge.schema import MONTHS, PLAN_KEYS
from planforge.sources.store import TableStore
from planforge.sources.tables import upper_columns


def append_rows(df: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union by column name; a column missing on one side is NULL there."""
    return df.unionByName(incoming, allowMissingColumns=True)


def _keyed_merge(parts: list[tuple[DataFrame, bool]], keys: list[str], measures: list[str]) -> DataFrame:
    """Union the inputs, tagged 0, 1, ..., and reduce them by key in one
    aggregation: per key, each input's row count (``_N<i>``) and, for inputs
    flagged True, the measures of one whole row (``_V<i>_<m>``): the greatest,
    compared month by month with NULL lowest, where rows share a key.

    Grouping treats NULL key parts as equal, map-side combine applies, and
    each input is scanned once.
    """
    tagged = []
    for i, (df, with_measures) in enumerate(parts):
        cols = [F.col(m) if with_measures else F.lit(None).cast("decimal(18,4)").alias(m) for m in measures]
        tagged.append(df.select(*keys, *cols, F.lit(i).alias("_SRC")))
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    src = F.col("_SRC")
    aggs = [F.count(F.when(src == i, 1)).alias(f"_N{i}") for i in range(len(parts))]
    for i, (_, with_measures) in enumerate(parts):
        if with_measures:
            aggs.append(F.max(F.when(src == i, F.struct(*measures))).alias(f"_V{i}"))
    values = [F.col(f"_V{i}")[m].alias(f"_V{i}_{m}") for i, (_, own) in enumerate(parts) if own for m in measures]
    return union.groupBy(*keys).agg(*aggs).select(*keys, *[f"_N{i}" for i in range(len(parts))], *values)


def _any_null(keys: list[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str] = PLAN_KEYS,
                 measures: list[str] = MONTHS) -> DataFrame:
    """Target after upserting ``source`` by key.

    Source rows with a NULL key part are dropped; a repeated source key stops
    the job.  A matched target row is replaced whole (NULL measures
    overwrite values); other source rows are inserted; other target rows
    stay.  The result has one row per key (target keys are unique, as every
    save leaves them).  Upserting the same source twice gives the same table.
    """
    m = _keyed_merge([(target, True), (source, True)], keys, measures)
    has_source = ~_any_null(keys) & (F.col("_N1") >= 1)
    m = m.where(fail_if(has_source & (F.col("_N1") > 1), f"{DUPLICATE_KEY_MESSAGE}: upsert source repeats a key"))
    return m.where(has_source | (F.col("_N0") >= 1)).select(
        *keys, *[F.when(has_source, F.col(f"_V1_{c}")).otherwise(F.col(f"_V0_{c}")).alias(c) for c in measures]
    )


def delete_by_keys(target: DataFrame, removed: DataFrame, keys: list[str] = PLAN_KEYS,
                   distinct: bool = False) -> DataFrame:
    """Target rows whose key (null-safe) is not among ``removed``'s keys.

    Values travel as data, never as SQL text, so quotes in keys are harmless.
    ``distinct`` reduces ``removed`` to distinct keys first, for key lists
    that repeat keys (such as delete events).
    """
    return key_match(target, removed, keys, "left_anti", distinct_other=distinct)


def _save_merge(target: DataFrame, base: DataFrame, draft: DataFrame, keys: list[str],
                measures: list[str]) -> tuple[DataFrame, object, object]:
    """Per key: the merge of target rows, base keys and draft rows, guarded
    against repeated draft keys; returns it with the 'insert' and 'keep'
    conditions."""
    m = _keyed_merge([(target, True), (base.select(*keys), False), (draft, True)], keys, measures)
    insert = ~_any_null(keys) & (F.col("_N2") >= 1)
    deleted = (F.col("_N1") >= 1) & (F.col("_N2") == 0)
    keep = (F.col("_N0") >= 1) & ~insert & ~deleted
    m = m.where(fail_if(insert & (F.col("_N2") > 1), f"{DUPLICATE_KEY_MESSAGE}: draft repeats a key"))
    return m, insert, keep


def saved_table(target: DataFrame, base: DataFrame, draft: DataFrame,
                keys: list[str] = PLAN_KEYS, measures: list[str] = MONTHS) -> DataFrame:
    """Content of the target after saving ``draft`` that was edited from ``base``.

    Draft rows with a NULL key part are dropped and a repeated draft key stops
    the job.  Matched target rows are replaced by the draft's, new keys are
    inserted, and target rows whose key the base held but the whole draft
    lacks are deleted.  Rows that others added to the target after the base
    was taken are kept.  All three inputs must have normalised keys.

    One aggregation over target rows, base keys and draft rows decides every
    key, so each input is read once and shuffled once.
    """
    m, insert, keep = _save_merge(target, base, draft, keys, measures)
    return m.where(insert | keep).select(
        *keys, *[F.when(insert, F.col(f"_V2_{c}")).otherwise(F.col(f"_V0_{c}")).alias(c) for c in measures]
    )


def changed_partitions(target: DataFrame, base: DataFrame, draft: DataFrame, partition_by: str,
                       keys: list[str] = PLAN_KEYS, measures: list[str] = MONTHS) -> DataFrame:
    """Per value of ``partition_by`` (a key column) that a save changes:
    ROWS_AFTER, the number of keys it will hold after the save.

    A value changes when one of its keys is inserted, deleted, or replaced
    by different months.  The result has one small row per changed value.
    """
    m, insert, keep = _save_merge(target, base, draft, keys, measures)
    differs = reduce(lambda a, b: a | b, [~F.col(f"_V0_{c}").eqNullSafe(F.col(f"_V2_{c}")) for c in measures])
    deleted = ~insert & ~keep & (F.col("_N0") >= 1)
    changed = (insert & ((F.col("_N0") == 0) | differs)) | deleted
    return m.groupBy(partition_by).agg(
        F.max(changed.cast("int")).alias("_CHANGED"), F.count(F.when(insert | keep, 1)).alias("ROWS_AFTER")
    ).where(F.col("_CHANGED") == 1).drop("_CHANGED")


class ColumnMismatchError(ValueError):
    """Incoming rows do not have the table's set of columns."""


def append_checked(table: DataFrame, incoming: DataFrame, keys: list[str] = PLAN_KEYS) -> DataFrame:
    """Append ``incoming`` to ``table`` all or nothing.

    Column names are trimmed and upper-cased; the two sets of names must be
    equal (order is free).  The union must not repeat a normalised key
    (NULL equal to NULL), whichever side the copies come from; otherwise
    ``DuplicateKeyError`` carries every offending row.  The check reads the
    union once; the returned union is lazy.
    """
    incoming = upper_columns(incoming)
    if set(incoming.columns) != set(table.columns):
        raise ColumnMismatchError(
            f"columns differ: missing {sorted(set(table.columns) - set(incoming.columns))}, "
            f"extra {sorted(set(incoming.columns) - set(table.columns))}"
        )
    union = table.unionByName(incoming)
    marked = normalize_keys(
        union.select("*", *[F.col(k).alias(f"_N_{k}") for k in keys]),
        [f"_N_{k}" for k in keys if k != "YEAR"], "_N_YEAR" if "YEAR" in keys else None,
    )
    offending = duplicate_rows(marked, keys, match_on=[f"_N_{k}" for k in keys]).drop(
        *[f"_N_{k}" for k in keys]
    )
    if not offending.isEmpty():
        raise DuplicateKeyError("the appended rows repeat a key", offending)
    return union


def apply_edits(table: DataFrame, edits: DataFrame, keys: list[str] = PLAN_KEYS,
                measures: list[str] = MONTHS) -> DataFrame:
    """Apply a table of edits, at most one per key, with an OP column.

    'update' and 'delete' remove the stored row of their key; 'insert' and
    'update' add the edit's row.  The result must keep keys unique: an insert
    of a key that stays stored, or two edits of one key, stop the job.
    """
    op = F.lower(F.col("OP"))
    replaced = edits.where(op.isin("update", "delete"))
    added = edits.where(op.isin("insert", "update")).select(*keys, *measures)
    result = key_match(table.select(*keys, *measures), replaced, keys, "left_anti").unionByName(added)
    counted = result.groupBy(*keys).agg(F.count(F.lit(1)).alias("_N"), *[F.max(m).alias(m) for m in measures])
    return counted.where(fail_if(F.col("_N") > 1, f"{DUPLICATE_KEY_MESSAGE}: edits repeat a key")).drop("_N")


def insert_row(spark, table: DataFrame, row: dict, keys: list[str] = PLAN_KEYS,
               measures: list[str] = MONTHS) -> tuple[DataFrame, DataFrame]:
    """Add one row (a dict of key and month values) unless its key is stored.

    Returns ``(table_after, refused)`` as ``insert_rows`` does.
    """
    fields = {f.name: f for f in table.schema.fields}
    cols = [*keys, *measures]
    schema = T.StructType([fields[c] for c in cols])
    one = spark.createDataFrame([tuple(row.get(c) for c in cols)], schema).withColumn("_SEQ", F.lit(0))
    return insert_rows(table, one, ["_SEQ"], keys, measures)


def prepare(df: DataFrame) -> DataFrame:
    """Upper-case column names and normalise the key columns."""
    return normalize_keys(upper_columns(df))


def save_changes(store: TableStore, name: str, base: DataFrame, draft: DataFrame,
                 keys: list[str] = PLAN_KEYS, measures: list[str] = MONTHS,
                 partition_by: str | None = None) -> DataFrame:
    """Save ``draft`` over table ``name`` and return the table read back.

    The new content is written to a run-unique stage and swapped in only
    when complete, so a stop leaves the old table or the new one.  On a
    repeated draft key nothing is written and ``DuplicateKeyError`` carries
    the offending draft rows.

    With ``partition_by`` (a key column the table is partitioned by, such
    as FORECAST) a first pass finds the partitions the save changes, and
    only those are recomputed (reading just their partitions) and swapped
    in; the others are not rewritten.  A save that would empty a partition
    replaces the whole table instead.
    """
    base_n, draft_n = prepare(base), prepare(draft)
    target = normalize_keys(store.read(name)).select(*keys, *measures)

    def refused(err: Exception) -> Exception:
        if DUPLICATE_KEY_MESSAGE in str(err):
            offending = duplicate_rows(drop_null_keys(draft_n, keys), keys)
            return DuplicateKeyError("draft repeats a key; nothing was saved", offending)
        return err

    try:
        if partition_by is not None:
            parts = changed_partitions(target, base_n, draft_n, partition_by, keys, measures).collect()
            values = [r[0] for r in parts]
            if not parts:
                return store.read(name).select(*keys, *measures)
            if all(r.ROWS_AFTER > 0 for r in parts) and None not in values:
                sel = F.col(partition_by).isin(values)
                result = saved_table(target.where(sel), base_n.where(sel), draft_n.where(sel), keys, measures)
                store.replace_partitions(name, result, partition_by)
                return store.read(name).select(*keys, *measures)
        result = saved_table(target, base_n, draft_n, keys, measures)
        if partition_by is not None:
            return store.replace_table_partitioned(name, result, partition_by).select(*keys, *measures)
        return store.replace(name, result)
    except Exception as err:  # the in-plan guard aborts the pass before anything is written
        raise refused(err) from None


def replace_checked(store: TableStore, name: str, result: DataFrame, what: str,
                    offending: DataFrame | None = None) -> DataFrame:
    """Write ``result`` through the store, turning a duplicate-key guard into
    ``DuplicateKeyError``."""
    try:
        return store.replace(name, result)
    except Exception as err:
        if DUPLICATE_KEY_MESSAGE in str(err):
            raise DuplicateKeyError(f"{what} repeats a key; nothing was written", offending) from None
        raise


def insert_rows(table: DataFrame, candidates: DataFrame, order: list[str],
                keys: list[str] = PLAN_KEYS, measures: list[str] = MONTHS) -> tuple[DataFrame, DataFrame]:
    """Add candidate rows whose key the table lacks, earliest first.

    Candidates are taken in ``order``; one is refused if its key is already
    in the table or belongs to an earlier accepted candidate, so a new key
    gets its earliest candidate only.  Returns ``(table_after, refused)``;
    ``refused`` has the candidate's ``order`` columns, key, a REASON
    ('key_exists' or 'earlier_insert') and the stored row's measures it clashes
    with as ``STORED_<m>`` (NULL for 'earlier_insert').
    """
    ranked = F.struct(*order, *measures)
    first = candidates.groupBy(*keys).agg(F.min(ranked).alias("_FIRST"))
    new_first = key_match(first, table, keys, "left_anti")
    accepted = new_first.select(*keys, *[F.col(f"_FIRST.{m}").alias(m) for m in measures])
    result = table.select(*keys, *measures).unionByName(accepted)

    exists = key_match(candidates, table, keys, "left_semi")
    stored = table.select(*[F.col(k).alias(f"_S_{k}") for k in keys],
                          *[F.col(m).alias(f"STORED_{m}") for m in measures])
    clash = exists.join(
        stored, [exists[k].eqNullSafe(stored[f"_S_{k}"]) for k in keys], "inner"
    ).select(*order, *keys, F.lit("key_exists").alias("REASON"), *[f"STORED_{m}" for m in measures])
    later = key_match(candidates, table, keys, "left_anti").join(
        new_first.select(*[F.col(k).alias(f"_F_{k}") for k in keys],
                         *[F.col(f"_FIRST.{o}").alias(f"_F_{o}") for o in order]),
        [candidates[k].eqNullSafe(F.col(f"_F_{k}")) for k in keys], "inner",
    ).where(F.struct(*order) != F.struct(*[F.col(f"_F_{o}") for o in order])).select(
        *order, *keys, F.lit("earlier_insert").alias("REASON"),
        *[F.lit(None).cast("decimal(18,4)").alias(f"STORED_{m}") for m in measures],
    )
    return result, clash.unionByName(later)
