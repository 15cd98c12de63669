"""Three-way comparison of a draft, the base it was taken from and the plan
as others have edited it since.

All three are reduced by key in one aggregation over their union.  A key's
state is its measures packed in one struct, or NULL where the key is absent,
so that states compare null-safe as whole values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.operators.edits import valid_events
from planforge.operators.keys import DUPLICATE_KEY_MESSAGE, drop_null_keys, fail_if, normalize_keys
from planforge.schema import MONTHS, PLAN_KEYS

_EVENT = ["EDITED_AT", "EDIT_ID", "OP", "EDITOR"]


def three_states(base: DataFrame, draft: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per normalised key: its BASE, DRAFT and CURRENT states, and the
    EDITOR and EDITED_AT of the event that decided the current one.

    CURRENT is the base after ``edits``, the last valid event per key winning.
    Draft rows with a NULL key part are left out.  A key repeated in the base
    or the draft stops the job.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        found = set(df.columns)
        event = [F.col(c) if c in found else F.lit(None).alias(c) for c in _EVENT]
        return df.select(F.lit(name).alias("_SIDE"), *PLAN_KEYS, F.struct(*MONTHS).alias("_STATE"), *event)

    base, draft = normalize_keys(base), normalize_keys(drop_null_keys(draft))
    rows = side(valid_events(edits), "event").unionByName(side(base, "base")).unionByName(side(draft, "draft"))
    is_base, is_draft, is_event = (F.col("_SIDE") == s for s in ("base", "draft", "event"))
    states = rows.groupBy(*PLAN_KEYS).agg(
        F.count(F.when(is_base, 1)).alias("_BASE_ROWS"),
        F.count(F.when(is_draft, 1)).alias("_DRAFT_ROWS"),
        F.max(F.when(is_base, F.col("_STATE"))).alias("BASE"),
        F.max(F.when(is_draft, F.col("_STATE"))).alias("DRAFT"),
        F.max(F.when(is_event, F.struct(*_EVENT, "_STATE"))).alias("_LAST"),
    )
    repeated = (F.col("_BASE_ROWS") > 1) | (F.col("_DRAFT_ROWS") > 1)
    current = F.when(F.col("_LAST").isNull(), F.col("BASE")).when(F.col("_LAST.OP") != "delete", F.col("_LAST._STATE"))
    return states.where(fail_if(repeated, f"{DUPLICATE_KEY_MESSAGE}: the base or the draft repeats a key")).select(
        *PLAN_KEYS, "BASE", "DRAFT", current.alias("CURRENT"), "_LAST.EDITOR", "_LAST.EDITED_AT"
    )


def save_conflicts(states: DataFrame) -> DataFrame:
    """Keys where saving the draft whole would undo what others changed.

    CONFLICT is 'overwrite' where the plan and the draft hold the key,
    'delete' where only the plan does and 'restore' where only the draft does.
    The months are the plan's.
    """
    known = F.col("BASE").isNotNull() | F.col("DRAFT").isNotNull()
    undone = ~F.col("CURRENT").eqNullSafe(F.col("BASE")) & ~F.col("CURRENT").eqNullSafe(F.col("DRAFT"))
    conflict = F.when(F.col("CURRENT").isNull(), "restore").when(F.col("DRAFT").isNull(), "delete").otherwise("overwrite")
    return states.where(known & undone).select(
        conflict.alias("CONFLICT"), *PLAN_KEYS, "EDITOR", "EDITED_AT", *[F.col(f"CURRENT.{m}").alias(m) for m in MONTHS]
    )


def merged_plan(states: DataFrame) -> DataFrame:
    """The draft's changes on top of the current plan, but for keys that others changed too."""
    merged = F.when(F.col("CURRENT").eqNullSafe(F.col("BASE")), F.col("DRAFT")).otherwise(F.col("CURRENT"))
    rows = states.select(*PLAN_KEYS, merged.alias("_STATE")).where(F.col("_STATE").isNotNull())
    return rows.select(*PLAN_KEYS, *[F.col(f"_STATE.{m}").alias(m) for m in MONTHS])


def held_back(states: DataFrame) -> DataFrame:
    """Draft changes that ``merged_plan`` leaves out: keys whose three states all
    differ, with the draft's months (``DRAFT_<month>``) and the current ones."""
    pairs = [("CURRENT", "BASE"), ("DRAFT", "BASE"), ("CURRENT", "DRAFT")]
    for a, b in pairs:
        states = states.where(~F.col(a).eqNullSafe(F.col(b)))
    return states.select(
        *PLAN_KEYS, "EDITOR", "EDITED_AT",
        F.col("DRAFT").isNull().alias("DRAFT_DELETES"), F.col("CURRENT").isNull().alias("CURRENT_DELETED"),
        *[F.col(f"DRAFT.{m}").alias(f"DRAFT_{m}") for m in MONTHS],
        *[F.col(f"CURRENT.{m}").alias(m) for m in MONTHS],
    )
