"""Plan rows as they were at any time, rebuilt from the edit log: periods, effects of edits, undoing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from planforge.operators.edits import valid_events
from planforge.operators.keys import DUPLICATE_KEY_MESSAGE, fail_if, normalize_keys
from planforge.schema import MONTHS, PLAN_KEYS


def row_history(plan: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per key and period: its months, VALID_FROM (inclusive), VALID_TO
    (exclusive, NULL if it still holds), and EDIT_ID and EDITOR of the event
    that began it (NULL, like VALID_FROM, for the stored row).

    Of a key's events at one instant the one with the highest id counts.
    A deletion ends a period and begins none.  A key that ``plan`` repeats
    stops the job; events without a time are left out.

    Few keys can have most of the events, so a key's events are ordered day
    by day: each event is followed by the next of its day, and the last one
    of a day by the first of the key's next day.
    """
    event = ["EDIT_ID", "OP", "EDITOR", *MONTHS]
    stored = normalize_keys(plan).select(
        *PLAN_KEYS, F.lit(None).cast("timestamp").alias("EDITED_AT"), F.lit(None).cast("bigint").alias("EDIT_ID"),
        F.lit(None).cast("string").alias("OP"), F.lit(None).cast("string").alias("EDITOR"), *MONTHS,
    )
    events = valid_events(edits).where(F.col("EDITED_AT").isNotNull()).select(*stored.columns)
    states = stored.unionByName(events).groupBy(*PLAN_KEYS, "EDITED_AT").agg(
        F.max(F.struct(*event)).alias("_E"), F.count("*").alias("_ROWS")
    )
    repeated = F.col("EDITED_AT").isNull() & (F.col("_ROWS") > 1)
    states = states.where(fail_if(repeated, f"{DUPLICATE_KEY_MESSAGE}: the plan repeats a key"))

    day = Window.partitionBy(*PLAN_KEYS, "_DAY")
    dated = states.withColumn("_DAY", F.to_date("EDITED_AT")).select(
        "*",
        F.lead("EDITED_AT").over(day.orderBy("EDITED_AT")).alias("VALID_TO"),
        F.first("EDITED_AT").over(day.orderBy("EDITED_AT")).alias("_DAY_START"),
    )
    within = dated.where(F.col("VALID_TO").isNotNull())
    days = Window.partitionBy(*PLAN_KEYS).orderBy("_DAY")
    ends = dated.where(F.col("VALID_TO").isNull()).withColumn("VALID_TO", F.lead("_DAY_START").over(days))
    return within.unionByName(ends).where(~F.col("_E.OP").eqNullSafe(F.lit("delete"))).select(
        *PLAN_KEYS, F.col("EDITED_AT").alias("VALID_FROM"), "VALID_TO", "_E.EDIT_ID", "_E.EDITOR",
        *[F.col(f"_E.{m}").alias(m) for m in MONTHS],
    )


def edits_in_context(plan: DataFrame, edits: DataFrame) -> DataFrame:
    """Each valid event with its key's state just BEFORE and just AFTER it.

    A state is a struct: the EDIT_ID of the event that led to it (NULL for the
    stored row), whether there is a row then (EXISTS) and its months.  BEFORE
    is NULL for the first event of a key that isn't stored.  Events take effect
    by EDITED_AT, then EDIT_ID, those without a time first.  A key that
    ``plan`` repeats stops the job.

    Events are ordered day by day, as in ``row_history``: each follows the one
    before it on its day, and the first of a day the last of the key's day before.
    Stored rows come before all days, so only the days' first events meet them.
    """
    event = ["EDITED_AT", "EDIT_ID", "EDITOR", "OP"]
    exists = ~F.col("OP").eqNullSafe(F.lit("delete"))
    # Both uses of the days below share one shuffle, which Spark wouldn't see after dropDuplicates.
    copies = Window.partitionBy("EDIT_ID").orderBy("EDITED_AT")
    events = valid_events(edits).withColumn("_COPY", F.row_number().over(copies)).where("_COPY = 1").select(
        *PLAN_KEYS, *event, F.to_date("EDITED_AT").alias("_DAY"),
        F.struct("EDIT_ID", exists.alias("EXISTS"), *[F.when(exists, F.col(m)).alias(m) for m in MONTHS]).alias("AFTER"),
    )
    day = Window.partitionBy(*PLAN_KEYS, "_DAY").orderBy(F.asc_nulls_first("EDITED_AT"), "EDIT_ID")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dated = events.withColumns({
        "_N": F.row_number().over(day), "BEFORE": F.lag("AFTER").over(day), "_DAY_END": F.last("AFTER").over(whole_day),
    })

    stored = normalize_keys(plan).select(
        *PLAN_KEYS, F.lit(True).alias("_STORED"),
        F.struct(F.lit(None).cast("bigint").alias("EDIT_ID"), F.lit(True).alias("EXISTS"), *MONTHS).alias("_DAY_END"),
    )
    firsts = dated.where("_N = 1").drop("_N", "BEFORE").withColumn("_STORED", F.lit(False))
    days = Window.partitionBy(*PLAN_KEYS).orderBy(F.desc("_STORED"), F.asc_nulls_first("_DAY"))
    firsts = firsts.unionByName(stored, allowMissingColumns=True).withColumns({
        "BEFORE": F.lag("_DAY_END").over(days), "_N": F.row_number().over(days),
    })
    repeated = F.raise_error(F.lit(f"{DUPLICATE_KEY_MESSAGE}: the plan repeats a key"))
    firsts = firsts.where(F.when(F.col("_STORED") & (F.col("_N") > 1), repeated).otherwise(~F.col("_STORED")))
    columns = [*event, *PLAN_KEYS, "BEFORE", "AFTER"]
    return dated.where("_N > 1").select(*columns).unionByName(firsts.select(*columns)).select(
        "EDIT_ID", "EDITED_AT", "EDITOR", "OP", *PLAN_KEYS, "BEFORE", "AFTER"
    )


def edit_effects(plan: DataFrame, edits: DataFrame) -> DataFrame:
    """What each valid event changed, against the row as it stood just before.

    Next to the event's own columns there are the months before (``OLD_``) and
    after it, all NULL where the key had no row; EFFECT, which is 'added',
    'removed', 'changed' or 'none'; and PREVIOUS_EDIT_ID, the key's event
    before, whatever that did.  Order and checks are those of ``edits_in_context``.
    """
    before, after = F.coalesce("BEFORE.EXISTS", F.lit(False)), F.col("AFTER.EXISTS")
    same = F.struct(*[f"BEFORE.{m}" for m in MONTHS]).eqNullSafe(F.struct(*[f"AFTER.{m}" for m in MONTHS]))
    effect = (
        F.when(after & ~before, "added").when(before & ~after, "removed").when(after & ~same, "changed").otherwise("none")
    )
    return edits_in_context(plan, edits).select(
        "EDIT_ID", "EDITED_AT", "EDITOR", "OP", *PLAN_KEYS, effect.alias("EFFECT"), F.col("BEFORE.EDIT_ID").alias("PREVIOUS_EDIT_ID"),
        *[F.col(f"BEFORE.{m}").alias(f"OLD_{m}") for m in MONTHS], *[f"AFTER.{m}" for m in MONTHS],
    )


def without_editor(plan: DataFrame, edits: DataFrame, editor: str) -> DataFrame:
    """The plan as it would be if everyone's changes but ``editor``'s had been made.

    All events happen as they did, and each month keeps the figure that the
    latest event by anyone else gave it, if one changed it.  A row exists if it
    did after the latest event by anyone else.  Where there is none, the stored
    row or figure counts.
    """
    effects = edit_effects(plan, edits)
    others = effects.where(~F.col("EDITOR").eqNullSafe(F.lit(editor)))
    when = F.struct(F.lit(True).alias("EDITED"), "EDITED_AT", "EDIT_ID")
    stored_when = F.struct(F.lit(False).alias("EDITED"), F.lit(None).cast("timestamp").alias("EDITED_AT"), F.lit(None).cast("bigint").alias("EDIT_ID"))
    figures = [F.when(~F.col(m).eqNullSafe(F.col(f"OLD_{m}")), F.struct(when.alias("AT"), F.col(m).alias("V"))).alias(m) for m in MONTHS]
    exists = F.col("OP") != "delete"
    changes = others.select(*PLAN_KEYS, F.struct(when.alias("AT"), exists.alias("V")).alias("_EXISTS"), *figures)
    stored = normalize_keys(plan).select(
        *PLAN_KEYS, F.struct(stored_when.alias("AT"), F.lit(True).alias("V")).alias("_EXISTS"),
        *[F.struct(stored_when.alias("AT"), F.col(m).alias("V")).alias(m) for m in MONTHS],
    )
    latest = stored.unionByName(changes).groupBy(*PLAN_KEYS).agg(*[F.max(c).alias(c) for c in ["_EXISTS", *MONTHS]])
    return latest.where("_EXISTS.V").select(*PLAN_KEYS, *[F.col(f"{m}.V").alias(m) for m in MONTHS])
