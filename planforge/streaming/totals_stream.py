"""Monthly plan totals kept current while edits add, change and delete rows.

The keyed state table holds every plan row with the event that last set it.  An
event that changes a row gives two corrections: the old row taken off the totals
and the new one added.  A micro-batch reads and rewrites only the key buckets
that its events touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planforge.operators.keys import DUPLICATE_KEY_MESSAGE, fail_if, normalize_keys, same_key
from planforge.plans.plan_jobs import stored_plan
from planforge.schema import MONTHS, PLAN_COLUMNS, PLAN_KEYS
from planforge.session import run_dir
from planforge.sources.store import TableStore
from planforge.streaming.edit_stream import current_plan, init_plan_state, latest_events, rows_in_touched_buckets, upsert_batch
from planforge.streaming.source import run_until_caught_up, stream_table

AVAILABLE_NOW = {"availableNow": True}
TOTALS_OF = ["FORECAST", "YEAR", "METRIC"]
TOTALS, CORRECTIONS = "plan_totals", "plan_corrections"
_MONTHS = ", ".join(f"{m} decimal(18,4)" for m in MONTHS)
CORRECTION = f"FORECAST string, YEAR int, METRIC string, SIGN int, {_MONTHS}"


def corrections_of(store: TableStore, batch: DataFrame) -> DataFrame:
    """What one micro-batch of events changes in the state table: old rows with SIGN -1, new ones with 1."""
    latest = latest_events(batch)
    states = rows_in_touched_buckets(store, latest)
    before = states.select(*[F.col(c).alias(f"_R_{c}") for c in latest.columns])
    both = latest.join(before, same_key(latest, before, PLAN_KEYS, [f"_R_{k}" for k in PLAN_KEYS]), "left")

    def row(side: str, sign: int):
        live = F.col(f"{side}_P").isNotNull() & ~F.col(f"{side}OP").eqNullSafe("delete")
        return F.when(live, F.struct(F.lit(sign).alias("SIGN"), *[F.col(f"{side}{m}").alias(m) for m in MONTHS]))

    version = lambda side: F.struct(*[F.col(f"{side}{c}").alias(c) for c in ("_P", "EDITED_AT", "EDIT_ID")])
    changed = both.where(F.col("_R__P").isNull() | (version("") > version("_R_")))
    return changed.select(*TOTALS_OF, F.inline(F.array_compact(F.array(row("_R_", -1), row("", 1)))))


def _summed(corrections: DataFrame) -> DataFrame:
    """PLAN_ROWS and, for each month, the sum of its figures and (``_N_``) their number."""
    sign = F.col("SIGN")
    return corrections.groupBy(*TOTALS_OF).agg(
        F.sum(sign).alias("PLAN_ROWS"),
        *[F.sum(F.when(sign < 0, -F.col(m)).otherwise(F.col(m))).cast("decimal(28,4)").alias(m) for m in MONTHS],
        *[F.coalesce(F.sum(F.when(F.col(m).isNotNull(), sign)), F.lit(0)).alias(f"_N_{m}") for m in MONTHS],
    )


def _after(epoch: int) -> str:
    """The table with the totals after micro-batch ``epoch``.  Two take turns, so a batch that
    is run again after a stop starts from the totals before it and counts no event twice."""
    return f"{TOTALS}_{'odd' if epoch % 2 else 'even'}"


def _publish(store: TableStore, totals: DataFrame) -> None:
    months = [F.when(F.col(f"_N_{m}") > 0, F.col(m)).alias(m) for m in MONTHS]
    store.replace(TOTALS, totals.select(*TOTALS_OF, "PLAN_ROWS", *months))


def init_totals(store: TableStore, plan: DataFrame) -> None:
    """Write the starting plan into the state table and publish its totals.  A repeated key stops the job."""
    once = normalize_keys(plan.select(*PLAN_COLUMNS)).groupBy(*PLAN_KEYS).agg(
        F.count("*").alias("_ROWS"), *[F.max(m).alias(m) for m in MONTHS]
    )
    init_plan_state(store, once.where(fail_if(F.col("_ROWS") > 1, f"{DUPLICATE_KEY_MESSAGE}: the plan repeats a key")))
    store.replace(CORRECTIONS, store.spark.createDataFrame([], f"{CORRECTION}, EPOCH bigint"))
    _publish(store, store.replace(_after(-1), _summed(current_plan(store).withColumn("SIGN", F.lit(1)))))


def apply_corrections(store: TableStore, corrections: DataFrame, epoch: int) -> None:
    """Add one micro-batch's corrections to the totals before it and publish the result."""
    both = store.read(_after(epoch - 1)).unionByName(_summed(corrections))
    counts = ["PLAN_ROWS", *[f"_N_{m}" for m in MONTHS]]
    totals = both.groupBy(*TOTALS_OF).agg(
        *[F.sum(c).alias(c) for c in counts], *[F.sum(m).cast("decimal(28,4)").alias(m) for m in MONTHS]
    )
    _publish(store, store.replace(_after(epoch), totals.where("PLAN_ROWS > 0").select(*both.columns)))


def update_totals(store: TableStore, batch: DataFrame, epoch: int) -> None:
    """Apply one micro-batch of events to the totals and the state table.

    Its corrections are kept before the state changes: a batch that is run
    again after a stop may find its own events in the state already.
    """
    if store.read(CORRECTIONS).where(F.col("EPOCH") == epoch).isEmpty():
        store.replace(CORRECTIONS, corrections_of(store, batch).withColumn("EPOCH", F.lit(epoch).cast("bigint")))
    apply_corrections(store, store.read(CORRECTIONS), epoch)
    upsert_batch(store, batch, epoch)


def start_totals(events: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep table ``plan_totals`` current over a stream of edit events, from the plan given to ``init_totals``."""
    return (
        events.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: update_totals(store, batch, epoch)).trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def plan_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``plan_edits`` over the totals of ``forecast_plan``; return the published totals."""
    store = TableStore(spark, run_dir(spark, "plan_totals_stream"))
    init_totals(store, stored_plan(spark, data_dir))
    run_until_caught_up(start_totals(stream_table(spark, f"{data_dir}/plan_edits.parquet"), store, store.path("_checkpoints/totals")))
    return store.read(TOTALS).select(*TOTALS_OF, "PLAN_ROWS", *MONTHS)
