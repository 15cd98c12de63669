"""Edit events of the plan as a stream: de-duplication, hourly activity and
continuous upserts into the plan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planforge.operators import edits
from planforge.operators.keys import key_match, normalize_keys
from planforge.plans.plan_jobs import stored_plan
from planforge.schema import MONTHS, PLAN_COLUMNS, PLAN_KEYS
from planforge.session import run_dir
from planforge.sources.store import TableStore
from planforge.streaming.buckets import BUCKET, bucket_count, bucket_of_key
from planforge.streaming.buckets import create as create_buckets
from planforge.streaming.buckets import grow as grow_buckets
from planforge.streaming.buckets import read as read_buckets
from planforge.streaming.buckets import write as write_buckets
from planforge.streaming.source import run_until_caught_up, stream_table

AVAILABLE_NOW = {"availableNow": True}
EVENT_COLUMNS = ["EDIT_ID", "EDITED_AT", "RECEIVED_AT", "EDITOR", "OP", *PLAN_COLUMNS]


# -- de-duplication ----------------------------------------------------------
def start_dedup(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each EDIT_ID on once, appending new events to the Parquet table at ``path``.

    The set of seen ids is streaming state kept in the checkpoint, so a copy
    arriving in a later batch or after a restart is dropped however late.
    The file sink commits each batch through its own log: a replayed batch
    is not appended twice.  The seen-id state grows with the number of
    distinct events; a RocksDB state store keeps it off the JVM heap.
    """
    return (
        events.dropDuplicates(["EDIT_ID"]).select(*EVENT_COLUMNS)
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(path)
    )


def plan_edit_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``plan_edits`` through de-duplication; return the clean event table."""
    root = run_dir(spark, "plan_edit_stream_dedup")
    q = start_dedup(stream_table(spark, f"{data_dir}/plan_edits.parquet"), f"{root}/clean_edits",
                    f"{root}/_checkpoints/dedup")
    run_until_caught_up(q)
    return spark.read.parquet(f"{root}/clean_edits").select(*EVENT_COLUMNS)


# -- hourly activity ----------------------------------------------------------
def start_activity(events: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None,
                   table: str = "edit_activity") -> StreamingQuery:
    """Edits and distinct editors per hour of edit time.

    Events are de-duplicated on EDIT_ID first (streaming state), then counted
    per one-hour window of EDITED_AT.  No watermark: a late event reopens its
    hour however late it arrives, and the hours it changes are upserted into
    table ``table`` after each micro-batch.  The editor set of an hour is
    bounded by the number of planners.
    """
    counts = (
        events.dropDuplicates(["EDIT_ID"])
        .groupBy(F.window("EDITED_AT", "1 hour").alias("W"))
        .agg(F.count(F.lit(1)).alias("EDITS"), F.size(F.collect_set("EDITOR")).cast("bigint").alias("EDITORS"))
        .select(F.col("W.start").alias("WINDOW_START"), "EDITS", "EDITORS")
    )

    def upsert(batch: DataFrame, epoch: int) -> None:
        if store.exists(table):
            kept = key_match(store.read(table), batch, ["WINDOW_START"], "left_anti")
            store.replace(table, kept.unionByName(batch))
        else:
            store.replace(table, batch)

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def plan_edit_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, run_dir(spark, "plan_edit_activity_windows"))
    q = start_activity(stream_table(spark, f"{data_dir}/plan_edits.parquet"), store,
                       store.path("_checkpoints/activity"))
    run_until_caught_up(q)
    return store.read("edit_activity").select("WINDOW_START", "EDITS", "EDITORS")


# -- continuous upsert ----------------------------------------------------------
STATE = "plan_state"
QUARANTINE = "quarantined_edits"
_VERSION = ["_P", "EDITED_AT", "EDIT_ID", "OP"]


def _reduce(rows: DataFrame) -> DataFrame:
    """One row per key: the highest version (stored rows rank below events)."""
    last = F.max(F.struct(*_VERSION, *MONTHS)).alias("_L")
    return rows.groupBy(*PLAN_KEYS).agg(last).select(
        *PLAN_KEYS, *[F.col(f"_L.{c}").alias(c) for c in [*_VERSION, *MONTHS]]
    )


def init_plan_state(store: TableStore, plan: DataFrame, buckets: int | None = None) -> None:
    """Write the starting plan into the keyed state table, partitioned by key
    bucket; by default the plan's size decides how many buckets there are.

    The state keeps, per normalised key, the version (event time and id) of
    the event that last set it, and keeps deleted keys as tombstones, so an
    older event arriving late never overrides a newer one.
    """
    rows = normalize_keys(plan.select(*PLAN_COLUMNS)).select(
        *PLAN_KEYS, F.lit(0).alias("_P"), F.lit(None).cast("timestamp").alias("EDITED_AT"),
        F.lit(None).cast("bigint").alias("EDIT_ID"), F.lit(None).cast("string").alias("OP"),
        *MONTHS,
    )
    create_buckets(store, STATE, _reduce(rows), buckets)


def latest_events(batch: DataFrame) -> DataFrame:
    """The latest valid event of each key in ``batch``, as a row of the state table."""
    return _reduce(edits.valid_events(batch).select(
        *PLAN_KEYS, F.lit(1).alias("_P"), "EDITED_AT", "EDIT_ID", "OP", *MONTHS
    ))


def touched_buckets(store: TableStore, latest: DataFrame) -> list[int]:
    """Numbers of the state table's buckets that hold the keys of ``latest``."""
    return [r[0] for r in latest.select(bucket_of_key(bucket_count(store, STATE))).distinct().collect()]


def rows_in_touched_buckets(store: TableStore, latest: DataFrame) -> DataFrame:
    return read_buckets(store, STATE).where(F.col(BUCKET).isin(touched_buckets(store, latest)))


def upsert_batch(store: TableStore, batch: DataFrame, epoch: int) -> None:
    """Apply one micro-batch of edit events to the state table.

    Invalid events go to the quarantine table (partition ``EPOCH``).  Valid
    events are reduced to the latest per key and merged with the state
    rows of the key buckets they touch; only those bucket partitions are
    rewritten, each swapped in whole.  The merge keeps the highest version
    per key, so replaying a batch after a stop gives the same state.
    """
    store.replace_partitions(
        QUARANTINE, edits.invalid_events(batch).withColumn("EPOCH", F.lit(epoch)), "EPOCH"
    )
    latest = latest_events(batch).persist()
    bucket = bucket_of_key(bucket_count(store, STATE))
    touched = touched_buckets(store, latest)
    if touched:
        current = read_buckets(store, STATE).where(F.col(BUCKET).isin(touched))
        merged = _reduce(current.select(*latest.columns).unionByName(latest))
        write_buckets(store, STATE, merged.withColumn(BUCKET, bucket))
        grow_buckets(store, STATE, touched)
    latest.unpersist()


def start_upsert(events: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply a stream of edit events to the state table, batch by batch."""
    return (
        events.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: upsert_batch(store, batch, epoch))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def current_plan(store: TableStore) -> DataFrame:
    """The plan as the state table holds it: live keys only."""
    state = read_buckets(store, STATE)
    return state.where(~F.col("OP").eqNullSafe(F.lit("delete"))).select(*PLAN_COLUMNS)


def plan_edit_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``plan_edits`` into a state table started from ``forecast_plan``."""
    store = TableStore(spark, run_dir(spark, "plan_edit_stream_upsert"))
    init_plan_state(store, stored_plan(spark, data_dir))
    q = start_upsert(stream_table(spark, f"{data_dir}/plan_edits.parquet"), store,
                     store.path("_checkpoints/upsert"))
    run_until_caught_up(q)
    return current_plan(store)
