"""Plan totals kept by a stream of edits: late events, deletions, restarts and batches that are run again."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from planforge.plans import plan_sql
from planforge.schema import MONTHS, PLAN_SCHEMA
from planforge.sources.store import TableStore
from planforge.streaming import totals_stream
from tests.compare import assert_same, duck

EVENT = "EDIT_ID long, EDITED_AT timestamp, OP string, FORECAST string, YEAR int, PRODUCT string, METRIC string, " + ", ".join(
    f"{m} decimal(18,4)" for m in MONTHS
)


def test_stored_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_same(totals_stream.plan_totals_stream(spark, data_dir), duck(data_dir), plan_sql.PLAN_TOTALS_AFTER_EDITS_SQL)


def figures(january):
    return [None if january is None else Decimal(january), *[None] * 11]


def event(edit_id, hour, op, product, january=None, metric="Units"):
    return (edit_id, dt.datetime(2026, 1, 1, hour), op, "F", 2026, product, metric, *figures(january))


def totals(store):
    return {(r.FORECAST, r.METRIC): (r.PLAN_ROWS, r.JAN) for r in store.read(totals_stream.TOTALS).collect()}


def test_a_batch_run_again_counts_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    totals_stream.init_totals(store, spark.createDataFrame([("F", 2026, "A", "Units", *figures(10))], PLAN_SCHEMA))
    added = spark.createDataFrame([("F", 2026, "Units", 1, *figures(2))], totals_stream.CORRECTION)
    for epoch, january in ((0, 12), (0, 12), (1, 14), (1, 14)):
        totals_stream.apply_corrections(store, added, epoch)
        assert totals(store) == {("F", "Units"): (epoch + 2, january)}


def test_a_batch_whose_events_are_in_the_state_counts_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    totals_stream.init_totals(store, spark.createDataFrame([("F", 2026, "A", "Units", *figures(10))], PLAN_SCHEMA))
    batch = spark.createDataFrame([event(1, 9, "update", "A", 20), event(2, 9, "insert", "B", 3)], EVENT)
    for _ in range(2):
        totals_stream.update_totals(store, batch, 0)
        assert totals(store) == {("F", "Units"): (2, 23)}


def test_a_repeated_key_stops_the_job(spark):
    plan = spark.createDataFrame([("F", 2026, "A", "Units", *figures(10))] * 2, PLAN_SCHEMA)
    with pytest.raises(Exception, match="PLANFORGE_DUPLICATE_KEY"):
        totals_stream.init_totals(TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), plan)
