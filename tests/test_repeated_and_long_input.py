"""Long CSV cells, keys that repeat once normalised, stopped swaps and new rows, on made-up input."""

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from planforge.operators import changes, diff
from planforge.operators.anomaly import edit_anomaly_scores
from planforge.operators.forecasting import next_year_draft
from planforge.schema import MONTHS, PLAN_SCHEMA
from planforge.sources.store import TableStore


def plan(spark, *rows):
    """Rows of product, year and the first two months."""
    return spark.createDataFrame([("F", y, p, "Units", *[None if v is None else Decimal(v) for v in (a, b)], *[None] * 10) for p, y, a, b in rows], PLAN_SCHEMA)


def test_rows_sharing_a_key_are_never_blended(spark):
    stored = plan(spark, ("A", 2025, 1, 9), ("A", 2025, 5, 2))
    merged = changes.merge_upsert(stored, plan(spark, ("B", 2025, 3, None))).collect()
    assert sorted((r.PRODUCT, r.JAN, r.FEB) for r in merged) == [("A", 5, 2), ("B", 3, None)]
    assert diff.has_changes(stored, plan(spark, ("A", 2025, 5, 9))).first()[0]
    assert not diff.has_changes(plan(spark, ("A", 2025, 5, None)), plan(spark, ("A", 2025, 5, None))).first()[0]


def test_draft_is_for_one_year(spark):
    found = next_year_draft(plan(spark, ("A", 2025, 10, 20), ("B", 2022, 7, None))).collect()
    assert sorted((r.PRODUCT, r.YEAR, r.BASE_YEAR, r.JAN) for r in found) == [("A", 2026, 2025, 10), ("B", 2026, 2022, 7)]


def test_only_extreme_inserts_are_flagged(spark):
    at = dt.datetime(2026, 1, 1)
    event = lambda i, op, p, v: (i, at, at, "planner_1", op, "F", 2025, p, "Units", *[Decimal(v)] * 12)
    stored = spark.createDataFrame([("F", 2025, f"P{i}", "Units", *[Decimal(100)] * 12) for i in range(60)], PLAN_SCHEMA)
    rows = [event(i, "update", f"P{i}", 100 + i % 3) for i in range(60)] + [event(100 + i, "insert", f"N{i}", 90 + i) for i in range(20)]
    schema = "EDIT_ID long, EDITED_AT timestamp, RECEIVED_AT timestamp, EDITOR string, OP string, FORECAST string, YEAR int, PRODUCT string, METRIC string, "
    events = spark.createDataFrame(rows + [event(999, "insert", "N999", 10_000_000)], schema + ", ".join(f"{m} decimal(18,4)" for m in MONTHS))
    flagged = {r.EDIT_ID for r in edit_anomaly_scores(events, stored).where("FLAGGED").collect()}
    assert flagged == {999}


def test_a_stopped_partition_swap_is_finished_and_never_returns(spark, tmp_path):
    table = lambda *parts: spark.createDataFrame([*parts], "x int, b string")
    old, new = [(1, "A"), (2, "B"), (3, "C")], [(10, "A"), (20, "B"), (30, "C"), (40, "N")]
    for stop in range(8):
        store = TableStore(spark, str(tmp_path / str(stop)))
        store.replace("t", table(*old), partition_by="b")
        moves, move = [], store._move

        def stopping(src, dst):
            if len(moves) == stop:
                raise InterruptedError
            moves.append(src)
            move(src, dst)

        store._move = stopping
        try:
            store.replace_partitions("t", table(*new), "b")
        except InterruptedError:
            pass
        again = TableStore(spark, store.root)
        assert sorted(map(tuple, again.read("t").collect())) == new
        assert [tuple(r) for r in again.replace("t", table((5, "A")), partition_by="b").collect()] == [(5, "A")]
        assert [tuple(r) for r in TableStore(spark, store.root).read("t").collect()] == [(5, "A")]
