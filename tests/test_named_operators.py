"""CSV files on disk, the checked append, table edits and the row helpers."""

import csv
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planforge.functions import to_number
from planforge.operators import changes, rows
from planforge.operators.keys import DuplicateKeyError
from planforge.schema import PLAN_COLUMNS, PLAN_SCHEMA
from planforge.sources.csv_files import read_csv_files


def plan(spark, rows_):
    return spark.createDataFrame([(*r, *[None] * (16 - len(r))) for r in rows_], PLAN_SCHEMA)


def test_csv_files_are_read_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    long = 'a "quoted", cell\r\nover lines ' * 5_000
    # Made-up files: byte-order mark, padded and reordered header, line ends of both kinds, a column more.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff Size ,NAME\r\n")
        csv.writer(f).writerows([["1", long], ["", " b "], ["", " b "]])
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('name,extra,size\nname,,size\n"",x,3\nc\n"d\r\ne",,4\n')
    open(os.path.join(folder, "empty.csv"), "w").close()
    got = [tuple(r) for r in read_csv_files(spark, folder, ["NAME", "SIZE"]).collect()]
    assert sorted(got, key=str) == sorted(
        [(long, "1"), (" b ", None), (" b ", None), ("name", "size"), (None, "3"), ("c", None), ("d\r\ne", "4")], key=str)


def test_csv_files_without_a_wanted_column_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("name\nx\n")
    with pytest.raises(Exception, match="must be in the header once"):
        read_csv_files(spark, folder, ["NAME", "SIZE"]).collect()


def test_append_checked(spark):
    table = plan(spark, [("F", 2026, "P1", "Units")])
    ok = changes.append_checked(table, plan(spark, [("F", 2026, "P2", "Units")]).toDF(
        *[" " + c.lower() for c in PLAN_COLUMNS]))
    assert ok.count() == 2
    with pytest.raises(DuplicateKeyError) as err:
        changes.append_checked(table, plan(spark, [("F", 2026, "P1 ", "Units")]))
    assert err.value.rows.count() == 2
    with pytest.raises(changes.ColumnMismatchError):
        changes.append_checked(table, plan(spark, [("F", 2026, "P9", "Units")]).drop("DEC"))


def test_apply_edits_and_insert_row(spark):
    table = plan(spark, [("F", 2026, "P1", "Units", Decimal(1)), ("F", 2026, "P2", "Units", Decimal(2))])
    edits = plan(spark, [("F", 2026, "P1", "Units", Decimal(5)), ("F", 2026, "P2", "Units"),
                         ("F", 2026, "P3", "Units", Decimal(3))]).withColumn(
        "OP", F.element_at(F.array(F.lit("update"), F.lit("delete"), F.lit("insert")),
                           F.substring("PRODUCT", 2, 1).cast("int")))
    out = {r.PRODUCT: r.JAN for r in changes.apply_edits(table, edits).collect()}
    assert out == {"P1": Decimal("5.0000"), "P3": Decimal("3.0000")}
    result, refused = changes.insert_row(spark, table, {"FORECAST": "F", "YEAR": 2026, "PRODUCT": "P1",
                                                        "METRIC": "Units", "JAN": Decimal(7)})
    assert result.count() == 2 and [r.REASON for r in refused.collect()] == ["key_exists"]


def test_row_helpers_and_to_number(spark):
    table = plan(spark, [("F", 2026, "P1", "Units"), ("F", None, "P2", "Units"), ("F", 2025, "P3", "Units")])
    assert rows.lookup_by_key(table, forecast="F", year=2026).count() == 1
    assert [r.YEAR for r in rows.sort_by_year(table).collect()] == [2025, 2026, None]
    assert rows.preview_rows(table, 2, ["PRODUCT"]).count() == 2
    assert rows.key_conflicts(table, plan(spark, [("F", None, "P2", "Units")])).count() == 1
    assert "_PK" in rows.composite_key(table).columns
    df = spark.createDataFrame([(v,) for v in ["2006", "2006.0", "2006.5", "NaN", "12d", " 7 "]], "v string")
    assert [r[0] for r in df.select(to_number("v")).collect()] == [2006, 2006, None, None, None, 7]
