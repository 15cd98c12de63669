"""CSV files read in small byte ranges, compared with Python's csv module."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from planforge.sources.csv_files import read_csv_files

# Made-up cells: quotes, commas and line breaks of all kinds.
CELLS = ["", "plain", " outer ", 'say "hi"', "a,b", "two\nlines", "two\r\nlines", "\n", '"', '""\n"', "é" * 40, "x" * 900 + "\n" + "y" * 900, "N/A", "tab\t"]


@pytest.fixture
def small_ranges(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def written(path, rows, line_end, header=("A", "B", "C")):
    text = io.StringIO()
    csv.writer(text, lineterminator=line_end).writerows([header, *rows])
    path.write_text("﻿" + text.getvalue(), encoding="utf-8", newline="")
    with open(path, encoding="utf-8-sig", newline="") as f:
        return list(csv.reader(f))[1:]


def test_quoted_line_breaks_across_byte_ranges(spark, small_ranges, tmp_path):
    rng = random.Random(9)
    expected = []
    for number, (line_end, header) in enumerate([("\n", ["A", "B", "C", "D"]), ("\r\n", [" a", "b", "c ", "D"])]):
        rows = [[rng.choice(CELLS) for _ in range(3)] + [f"{number}-{i}"] for i in range(80)]
        expected += written(tmp_path / f"{number}.csv", rows, line_end, header)
    found = read_csv_files(spark, str(tmp_path), ["D", "A", "C"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((r[3], r[0] or None, r[2] or None) for r in expected), key=str)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10


def test_one_record_over_many_ranges_and_a_wide_header(spark, small_ranges, tmp_path):
    names = [f"C{i}" for i in range(400)]
    rows = [[str(i) for i in range(400)], ["line\n" * 2000] + [""] * 398 + ["end"]]
    assert written(tmp_path / "wide.csv", rows, "\n", names) == rows
    found = read_csv_files(spark, str(tmp_path), ["C0", "C399", "C7"]).orderBy(F.length("C0"))
    assert [tuple(r) for r in found.collect()] == [("0", "399", "7"), ("line\n" * 2000, "end", None)]


def test_short_rows_empty_lines_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\nA,B\r\n\r\n1\r\n"2",x,more\r\n3,')
    (tmp_path / "b.csv").write_text("")
    (tmp_path / "c.csv").write_text("b,a")
    assert sorted(map(tuple, read_csv_files(spark, str(tmp_path), ["A", "B"]).collect())) == [("1", None), ("2", "x"), ("3", None)]


def test_records_within_their_ranges_are_read_in_one_scan_without_a_shuffle(spark, small_ranges, tmp_path):
    for number in range(2):
        written(tmp_path / f"{number}.csv", [[str(i), "", "x" * 50] for i in range(100)], "\n")
    found = read_csv_files(spark, str(tmp_path), ["C", "A"])
    assert len(found.collect()) == 200
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan text") == 1
    assert "Exchange hashpartitioning" not in final and "SortMergeJoin" not in final


def test_a_header_over_several_lines_and_repeated_records(spark, small_ranges, tmp_path):
    # Made-up file: an empty line, a header cell with a line break, and records that come twice.
    (tmp_path / "a.csv").write_text('﻿\r\nB,"Net\nprice"," a"\r\n' + 'x,1,"N/A"\r\n,2,\r\n' * 2 + '"open,3', encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text('"A",b\n\n' + "7,8\n" * 600)
    found = read_csv_files(spark, str(tmp_path), ["A", "B"])
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == sorted([("N/A", "x")] * 2 + [(None, None)] * 2 + [(None, '"open')] + [("7", "8")] * 600, key=str)
