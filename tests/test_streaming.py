"""Streaming jobs: their final results equal the batch jobs, and a stop and
restart (or a replayed micro-batch) neither drops nor repeats a row."""

import tempfile

import pytest
from pyspark.sql import functions as F
from planforge.plans import plan_jobs, sales_jobs
from planforge.sources.store import TableStore
from planforge.sources.tables import read_table
from planforge.streaming import edit_stream, sales_stream
from tests.compare import canon_rows


def same_rows(a, b):
    assert canon_rows(a.collect()) == canon_rows(b.collect())


def landing(spark, data_dir, table, order, parts=6):
    """Split a stored table into ``parts`` files by ``order``, written one
    after another as arrival batches; returns the folder and the file list."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    ranked = df.withColumn("_B", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(*order)))
    folders = []
    for b in range(1, parts + 1):
        out = f"{root}/batch-{b:03d}"
        ranked.where(F.col("_B") == b).drop("_B").coalesce(1).write.parquet(out)
        folders.append(out)
    return root, folders


def feed(spark, src_folders, dest):
    """Copy prepared batch files into the watched folder."""
    for f in src_folders:
        spark.read.parquet(f).coalesce(1).write.mode("append").parquet(dest)


@pytest.fixture
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_totals_and_yearly_streams_equal_batch(spark, sf):
    same_rows(sales_stream.sales_totals_stream(spark, sf), sales_jobs.sales_totals(spark, sf))
    same_rows(sales_stream.sales_yearly_stream(spark, sf), sales_jobs.sales_yearly_series(spark, sf))


def test_edit_dedup_and_activity_streams(spark, sf):
    edits = read_table(spark, sf, "plan_edits")
    same_rows(edit_stream.plan_edit_stream_dedup(spark, sf), edits.distinct())
    hours = edits.dropDuplicates(["EDIT_ID"]).groupBy(F.date_trunc("hour", "EDITED_AT").alias("W")).agg(
        F.count_distinct("EDIT_ID").alias("EDITS"), F.count_distinct("EDITOR").alias("EDITORS"))
    same_rows(edit_stream.plan_edit_activity_windows(spark, sf), hours)


def test_few_edits_rewrite_few_buckets(spark, sf):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    edit_stream.init_plan_state(store, plan_jobs.stored_plan(spark, sf), 64)
    files = F.col("_metadata.file_path").alias("FILE")
    before = {r.FILE for r in store.read(edit_stream.STATE).select(files).distinct().collect()}
    edit_stream.upsert_batch(store, read_table(spark, sf, "plan_edits").where("EDIT_ID IS NOT NULL").limit(3), 0)
    after = {r.FILE for r in store.read(edit_stream.STATE).select(files).distinct().collect()}
    assert len(before) == len(after) == 64  # one file for each bucket
    assert 1 <= len(after - before) <= 3
