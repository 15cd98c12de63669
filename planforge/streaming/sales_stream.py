"""Dashboard figures kept up to date while sales fact rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planforge.operators import reports
from planforge.operators.keys import key_match
from planforge.schema import TOTAL_MEASURES
from planforge.session import run_dir
from planforge.sources.store import TableStore
from planforge.streaming.source import run_until_caught_up, stream_table

AVAILABLE_NOW = {"availableNow": True}


def start_totals(sales: DataFrame, store: TableStore, checkpoint: str,
                 trigger: dict | None = None, table: str = "sales_totals") -> StreamingQuery:
    """Running NA, EU, JP and global totals over a stream of sales rows.

    The aggregation state lives in the checkpoint; after every micro-batch
    the one-row result replaces table ``table`` (an idempotent write, so a
    replayed batch publishes the same figures).
    """
    totals = reports.sales_totals(sales)

    def publish(batch: DataFrame, epoch: int) -> None:
        store.replace(table, batch)

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_yearly(sales: DataFrame, store: TableStore, checkpoint: str,
                 trigger: dict | None = None, table: str = "sales_yearly") -> StreamingQuery:
    """Running global sales per release year; after every micro-batch the
    years it changed are upserted into table ``table``."""
    yearly = reports.type_sales(sales).groupBy("YEAR").agg(F.sum("GLOBAL_SALES").alias("GLOBAL_SALES"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        if store.exists(table):
            kept = key_match(store.read(table), batch, ["YEAR"], "left_anti")
            store.replace(table, kept.unionByName(batch))
        else:
            store.replace(table, batch)

    return (
        yearly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def sales_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``game_sales`` through the running totals; return the published totals."""
    store = TableStore(spark, run_dir(spark, "sales_totals_stream"))
    q = start_totals(stream_table(spark, f"{data_dir}/game_sales.parquet"), store,
                     store.path("_checkpoints/sales_totals"))
    run_until_caught_up(q)
    return store.read("sales_totals").select(*TOTAL_MEASURES)


def sales_yearly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``game_sales`` through the yearly series; return the yearly table."""
    store = TableStore(spark, run_dir(spark, "sales_yearly_stream"))
    q = start_yearly(stream_table(spark, f"{data_dir}/game_sales.parquet"), store,
                     store.path("_checkpoints/sales_yearly"))
    run_until_caught_up(q)
    return store.read("sales_yearly").select("YEAR", "GLOBAL_SALES")
