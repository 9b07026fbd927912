"""Streaming hourly invoiced revenue per restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from mealgrid.session import work_dir
from mealgrid.sources.tables import Tables
from mealgrid.streaming.common import read_increments, read_stream, run_increments, use_rocksdb_state

INCREMENT = "window_start timestamp_ntz, restaurant_id bigint, invoice_count bigint, revenue decimal(38,2)"


def start_hourly_revenue(
    spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, every: str = "1 minute"
) -> StreamingQuery:
    """Start the hourly revenue stream writing increments under ``out_dir``.

    Event time is the invoice time; payments without an invoice are ignored; replayed
    payments and repeated invoice ids count once (state-store deduplication without a
    watermark, so an invoice is never dropped for being late).  Each batch joins the
    static order table and adds per (hour, restaurant) increments."""
    use_rocksdb_state(spark)
    invoices = (
        read_stream(spark, source_dir, "payment")
        .filter(F.col("invoice").isNotNull())
        .select(
            F.col("invoice.id").alias("invoice_id"),
            F.col("invoice.order_id").alias("order_id"),
            F.col("invoice.invoiced_at").alias("invoiced_at"),
            F.col("invoice.amount").alias("amount"),
        )
        .dropDuplicates(["invoice_id"])
    )
    orders = Tables.read(spark, source_dir).food_order.select(F.col("id").alias("order_id"), "restaurant_id")

    def increment(batch: DataFrame) -> DataFrame:
        return (
            batch.join(orders, "order_id")
            .groupBy(F.date_trunc("hour", "invoiced_at").cast("timestamp_ntz").alias("window_start"), "restaurant_id")
            .agg(F.count("*").alias("invoice_count"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))
        )

    return run_increments(invoices, out_dir.rstrip("/"), "invoices", increment, available_now, every)


def read_hourly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly table so far: increments folded per (window_start, restaurant)."""
    return (
        read_increments(spark, out_dir.rstrip("/"), "invoices", INCREMENT)
        .groupBy("window_start", "restaurant_id")
        .agg(F.sum("invoice_count").cast("bigint").alias("invoice_count"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    )


def stream_hourly_revenue(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Process all available payments, then write and return the hourly revenue table
    (one row per window_start and restaurant).  Calling again with the same
    ``out_dir`` resumes from the recorded progress."""
    out = (out_dir or work_dir(spark, "hourly_revenue")).rstrip("/")
    start_hourly_revenue(spark, source_dir, out).awaitTermination()
    read_hourly_revenue(spark, out).write.mode("overwrite").parquet(f"{out}/hourly_table")
    return spark.read.parquet(f"{out}/hourly_table")


# Reference SQL (DuckDB dialect) for the final hourly table over the same files.

STREAM_HOURLY_REVENUE_SQL = """
WITH inv AS (SELECT DISTINCT ON (invoice.id) invoice FROM payment WHERE invoice IS NOT NULL)
SELECT date_trunc('hour', inv.invoice.invoiced_at) AS window_start, o.restaurant_id,
       count(*)::BIGINT AS invoice_count, sum(inv.invoice.amount)::DECIMAL(18,2) AS revenue
FROM inv JOIN food_order o ON o.id = inv.invoice.order_id
GROUP BY 1, 2
"""
