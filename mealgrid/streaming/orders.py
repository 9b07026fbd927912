"""Streaming ingestion of orders and order lines into an order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from mealgrid.functions.orders import line_value
from mealgrid.session import work_dir
from mealgrid.streaming.common import read_increments, read_stream, run_increments, use_rocksdb_state

LINE_INCREMENT = "order_id bigint, line_count bigint, items_value decimal(38,2)"
ORDER_ROWS = "order_id bigint, restaurant_id bigint, ordered_at timestamp_ntz"


def start_order_ingest(
    spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, every: str = "1 minute"
) -> list[StreamingQuery]:
    """Start the order and order-line streams writing to ``out_dir``.

    Orders are kept whenever they arrive; replayed lines (same id) count once; each line
    batch adds (order_id, line count, value) increments."""
    out = out_dir.rstrip("/")
    use_rocksdb_state(spark)
    orders = read_stream(spark, source_dir, "food_order").select(
        F.col("id").alias("order_id"), "restaurant_id", "ordered_at"
    ).dropDuplicates(["order_id"])
    lines = read_stream(spark, source_dir, "order_item").dropDuplicates(["id"])

    def line_increment(batch: DataFrame) -> DataFrame:
        return batch.groupBy("order_id").agg(
            F.count("*").alias("line_count"), F.sum(line_value()).cast("decimal(38,2)").alias("items_value")
        )

    return [
        run_increments(orders, out, "orders", lambda b: b, available_now, every),
        run_increments(lines, out, "lines", line_increment, available_now, every),
    ]


def read_order_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order table so far: orders left-joined to their summed line increments, so
    lines of unknown orders are absent and orders without lines show 0 and 0.00."""
    out = out_dir.rstrip("/")
    order_rows = read_increments(spark, out, "orders", ORDER_ROWS)
    sums = read_increments(spark, out, "lines", LINE_INCREMENT).groupBy("order_id").agg(
        F.sum("line_count").alias("line_count"), F.sum("items_value").alias("items_value")
    )
    return order_rows.join(sums, "order_id", "left").select(
        "order_id",
        "restaurant_id",
        "ordered_at",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("items_value"), F.lit(0)).cast("decimal(18,2)").alias("items_value"),
    )


def stream_order_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Process all available orders and lines, then write and return the order table.
    Calling again with the same ``out_dir`` resumes from the recorded progress and
    gives the same table."""
    out = (out_dir or work_dir(spark, "order_ingest")).rstrip("/")
    for q in start_order_ingest(spark, source_dir, out):
        q.awaitTermination()
    read_order_table(spark, out).write.mode("overwrite").parquet(f"{out}/order_table")
    return spark.read.parquet(f"{out}/order_table")


# Reference SQL (DuckDB dialect) for the final order table over the same files.

STREAM_ORDER_INGEST_SQL = """
WITH o AS (SELECT DISTINCT ON (id) id, restaurant_id, ordered_at FROM food_order),
li AS (SELECT order_id, count(*) AS n, sum(quantity * coalesce(unit_price, 0)) AS v
       FROM (SELECT DISTINCT ON (id) * FROM order_item) GROUP BY 1)
SELECT o.id AS order_id, o.restaurant_id, o.ordered_at, coalesce(li.n, 0)::BIGINT AS line_count,
       coalesce(li.v, 0)::DECIMAL(18,2) AS items_value
FROM o LEFT JOIN li ON li.order_id = o.id
"""
