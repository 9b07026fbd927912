"""Streaming daily feedback digest per restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from mealgrid.functions.money import mean
from mealgrid.session import work_dir
from mealgrid.sources.tables import Tables
from mealgrid.streaming.common import read_increments, read_stream, run_increments, use_rocksdb_state

INCREMENT = "restaurant_id bigint, day date, feedback bigint, reported bigint, rating_sum bigint, rating_n bigint"


def start_feedback_digest(
    spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, every: str = "1 minute"
) -> StreamingQuery:
    """Start the feedback digest stream writing increments under ``out_dir``.

    Replayed feedback ids count once; feedback of unknown orders is absent; late
    feedback is never dropped.  Increments carry counts and rating sums, which fold
    exactly into means."""
    use_rocksdb_state(spark)
    fb = read_stream(spark, source_dir, "feedback").dropDuplicates(["id"])
    orders = Tables.read(spark, source_dir).food_order.select(F.col("id").alias("order_id"), "restaurant_id")

    def increment(batch: DataFrame) -> DataFrame:
        valid = F.when(F.col("rating").between(1, 10), F.col("rating"))
        return (
            batch.join(orders, "order_id")
            .groupBy("restaurant_id", F.to_date("created_at").alias("day"))
            .agg(
                F.count("*").alias("feedback"),
                F.count_if(F.upper(F.trim("status")) == "REPORTED").alias("reported"),
                F.sum(valid).cast("bigint").alias("rating_sum"),
                F.count(valid).alias("rating_n"),
            )
        )

    return run_increments(fb, out_dir.rstrip("/"), "feedback", increment, available_now, every)


def read_feedback_digest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The digest so far: per (restaurant, day) counts, reported items (status trimmed and
    upper-cased), and the mean of ratings within 1-10 rounded half up to cents."""
    agg = read_increments(spark, out_dir.rstrip("/"), "feedback", INCREMENT).groupBy("restaurant_id", "day").agg(
        F.sum("feedback").alias("feedback"),
        F.sum("reported").alias("reported"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
    )
    return agg.select(
        "restaurant_id",
        "day",
        F.col("feedback").cast("bigint"),
        F.col("reported").cast("bigint"),
        mean(F.col("rating_sum"), F.col("rating_n")).alias("avg_rating"),
    )


def stream_feedback_digest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Process all available feedback, then write and return the daily digest table.
    Calling again with the same ``out_dir`` resumes from the recorded progress."""
    out = (out_dir or work_dir(spark, "feedback_digest")).rstrip("/")
    start_feedback_digest(spark, source_dir, out).awaitTermination()
    read_feedback_digest(spark, out).write.mode("overwrite").parquet(f"{out}/digest_table")
    return spark.read.parquet(f"{out}/digest_table")


# Reference SQL (DuckDB dialect) for the final digest over the same files.

STREAM_FEEDBACK_DIGEST_SQL = """
WITH fb AS (SELECT DISTINCT ON (id) * FROM feedback)
SELECT o.restaurant_id, fb.created_at::DATE AS day, count(*)::BIGINT AS feedback,
       count(*) FILTER (WHERE upper(trim(fb.status)) = 'REPORTED')::BIGINT AS reported,
       round(sum(CASE WHEN fb.rating BETWEEN 1 AND 10 THEN fb.rating END)::DECIMAL(38,10)
             / nullif(count(CASE WHEN fb.rating BETWEEN 1 AND 10 THEN 1 END), 0), 2)::DECIMAL(10,2) AS avg_rating
FROM fb JOIN food_order o ON o.id = fb.order_id
GROUP BY 1, 2
"""
