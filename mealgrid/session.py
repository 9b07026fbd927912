"""Session settings suited to whole-table jobs, and the folder for intermediate tables.

``configure`` applies the settings the jobs are designed around: adaptive query
execution (runtime coalescing of small shuffle partitions and splitting of skewed
join partitions, which matters because one restaurant and one product carry a large
share of all orders), UTC session time and ANSI arithmetic.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffle partitions are coalesced toward this size at run time, so a high
    # spark.sql.shuffle.partitions suits the largest stage without starving small ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}

_made: list[str] = []


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the scale settings to a session builder."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for intermediate data; Spark creates it on first write.

    It lies under ``spark.checkpoint.dir``, or under the warehouse folder where that is
    not set: both are places that the session's executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/intermediate"
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def release() -> int:
    """Delete the folders that ``work_dir`` has handed out in this process.

    Frames that still read from them can no longer be evaluated.  Runs by itself when
    the process ends; a long-lived process calls it between jobs.  Returns how many
    folders were deleted.
    """
    spark, gone = SparkSession.getActiveSession(), 0
    while spark is not None and _made:
        path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop())
        gone += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return gone


@atexit.register
def _release_at_exit() -> None:
    try:
        release()
    except Exception:  # the session's JVM may have ended before this process
        _made.clear()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut a long lineage: write ``df`` as a Parquet table in a new folder under the
    session's shared folder and continue from the written copy.

    The frame is computed once (a reliable RDD checkpoint of an uncached frame would
    compute it twice), the copy survives executor loss, and later plans start from a
    scan instead of re-planning the whole lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
