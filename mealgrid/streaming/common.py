"""Shared pieces of the streaming jobs.

Pattern: a file stream is deduplicated by id with Spark's state store (no watermark, so
late rows are never dropped; the RocksDB provider keeps large id sets on disk), and each
micro-batch writes its additive increments to ``<out>/increments/batch_id=<n>`` with
overwrite.  A batch replayed after a failure rewrites the same folder, so nothing is
lost or counted twice; the final table folds all increments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mealgrid.sources.schemas import DDL

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``<source_dir>/<name>.parquet`` (a file or a folder of files)
    with the table's declared schema."""
    reader = spark.readStream.schema(DDL[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A one-character class makes the path a glob, which a stream source accepts for
    # a single file as well as for a folder of files.
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


def run_increments(
    stream: DataFrame,
    out_dir: str,
    name: str,
    to_increment: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
    every: str = "1 minute",
):
    """Run ``stream`` writing ``to_increment(batch)`` per micro-batch, idempotently:
    until the available input is done, or continuously with a trigger ``every``."""
    target = f"{out_dir}/{name}/increments"

    def write(batch: DataFrame, batch_id: int) -> None:
        to_increment(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/{name}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_increments(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """All increments written so far; no rows before the first one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{name}/increments")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path.toString()).drop("batch_id")
