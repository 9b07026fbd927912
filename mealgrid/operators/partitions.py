"""Dealing out rows by key, in tasks that stay small on large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task gets at most, apart from those of a hot key.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, keys: list[str], rows: int | None) -> DataFrame:
    """``df`` hash-partitioned by ``keys``, in tasks of about ``ROWS_PER_TASK`` rows at most.

    Adaptive execution merges partitions by their compressed size, down to a task for each core.
    Sorts and joins hold the rows at full length, many times that size, so with more rows than
    the cores take in one go the number of partitions is set by ``rows``, an upper bound.
    """
    tasks = -(-(rows or 0) // ROWS_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # With fewer partitions than this, a join would deal both of its sides out again.
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, least), *keys)
