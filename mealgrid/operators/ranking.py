"""Ranking operators that keep every sort inside bounded partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.session import materialize

#: Bits that Spark's increasing ids give to the row; those above them name the partition.
ROW_BITS = 33


def range_positions(df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Number rows 1..n within each ``group`` in ``order``, in as many tasks as a shuffle has.

    Rows are partitioned by range on the group and the full order, sorted within each
    partition and written, so their places are fixed.  Each partition then needs one offset
    for every group in it: the group's rows in earlier partitions.  End ``order`` with an id:
    rows that are equal in all of it stay in one task.  ``df`` is read twice, as Spark samples
    it for the ranges; pass a written table where it is costly.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(tasks, *group, *order).sortWithinPartitions(*group, *order)
    rows = materialize(dealt.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("__row", ROW_BITS).alias("__part")
    counts = rows.groupBy(*group, part).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, "__part"]
    shifts = counts.select(
        *[F.col(k).alias(f"__o{i}") for i, k in enumerate(keys)],
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + 1).alias("__shift"),
    )
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__o{i}"))
    placed = rows.withColumn("__part", part).join(shifts, same).withColumn(name, F.col("__row") + F.col("__shift"))
    return placed.select(*df.columns, name)


def bucketed_positions(
    df: DataFrame,
    group: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Number rows 1..n within each ``group`` in ``order`` without one task per group.

    ``buckets`` must be a prefix-compatible coarsening of ``order``: every row of an
    earlier bucket sorts before every row of a later one (for example payment method
    and day when ordering by method then time).  Rows are numbered within each
    (group, bucket), and each bucket is shifted by the row count of the buckets before
    it, taken from a small per-bucket count table.  A hot group is therefore spread over
    as many tasks as it has buckets.
    """
    keys = [f"__b{i}" for i in range(len(buckets))]
    tagged = df.select("*", *[b.alias(k) for b, k in zip(buckets, keys)])
    counts = tagged.groupBy(*group, *keys).agg(F.count("*").alias("__n"))
    # The count table holds one row per bucket; with no group it is still small.
    before = Window.partitionBy(*group).orderBy(*[F.col(k).asc_nulls_first() for k in keys]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*group, *keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    inner = F.row_number().over(Window.partitionBy(*group, *keys).orderBy(*order))
    numbered = tagged.withColumn("__rn", inner)
    cols = [*group, *keys]
    renamed = offsets.select(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(cols)], "__off")
    cond = F.lit(True)
    for i, c in enumerate(cols):
        cond = cond & numbered[c].eqNullSafe(renamed[f"__o{i}"])
    return (
        numbered.join(renamed, cond)
        .withColumn(name, (F.col("__off") + F.col("__rn")).cast("bigint"))
        .drop("__off", "__rn", *keys, *[f"__o{i}" for i in range(len(cols))])
    )


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group in ``order``, numbered 1..k.

    The filter on the rank right after the window lets Spark plan a per-partition
    group limit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def bucketed_running_sum(
    df: DataFrame,
    group: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows before each row within ``group``.

    As in ``bucketed_positions``, rows are summed within (group, bucket) windows and
    shifted by the totals of earlier buckets, so a hot group spreads over its buckets.
    """
    keys = [f"__b{i}" for i in range(len(buckets))]
    tagged = df.select("*", *[b.alias(k) for b, k in zip(buckets, keys)]).withColumn("__v", value)
    totals = tagged.groupBy(*group, *keys).agg(F.sum("__v").alias("__t"))
    before = Window.partitionBy(*group).orderBy(*[F.col(k).asc_nulls_first() for k in keys]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cols = [*group, *keys]
    offsets = totals.select(
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(cols)], F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off")
    )
    within = Window.partitionBy(*group, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = tagged.withColumn("__in", F.coalesce(F.sum("__v").over(within), F.lit(0)))
    cond = F.lit(True)
    for i, c in enumerate(cols):
        cond = cond & summed[c].eqNullSafe(offsets[f"__o{i}"])
    return (
        summed.join(offsets, cond)
        .withColumn(name, F.col("__off") + F.col("__in"))
        .drop("__off", "__in", "__v", *keys, *[f"__o{i}" for i in range(len(cols))])
    )
