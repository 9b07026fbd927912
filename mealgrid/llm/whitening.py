"""Whitening embeddings: projecting vectors on their principal components, each scaled to
unit variance.

Distinct vectors, centred, are the rows of a block matrix.  Multiplied with its own transpose
it gives their scatter, a small matrix whose eigenvectors the driver finds; multiplied with
the whitening matrix it gives the projections.

Spark adds up a block of a product in one task.  A tall matrix times its transpose has only
one, so its row blocks are laid out in different block columns on the left and on the right.
Each pair of columns then meets in a block of its own, and the scatter is the sum of them all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.skew import join_groups
from mealgrid.operators.ranking import range_positions
from mealgrid.session import materialize

#: Vectors in a block of the matrix.
BLOCK_ROWS = 2048
#: Blocks that are added up in one task.
SUMMED = 8
LONGEST = 2.0**63


def fixed_point(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Entries as whole numbers, floor(scale * entry) + shift; null if one is null, not finite
    or too large for a long."""
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LONGEST / (2 * scale), F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda c: c + shift))


def _matrix(column: pa.Array) -> np.ndarray:
    """The equally long lists of a column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(fit: DataFrame, width: int) -> np.ndarray:
    """Exact sums of each entry; tasks hand on one row for each batch."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sums = _matrix(batch["x"]).sum(0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(sums)], ["at", "part"])

    parts = fit.select("x").mapInArrow(work, "at bigint, part bigint").groupBy("at").agg(F.sum("part").alias("total"))
    return np.array([r.total for r in parts.orderBy("at").collect()], np.int64)


def _centred_blocks(fit: DataFrame, sums: np.ndarray, n: int) -> DataFrame:
    """(block, data, deviations): centred vectors in blocks of ``BLOCK_ROWS``, filled up with
    zeros, and for each vector the sum of (n * x - sums)^2, null if it exceeds a long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                apart = n * _matrix(rows.values.field("x")) - sums
                data = np.zeros((BLOCK_ROWS, len(sums)))
                data[: len(apart)] = apart / n
                fits = (apart.astype(float) ** 2).sum(1) < LONGEST * (1 - 1e-9)
                deviations = pa.array((apart**2).sum(1), mask=~fits)
                yield pa.RecordBatch.from_pydict({"block": [number], "data": [data.tobytes("F")], "deviations": [deviations.to_pylist()]})

    at = F.col("position") - 1
    grouped = fit.groupBy(F.floor(at / BLOCK_ROWS).alias("block")).agg(F.sort_array(F.collect_list(F.struct("position", "x"))).alias("rows"))
    return grouped.mapInArrow(work, "block bigint, data binary, deviations array<bigint>")


def _block_matrix(blocks: DataFrame, count: int, side: int, column: Callable[[int], int], width: int) -> BlockMatrix:
    """The ``count`` blocks, one below the other, each in one of ``side`` block columns."""
    placed = blocks.select("block", "data").rdd.map(lambda r: ((r.block, column(r.block)), DenseMatrix(BLOCK_ROWS, width, np.frombuffer(r.data))))
    return BlockMatrix(placed, BLOCK_ROWS, width, count * BLOCK_ROWS, side * width).persist(StorageLevel.MEMORY_AND_DISK)


def _projected(matrix: BlockMatrix, side: int, whitening: np.ndarray) -> RDD:
    """(block, rows): the projections of each block's vectors."""
    width, k = whitening.shape
    one = DenseMatrix(width, k, whitening.ravel("F"))
    each = SparkContext.getOrCreate().parallelize([((i, i), one) for i in range(side)])
    return matrix.multiply(BlockMatrix(each, width, k, side * width, side * k)).blocks.map(lambda b: (b[0][0], b[1].toArray().tobytes()))


def _identity_error(projected: DataFrame, k: int, n: int) -> float:
    """The largest difference between the projections' covariance and the identity."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            for data in batch["rows"]:
                rows = np.frombuffer(data.as_py()).reshape(-1, k)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["at", "part"])

    parts = projected.mapInArrow(work, "at bigint, part double").groupBy("at").agg(F.sum("part").alias("total"))
    covariance = np.array([r.total for r in parts.orderBy("at").collect()]).reshape(k, k) / n
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project whole-number vectors (array<bigint>) on their first principal components.

    The components are fitted on each distinct vector once, so copies carry no weight.
    Returns for each row its id and

    * ``n``: the number of distinct vectors;
    * ``deviation``: the exact sum over all entries of (n * entry - sum of that entry)^2,
      null where a long can't hold it;
    * ``whitened``: its coordinates, by falling variance, each with variance 1;
    * ``explained``: each component's share of the whole variance;
    * ``identity_error``: how far the coordinates' covariance is from the identity at most.

    Rows without a vector or with a null entry are left out, as are those of another length
    than most (of equally many, the longer stay).  Components without variance are left out
    too, so vectors that are all equal have no coordinates.
    """
    given = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("x")).filter(F.forall("x", lambda c: c.isNotNull()))
    rows = materialize(given, "vectors")
    lengths = rows.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width"))
    width = (lengths.first() or [0])[0]
    rows = rows.filter(F.size("x") == width)
    distinct = materialize(rows.groupBy("x").agg(F.count("*").alias("members")), "distinct")
    n = distinct.count()
    if n < 2 or not width:  # all vectors are equal
        none = F.array().cast("array<double>")
        return rows.select(
            F.col("vec_id").alias(id_col), F.lit(n).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("deviation"),
            none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"),
        )
    fit = materialize(range_positions(distinct, [F.xxhash64("x"), F.col("x")]), "fit")
    blocks, count = materialize(_centred_blocks(fit, _sums(fit, width), n), "blocks"), math.ceil(n / BLOCK_ROWS)
    side = math.ceil(math.sqrt(count / SUMMED))
    matrix = _block_matrix(blocks, count, side, lambda b: b % side, width)
    other = _block_matrix(blocks, count, side, lambda b: b // side % side, width)
    scatter = matrix.transpose().multiply(other).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)
    variance, axes = np.linalg.eigh(scatter / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    k = min(components, int((variance > variance[0] * width * np.finfo(float).eps).sum()))
    found = _projected(matrix, side, axes[:, :k] / np.sqrt(variance[:k]))
    projected = materialize(rows.sparkSession.createDataFrame(found, "block bigint, rows binary"), "projected")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data, deviations in zip(batch["block"].to_pylist(), batch["rows"], batch["deviations"]):
                values, m = np.frombuffer(data.as_py()), len(deviations.values)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(m + 1, dtype=np.int32) * k), pa.array(values[: m * k]))
                positions = pa.array(number * BLOCK_ROWS + 1 + np.arange(m))
                yield pa.RecordBatch.from_arrays([positions, deviations.values, lists], ["position", "deviation", "whitened"])

    joined = projected.join(blocks.select("block", "deviations"), "block")
    placed = joined.mapInArrow(work, "position bigint, deviation bigint, whitened array<double>")
    groups = materialize(fit.join(placed, "position").drop("position"), "whitened")
    explained = F.array(*[F.lit(float(v)) for v in variance[:k] / variance.sum()])
    return join_groups(rows, groups, "x", "members").select(
        F.col("vec_id").alias(id_col), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(_identity_error(projected, k, n)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, one row for each."""
    vectors = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", fixed_point(F.col("embedding")).alias("embedding"))
    found = whiten(vectors).select("*", F.posexplode("whitened").alias("at", "value"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"), "identity_error",
    )
