"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  A new batch is
reduced to one row per digest, a sort-merge anti-join finds the digests that the index
lacks, and only those are appended.  The bucketed side of that join is never shuffled, so
a batch costs what the batch holds, not what the index holds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.skew import join_groups
from mealgrid.session import materialize, work_dir


class DigestIndex:
    """Digests of all texts seen so far, kept in the folder ``path``.

    ``buckets`` fixes the layout when the index is created (default: the session's shuffle
    partitions); an existing index keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None, id_type: str = "bigint") -> None:
        self.spark, root = spark, path.rstrip("/")
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/layout")
        if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
            n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(n, id_type)], "buckets int, id_type string").coalesce(1).write.parquet(f"{root}/layout")
        self.buckets, id_type = spark.read.parquet(f"{root}/layout").first()
        self.table = "digests_" + hashlib.md5(root.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{root}/digests'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate ``docs`` against the index and itself, and append its new texts.

        Returns one row per row of ``docs``: the id, keep_id (the row that stays for this
        text), group_size (rows of this batch with this text), kept and text_sha256.  Texts
        are equal when they are identical; null counts as empty.  Of equal texts in one
        batch the largest id stays; a text already in the index keeps the id it was indexed
        under.  Adding a batch again after a failure gives the same answer, since its texts
        then keep their own ids.  Rows that repeat both id and text are all reported as kept;
        a group without any id has keep_id null and is kept.  An empty batch gives no rows.
        """
        digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
        rows = materialize(docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest")), "digests")
        groups = materialize(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
        new = groups.select("digest", "keep_id").join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        kept = materialize(groups.drop("keep_id").join(self.read().hint("merge"), "digest"), "kept")
        return join_groups(rows, kept, "digest", "group_size").select(
            F.col("doc_id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deduplicate ``docs`` on its own, through a new index; columns as ``DigestIndex.add``."""
    index = DigestIndex(docs.sparkSession, work_dir(docs.sparkSession, "digest-index"), id_type=dict(docs.dtypes)[id_col])
    return index.add(docs, id_col, text_col)


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return deduplicate(spark.read.parquet(f"{path}/documents.parquet"))
