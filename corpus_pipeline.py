"""From raw documents to packed training sequences, in stages that are written one by one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.exact_dedup import deduplicate
from mealgrid.llm.packing import packed_documents
from mealgrid.llm.quality_model import score, trained_on
from mealgrid.llm.simhash import near_duplicates
from mealgrid.llm.substring_dedup import remove_repeated_passages
from mealgrid.session import materialize


def _keep(keyed: DataFrame, kept: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``keyed`` whose __key is in ``kept``; rows that repeat id and text once."""
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents go that the classifier, trained on the labelled ones, scores below 0.7."""
    model = trained_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, model).filter("__score >= 0.7").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text stays, the one with the largest id.

    Null counts as an empty text.  A text whose documents all lack an id keeps one of them,
    and documents that share an id but not a text are judged apart.
    """
    key = lambda digest: F.concat_ws(":", digest, "doc_id").alias("__key")
    kept = deduplicate(docs).filter("kept").select(key("text_sha256"))
    return _keep(docs.select("*", key(F.sha2(F.coalesce("text", F.lit("")), 256))), kept, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays, the one with the smallest id.

    Documents without id come after all others, so one of them stays only where its whole
    group has none.  Those that share an id are told apart by a hash of their text.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("__key", key)
    groups = near_duplicates(keyed, shingle=3, distance=3, id_col="__key")
    return _keep(keyed, groups.filter("__key = component_id").select("__key"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 20 words that occur earlier are cut; a text without any stays as it is, and
    a document of which nothing is left goes."""
    left = remove_repeated_passages(docs).filter("__n_removed = 0 OR __n_removed < __n_words")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096: each document's tokens with their sequence and offset."""
    return packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
