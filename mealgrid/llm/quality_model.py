"""A quality classifier of supervised subword embeddings.

Every word, every run of three and five characters and every immediate repetition of a word
has a learned vector, found by its hash.  A document is the mean of its vectors, and a
softmax over the classes gives the probability.  Vectors and output layer are trained
together by stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.text import Spans, char_ngrams, chunks, map_texts, words

BUCKET_BITS, DIMENSIONS = 16, 10
CHARACTERS = (3, 5)
#: Labelled documents that the model is fitted on at most.
SAMPLE = 3000
EPOCHS, RATE = 12, 0.5
AGAIN = np.uint64(0x5EED)


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of some texts, and the text of each."""
    spans = Spans(data)
    starts, ends, first = words(data, offsets)
    hashes = spans.hash(starts, ends)
    same = np.flatnonzero((hashes[1:] == hashes[:-1])) + 1  # a word behind itself
    found, texts = [hashes, np.full(len(same), AGAIN)], [np.repeat(np.arange(len(first) - 1), np.diff(first))]
    texts.append(texts[0][same])
    for n in CHARACTERS:
        grams, at = char_ngrams(data, offsets, spans, n)
        found.append(grams)
        texts.append(np.repeat(np.arange(len(at) - 1), np.diff(at)))
    shift = np.uint64(64 - BUCKET_BITS)
    return np.concatenate([(h * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int32) for h in found]), np.concatenate(texts)


def features(docs: DataFrame) -> DataFrame:
    """(label, buckets, counts) of ``docs`` (text, label): the distinct features of each text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in chunks(batch.column(0)):
                buckets, texts = _buckets(data, offsets)
                keys, counts = np.unique(texts.astype(np.int64) << BUCKET_BITS | buckets, return_counts=True)
                cuts = pa.array(np.searchsorted(keys, np.arange(len(offsets)) << BUCKET_BITS).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (keys & ((1 << BUCKET_BITS) - 1), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(at, len(offsets) - 1), *lists], ["label", "buckets", "counts"])

    return map_texts(docs.select("text", F.col("label").cast("int")), work, "label int, buckets array<int>, counts array<int>")


@dataclass
class QualityModel:
    """The log-odds of class 1 that each feature adds, for the mean over a text, and their base."""

    weights: np.ndarray
    base: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        buckets, texts = _buckets(data, offsets)
        n = len(offsets) - 1
        total = np.bincount(texts, self.weights[buckets], n) / np.maximum(np.bincount(texts, minlength=n), 1)
        return 1 / (1 + np.exp(-(total + self.base)))


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 7) -> QualityModel:
    """Train on (label 0 or 1, buckets, counts).  Without any rows every score is one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    shares = [c / max(c.sum(), 1) for _, _, c in rows]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(rows)):
            label, buckets, _ = rows[i]
            mean = shares[i] @ vectors[buckets]
            odds = np.exp((z := mean @ output + bias) - z.max())
            error = odds / odds.sum() - (np.arange(2) == label)
            step = output @ error
            output -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # Rows move by their share of the mean, scaled up as a text has many features.
            vectors[buckets] -= rate * np.sqrt(len(buckets)) * np.outer(shares[i], step)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` is (doc_id, label); rows without id or label are left out and one label
    counts for each id.
    """
    chosen = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    table = features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toArrow()
    columns = [table[c].combine_chunks() for c in ("label", "buckets", "counts")]
    rows = [(y.as_py(), b.values.to_numpy(), c.values.to_numpy()) for y, b, c in zip(*columns)]
    return fit(sorted(rows, key=lambda r: (r[0], len(r[1]), r[1].tobytes())))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and __score, the probability of class 1.  Null and empty texts
    get the model's base score."""
    shared, columns = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0), *(shared.value.score(data, offsets) for _, data, offsets in chunks(batch[text_col]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*columns, "__score"])

    return map_texts(docs, work, docs.withColumn("__score", F.lit(0.0)).schema)


def in_training(doc_id: str = "doc_id") -> F.Column:
    """Labels of three quarters of the documents, by a checksum of the id, may be learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 != 2


def trained_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the quality labels (doc_id, quality) that may be learned."""
    return train(docs, labels.filter(in_training()).select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """The quality score of every document; good from 0.7 on."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    scored = score(docs, trained_on(docs, spark.read.parquet(f"{path}/labels.parquet")))
    return scored.select(
        "doc_id",
        F.coalesce(~in_training(), F.lit(False)).alias("held_out"),
        F.col("__score").alias("score"),
        (F.col("__score") >= 0.7).cast("int").alias("predicted"),
    )
