"""Language identification by sparse multinomial logistic regression.

Texts are TF-IDF vectors of hashed runs of one to three characters.  The weights are
trained online with follow-the-regularised-leader and an elastic net, whose absolute part
keeps most of them at zero.  A temperature fitted on part of the sample then makes the
probabilities of the winning language honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.text import LOWER, Spans, char_ngrams, chunks

BUCKET_BITS = 12
CHARACTERS = (1, 2, 3)
#: Texts whose vectors are held at once.
TEXTS = 256
#: Labelled documents that the model is fitted on at most; every fifth sets the temperature.
SAMPLE = 3000
EPOCHS, ALPHA, BETA, L1, L2 = 3, 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"


def _counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, texts x buckets counts) for groups of texts."""
    for at, data, offsets in chunks(texts):
        data = LOWER[data]
        for i in range(0, len(offsets) - 1, TEXTS):
            cuts = offsets[i : i + TEXTS + 1]
            part, n = data[cuts[0] : cuts[-1]], len(cuts) - 1
            spans, found = Spans(part), np.zeros(n << BUCKET_BITS)
            for size in CHARACTERS:
                grams, first = char_ngrams(part, cuts - cuts[0], spans, size)
                rows = np.repeat(np.arange(n) << BUCKET_BITS, np.diff(first))
                found += np.bincount(rows + (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(found))
            yield at + i, found.reshape(n, -1)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last entry is the number of texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in batches:
            for _, counts in _counts(batch.column(0)):
                total[:-1] += (counts > 0).sum(0)
                total[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(work, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    temperature: float = 1.0

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        found = np.log1p(counts) * self.idf
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return _softmax(vectors @ self.weights / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The leader for gradient sums z and squared sums n."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def fit(languages: list[str], labels: np.ndarray, counts: np.ndarray, frequencies: np.ndarray, seed: int = 3) -> LanguageModel:
    """Train on rows of bucket counts with the number of their language."""
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    model = LanguageModel(languages, idf, np.zeros((len(idf), len(languages))))
    vectors, tuned = model.vectors(counts), np.arange(len(labels)) % 5 == 4
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(np.flatnonzero(~tuned)):
            at = np.flatnonzero(vectors[i])
            x, w = vectors[i, at], _weights(z[at], n[at])
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            step = np.outer(x, error)
            z[at] += step - (np.sqrt(n[at] + step**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += step**2
    model.weights = _weights(z, n)
    if tuned.any():
        logits, own = vectors[tuned] @ model.weights, (np.arange(tuned.sum()), labels[tuned])
        loss = lambda t: -np.log(_softmax(logits / t)[own] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.02, 10, 80), key=loss)
    return model


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on ``docs`` (doc_id, text, lang): frequencies over all rows, weights on at most
    ``sample`` rows with a language, chosen by a hash of their id."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = labelled.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, counts in _counts(batch.column(0)):
                packed = pa.array([c.astype(np.uint32).tobytes() for c in counts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(at, len(counts)), packed], ["lang", "counts"])

    table = rows.select("text", "lang").mapInArrow(work, "lang string, counts binary").toArrow()
    pairs = zip(table["lang"].to_pylist(), table["counts"].to_pylist())
    pairs = sorted(pairs, key=lambda p: (crc32(p[1]), p))[:sample]  # in whatever order tasks end
    languages = sorted({lang for lang, _ in pairs})
    labels = np.array([languages.index(lang) for lang, _ in pairs], np.int64)
    counts = np.frombuffer(b"".join(c for _, c in pairs), np.uint32).reshape(len(pairs), 1 << BUCKET_BITS)
    return fit(languages, labels, counts, document_frequencies(docs))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` but text, and lang_pred and score, its probability.

    Texts that are null or hold no letter, and all texts where no language could be
    learned, get 'und' with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != "text"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for at, counts in _counts(batch["text"]) if m.languages else ():
                found = m.probabilities(m.vectors(counts))
                rows = slice(at, at + len(counts))
                names[rows], scores[rows] = np.array(m.languages, object)[found.argmax(1)], found.max(1)
            letters = batch["__letters"].to_numpy(zero_copy_only=False).astype(bool)
            names[~letters], scores[~letters] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(names, pa.string()), pa.array(scores)], [*columns, "lang_pred", "score"])

    schema = docs.select(*columns, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("__letters", letters).mapInArrow(work, schema)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.filter(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
