"""Removing passages that already occur earlier in the corpus.

Passages are found by level-wise doubling.  At each level every passage of ``window`` words
is represented by one shorter run of words inside it, the one with the smallest hash, so
that equal passages have equal representatives.  Where a representative occurs once in
the whole corpus, so do its passages, and they are dropped; the rest is extended to
representatives of twice the length, until the length of the passage itself is reached or
no candidate is left.

A level never sends a group's rows back over a join: hashes are counted with map-side
combining, and only the document that holds a hash alone, or first, hears of it.  A passage
shared by a third of all documents is therefore as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealgrid.llm.text import Spans, chunks, map_texts, mix, window_hashes, words
from mealgrid.operators.ranking import range_positions
from mealgrid.session import materialize


def _leftmost_min(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values the position of its first smallest one."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at, span = np.where(values[right] < values[left], right, left), span + step
    return at


def _tagged(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that differ between documents."""
    return hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))


class _Chunk:
    """Words and passage hashes of some consecutive documents of a batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int) -> None:
        self.data, self.window = data, window
        self.starts, self.ends, self.first = words(data, offsets)
        self.hashes = Spans(data).hash(self.starts, self.ends)
        count = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(count)), count)
        after = self.first[self.doc + 1]
        self.passages = np.flatnonzero(np.arange(len(self.starts)) + window <= after)

    def candidates(self, lengths: list[int], alone: np.ndarray) -> np.ndarray:
        """Starts of the passages none of whose representatives is in ``alone``."""
        left = self.passages
        for length in lengths:
            left = left[~np.isin(_tagged(*self.representatives(left, length)), alone)]
        return left

    def representatives(self, passages: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(passages):
            return np.zeros(0, np.uint64), passages
        runs = window_hashes(self.hashes, length)
        return runs[_leftmost_min(runs, self.window - length + 1)[passages]], self.doc[passages]

    def kept_text(self, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts with only the kept words, joined by one space."""
        starts, ends, doc = self.starts[keep], self.ends[keep], self.doc[keep]
        inner = np.append(doc[1:] == doc[:-1], False)[: len(doc)]  # another word follows
        data, marks = self.data.copy(), np.zeros(len(self.data) + 1, np.int8)
        data[ends[inner]] = 0x20
        np.add.at(marks, starts, 1)
        np.add.at(marks, ends + inner, -1)
        sizes = np.bincount(doc, ends - starts + inner, len(self.first) - 1).astype(np.int64)
        return data[np.cumsum(marks[:-1], dtype=np.int8) > 0], np.append(0, np.cumsum(sizes))


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and row offsets of a list column; null lists are empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.append(0, np.cumsum(sizes, dtype=np.int64))


def _of_rows(lists: tuple[np.ndarray, np.ndarray], at: int, n: int) -> np.ndarray:
    """The list values of ``n`` rows from row ``at``, tagged with their row in the chunk."""
    values, offsets = lists
    return _tagged(values[offsets[at] : offsets[at + n]], np.repeat(np.arange(n), np.diff(offsets[at : at + n + 1])))


def _passage_hashes(docs: DataFrame, text_col: str, window: int, done: list[int], length: int) -> DataFrame:
    """(key, hash) of the representatives of ``length`` words of all candidates, each once
    a document where it is the whole passage."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["__key"].to_numpy()
            alone = _lists(batch["__alone"])
            for at, data, offsets in chunks(batch[text_col]):
                chunk, n = _Chunk(data, offsets, window), len(offsets) - 1
                passages = chunk.candidates(done, _of_rows(alone, at, n))
                if length < window and len(passages):
                    runs = window_hashes(chunk.hashes, length)
                    # One row for each place, so that a passage which overlaps itself counts twice.
                    places = np.unique(_leftmost_min(runs, window - length + 1)[passages])
                    hashes, doc = runs[places], chunk.doc[places]
                else:
                    hashes, doc = chunk.representatives(passages, length)
                    once = np.unique(_tagged(hashes, doc), return_index=True)[1]
                    hashes, doc = hashes[once], doc[once]
                yield pa.RecordBatch.from_arrays([pa.array(keys[at + doc]), pa.array(hashes.view(np.int64))], ["key", "hash"])

    # All columns are sent, so that Spark shuffles the texts once for this and for the removal.
    return map_texts(docs, work, "key bigint, hash bigint")


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(F.col("key").alias("__key")).agg(F.collect_list("hash").alias(name))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with __key, which orders documents by id and tells apart those that share one.

    Only where ids are missing or repeated, keys are numbered anew, by id and a hash of the text.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    if ids.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1 OR id IS NULL").isEmpty():
        return docs.withColumn("__key", F.col(id_col).cast("bigint"))
    both = docs.withColumn("__hash", F.xxhash64(text_col))
    keys = range_positions(both.select(F.col(id_col).alias("__id"), F.col("__hash").alias("__h")).distinct(), ["__id", "__h"], name="__key")
    return both.join(keys, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__h"))).drop("__id", "__h", "__hash")


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, first: int = 10, id_col: str = "doc_id", text_col: str = "text", rejoin: bool = False
) -> DataFrame:
    """Remove every word covered by a passage of ``window`` words that also starts earlier,
    in a document with a smaller id or further up in the same one.

    Passages are judged on the input.  ``first`` is the length of the first level; doubled
    some times it gives ``window``.  Returns the columns of ``docs``, with the words that stay,
    joined by one space, as the text, and __n_words and __n_removed.  A text that loses nothing
    stays as it is, unless ``rejoin`` asks for its words too.  Texts that are null or shorter
    than ``window`` lose nothing.  Documents without id come before all others; those of equal
    or no id follow each other by a hash of their text, and rows equal in both are one document.
    """
    lengths = [first]
    while lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    if lengths[-1] != window:
        raise ValueError("window must be first, doubled some times")
    columns, keyed = docs.columns, _keyed(docs, id_col, text_col)
    state, alone = keyed.withColumn("__alone", F.array().cast("array<bigint>")), None
    for i, length in enumerate(lengths[:-1]):
        found = _passage_hashes(state, text_col, window, lengths[:i], length).groupBy("hash").agg(F.min("key").alias("key"), F.count("*").alias("n"))
        single = found.filter("n = 1").select("key", "hash")
        alone = single if alone is None else alone.unionByName(single)
        if i + 2 < len(lengths):
            alone = materialize(alone, "alone")
        state = keyed.join(_by_document(alone, "__alone"), "__key", "left")
    owners = _passage_hashes(state, text_col, window, lengths[:-1], window).groupBy("hash").agg(F.min("key").alias("key"))
    state = state.join(_by_document(owners, "__owned"), "__key", "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone, owned = _lists(batch["__alone"]), _lists(batch["__owned"])
            for at, data, offsets in chunks(batch[text_col]):
                chunk, n = _Chunk(data, offsets, window), len(offsets) - 1
                passages = chunk.candidates(lengths[:-1], _of_rows(alone, at, n))
                tags = _tagged(*chunk.representatives(passages, window))
                earlier = ~np.isin(tags, _of_rows(owned, at, n))
                again = np.ones(len(tags), bool)
                again[np.unique(tags, return_index=True)[1]] = False
                marks = np.zeros(len(chunk.starts) + 1, np.int64)
                gone = passages[earlier | again]
                marks[gone] += 1
                marks[gone + window] -= 1
                keep = np.cumsum(marks[:-1]) == 0
                text, cuts = chunk.kept_text(keep)
                kept = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(cuts), pa.py_buffer(text)]).cast(pa.string())
                count = np.diff(chunk.first)
                removed = count - np.bincount(chunk.doc[keep], minlength=n)
                rows = {c: batch[c].slice(at, n) for c in columns}
                rows[text_col] = kept if rejoin else pc.if_else(pa.array(removed > 0), kept, rows[text_col])
                yield pa.RecordBatch.from_pydict(rows | {"__n_words": pa.array(count), "__n_removed": pa.array(removed)})

    return map_texts(state, work, StructType([*docs.schema, *StructType().add("__n_words", "long").add("__n_removed", "long")]))


def kept_words(spark: SparkSession, path: str) -> DataFrame:
    """For every document its words, those removed as repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, rejoin=True).select(
        "doc_id", F.col("__n_words").alias("n_words"), F.col("__n_removed").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256")
    )
