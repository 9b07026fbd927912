"""Scoring texts with a word bigram model held in a log-frequency Bloom filter.

All words and word pairs of the training texts are counted in a shuffle.  Their counts are
quantised to powers of two and put into a Bloom filter as one entry for each power reached,
so a count is read by probing for the first power, the second and so on until one is missing.

The filter grows with its entries, so that words and pairs seen once are held at any size of
the corpus.  It is split by hash into segments, each with as many bits as its entries need, and
segments are broadcast in parts of a bounded size.  A worker gathers texts of some 12 MB,
finds their distinct hashes and looks these up part after part, so it reads each part once for them
and has one in memory.

Beside the model's score stands an exact add-0.1 unigram score.  Words that make up more than
1 / FREQUENT of all tokens, fewer than FREQUENT by arithmetic, are looked up in a broadcast
table; the others meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.text import LOWER, Spans, chunks, map_texts, mix, window_hashes, words
from mealgrid.session import materialize

#: log2 of the filter's bits that a worker holds at once (64 MB), and of a block's bits.
FILTER_BITS, BLOCK_BITS = 29, 9
#: Bits of the filter for each entry, and how many of them an entry sets.
ENTRY_BITS, PROBES = 12, 4
#: log2 of the fewest segments, and training tokens for each segment at most.
SEGMENT_BITS, SEGMENT_TOKENS = 8, 1 << 20
FREQUENT = 1 << 22
#: Added to each count, and the weight of the unigram model against a history's count.
ADDED, PRIOR = 0.1, 20.0
END = np.uint64(0xE4D0F7E87)
#: Hashes that a task gathers before it counts them.
GATHERED = 1 << 21
#: Tokens whose texts are scored together, unless one text has more.
TOGETHER = 1 << 21
#: Hashes that are looked up at once.
LOOKED_UP = 1 << 16
#: The middle of the range that a count was quantised to, by the powers of two it reaches.
MIDDLE = np.append(0.0, (3 * 2.0 ** np.arange(64) - 1) / 2)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text and its end, and where texts begin."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    hashes = np.insert(Spans(data).hash(starts, ends), first[1:], END)
    return hashes, first + np.arange(len(first))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; a text follows the end of another."""
    return window_hashes(np.append(END, tokens), 2)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes, ascending, and the place of each hash among them (as np.unique
    gives them, in two thirds of its memory)."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    index = np.empty(len(hashes), np.int32)
    index[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], index


def _counted(docs: DataFrame, pairs: bool) -> DataFrame:
    """(hash, n) of words or word pairs, counted over large parts of each task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["hash", "n"])

        held = []
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                tokens, _ = _tokens(data, offsets)
                held.append(_pairs(tokens) if pairs else tokens)
                if sum(map(len, held)) > GATHERED:
                    yield counted()
                    held = []
        if held:
            yield counted()

    return map_texts(docs.select("text"), work, "hash bigint, n bigint")


def _probes(hashes: np.ndarray, power: np.ndarray | int, blocks: np.ndarray | int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte and bit of each probe in a segment of so many blocks: the block and its bits come
    from the hash and the power."""
    entry = mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(power, np.uint64))
    block = (entry >> np.uint64(32)) * np.asarray(blocks, np.uint64) >> np.uint64(32) << np.uint64(BLOCK_BITS)
    for i in range(PROBES):
        bit = block + (entry >> np.uint64(BLOCK_BITS * i) & np.uint64((1 << BLOCK_BITS) - 1))
        yield (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)


def _segment(table: pa.Table) -> pa.Table:
    """The bits of one segment from its (segment, hash, n)."""
    hashes, n = table["hash"].to_numpy().view(np.uint64), table["n"].to_numpy()
    powers = np.floor(np.log2(n)).astype(np.int64) + 1
    blocks = -(-int(powers.sum()) * ENTRY_BITS >> BLOCK_BITS)
    bits = np.zeros(blocks << (BLOCK_BITS - 3), np.uint8)
    for power in range(1, int(powers.max()) + 1):
        for byte, bit in _probes(hashes[powers >= power], power, blocks):
            np.bitwise_or.at(bits, byte, bit)
    return pa.table({"segment": table["segment"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})


_held: dict[Broadcast, np.ndarray] = {}


def _bits(part: Broadcast) -> np.ndarray:
    """A part of the filter.  ``part.value`` would keep every part that a worker has read."""
    if part not in _held:
        _held.clear()
        path = getattr(part, "_path", None)  # none where Spark has decrypted the value already
        _held[part] = np.frombuffer(part.load_from_path(path) if path else part.value, np.uint8)
    return _held[part]


@dataclass
class Filter:
    """Where each segment lies in its part (first byte, blocks), and the parts with the first
    segment of each."""

    places: np.ndarray
    starts: list[int]
    parts: list[Broadcast]

    def powers(self, *lists: np.ndarray) -> list[np.ndarray]:
        """For ascending lists of hashes, how many powers of two each count reaches; 0 if it is not held."""
        shift = np.uint64(65 - self.places.shape[1].bit_length())
        reached = [np.zeros(len(hashes), np.uint8) for hashes in lists]
        edges = [[*np.searchsorted(hashes, np.array(self.starts, np.uint64) << shift), len(hashes)] for hashes in lists]
        for i in sorted(range(len(self.parts)), key=lambda i: self.parts[i] not in _held):
            for hashes, powers, edge in zip(lists, reached, edges):
                for at in range(edge[i], edge[i + 1], LOOKED_UP):
                    some = slice(at, min(at + LOOKED_UP, edge[i + 1]))
                    self._probe(_bits(self.parts[i]), hashes[some], shift, powers[some])
        return reached

    def _probe(self, bits: np.ndarray, hashes: np.ndarray, shift: np.uint64, powers: np.ndarray) -> None:
        first, blocks = self.places[:, (hashes >> shift).astype(np.int64)]
        left, power = np.flatnonzero(blocks), 1
        while len(left):
            held = np.ones(len(left), bool)
            for byte, bit in _probes(hashes[left], power, blocks[left]):
                held &= (bits[first[left] + byte] & bit) > 0
            left = left[held]
            powers[left] = power
            power += 1


@dataclass
class Model:
    """Everything that scores texts; at most 64 MB for the frequent words."""

    filter: Filter
    total: int
    vocabulary: int
    frequent: np.ndarray  # hashes, ascending
    counts: np.ndarray

    @property
    def denominator(self) -> float:
        return self.total + ADDED * (self.vocabulary + 1)


def _broadcast(segments: DataFrame, segment_bits: int, filter_bits: int) -> Filter:
    """Broadcast (segment, bits), in the order of segments, in parts of 2 ** ``filter_bits`` bits,
    or of one segment if that is larger."""
    places, starts, parts = np.zeros((2, 1 << segment_bits), np.int64), [], []
    part = bytearray()
    share = lambda: parts.append(segments.sparkSession.sparkContext.broadcast(bytes(part)))
    for row in segments.orderBy("segment").toLocalIterator():
        if part and len(part) + len(row.bits) > 1 << (filter_bits - 3):
            share()
            part.clear()
        if not part:
            starts.append(row.segment)
        places[:, row.segment] = len(part), len(row.bits) >> (BLOCK_BITS - 3)
        part += row.bits
    if part:
        share()
    return Filter(places, starts, parts)


def train(docs: DataFrame, filter_bits: int = FILTER_BITS) -> tuple[Model, DataFrame]:
    """Count all ``text`` of ``docs``; gives the model and the exact word counts (hash, n).

    Workers hold 2 ** ``filter_bits`` bits of the filter at once.
    """
    counts = materialize(_counted(docs, False).groupBy("hash").agg(F.sum("n").alias("n")), "word-counts")
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    segment_bits = max(SEGMENT_BITS, (total // SEGMENT_TOKENS).bit_length())
    segment = F.shiftrightunsigned("hash", 64 - segment_bits)

    # Rows of a segment meet in one task, where equal hashes are summed without a second shuffle.
    dealt = _counted(docs, True).unionByName(counts).select("*", segment.alias("segment")).repartition("segment")
    summed = dealt.groupBy("segment", "hash").agg(F.sum("n").alias("n"))
    segments = materialize(summed.groupBy("segment").applyInArrow(_segment, "segment bigint, bits binary"), "segments")
    frequent = counts.filter(F.col("n") * FREQUENT > total).toArrow()
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Model(_broadcast(segments, segment_bits, filter_bits), total, vocabulary, hashes[order], frequent["n"].to_numpy()[order]), counts


def score(docs: DataFrame, model: Model, counts: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Score each ``text`` of ``docs`` (doc_id, text, held_out).

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens with a count),
    train_tokens, base_score (add-0.1 unigram log10 probability) and score (log10
    probability by the bigram model).  A null text counts as empty and is scored as its end.
    Texts are scored ``together`` up to so many tokens, which changes no score.
    """
    quantised, denominator = model.filter, model.denominator
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.counts))

    def scored(held: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        frequent, n_frequent = shared.value
        found, index = _distinct(np.concatenate([tokens for *_, tokens, _ in held]))
        pairs, pair_index = _distinct(np.concatenate([_pairs(tokens) for *_, tokens, _ in held]))
        single, both = quantised.powers(found, pairs)
        place = np.minimum(np.searchsorted(frequent, found), max(len(frequent) - 1, 0))
        known = frequent[place] == found if len(frequent) else np.zeros(len(found), bool)
        exact = np.where(known, np.log10((n_frequent[place] if len(frequent) else 0) + ADDED), 0.0)
        end, at = MIDDLE[single[np.searchsorted(found, END)]], 0
        for ids, outs, tokens, first in held:
            here = index[at : at + len(tokens)]
            count = MIDDLE[single[here]]
            history = np.append(end, count[:-1])
            joint = np.minimum(MIDDLE[both[pair_index[at : at + len(tokens)]]], np.minimum(history, count))
            log = np.log10((joint + PRIOR * (count + ADDED) / denominator) / (history + PRIOR))
            rare = np.flatnonzero(~known[here])
            sums = [np.add.reduceat(x, first[:-1]) for x in (exact[here], known[here].astype(np.int64), log)]
            cuts = pa.array(np.searchsorted(rare, first).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [ids, outs, pa.array(np.diff(first)), *map(pa.array, sums), pa.ListArray.from_arrays(cuts, pa.array(tokens[rare].view(np.int64)))],
                ["doc_id", "held_out", "n_tokens", "exact", "known", "score", "rare"],
            )
            at += len(tokens)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at, data, offsets in chunks(batch["text"]):
                tokens, first = _tokens(data, offsets)
                if held and size + len(tokens) > together:
                    yield from scored(held)
                    held, size = [], 0
                rows = pa.array(np.arange(at, at + len(first) - 1))  # taken, as a slice would keep the texts of its batch
                held.append((batch["doc_id"].take(rows), batch["held_out"].take(rows), tokens, first))
                size += len(tokens)
        if held:
            yield from scored(held)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens bigint, exact double, known bigint, score double, rare array<bigint>"
    scored = map_texts(docs.select("doc_id", "text", "held_out"), work, schema)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    shared.destroy()
    rare = scored.select("row", F.explode("rare").alias("hash")).join(counts, "hash", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_exact"), F.count("n").alias("rare_known")
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + zero("rare_known")).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("exact") + zero("rare_exact") - F.col("n_tokens") * float(np.log10(model.denominator))).alias("base_score"),
        "score",
    )


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score every document with a model of the nine tenths that are not held out."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    return score(docs, *train(docs.filter("NOT held_out")))
