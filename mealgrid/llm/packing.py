"""Packing tokenized documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, which has at most one entry for each
length up to the capacity, however many documents there are.  Best fit takes the longest
length that is left, then again and again the longest one that still fits; the resulting
pattern is repeated for as many sequences as the counts allow.  Pieces then find their place
by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealgrid.llm.text import Remembered, map_texts
from mealgrid.operators.ranking import bucketed_positions
from mealgrid.session import materialize

#: Stems that a worker surely remembers.
REMEMBERED = 300_000
#: Words whose ids are put together at once.
WORDS = 1 << 18
#: Small letters before this one are in normal form by themselves.
LATIN = 0x180
#: Ranges over which the pieces of one length are numbered side by side.
RANK_BUCKETS = 256

class WordTokens:
    """Packed ids of single words.

    Most words are an ASCII stem in either case with or without a full stop or comma behind
    it.  The tokenizer takes letters and punctuation apart and puts letters in lower case, so
    each stem is tokenized once.
    """

    def __init__(self, spec: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(spec.decode())
        self.model = self.tokenizer.model
        small = [c for c in map(chr, range(0x61, LATIN)) if c.isalpha() and c.islower()]
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in small}
        self.ends = {c: self.encode(c) for c in ".,"}
        self.stems = Remembered(self.encode, REMEMBERED)

    def encode(self, text: str) -> bytes:
        if text.isalpha() and text.islower() and max(text) < chr(LATIN):  # nothing to normalise or to split
            return array("I", [t.id for t in self.model.tokenize(text.translate(self.letters))]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of_word(self, word: str) -> bytes:
        end = self.ends.get(word[-1:], b"") if word[-2:-1].lower().isalpha() else b""
        stem = word[:-1] if end else word
        return self.stems[stem.lower() if stem.isascii() and "<" not in stem else stem] + end


_loaded: dict[int, WordTokens] = {}


def _word_tokens(spec: bytes) -> WordTokens:
    """A worker's tokenizer and words, kept between its tasks."""
    key = hash(spec)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordTokens(spec)
    return _loaded[key]


def _text_ids(texts: pa.Array, known: WordTokens) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, ids, ends) for runs of consecutive texts: text i has ids[ends[i]:ends[i + 1]].

    Each distinct word of the batch is looked up once; arrays then put the ids together.
    """
    if not len(texts):
        return
    lists = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
    words = lists.flatten().dictionary_encode()
    tokens = [known.of_word(w) for w in words.dictionary.to_numpy(zero_copy_only=False)]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
    begins, ids = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), "<u4")
    codes, cuts = words.indices.to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(cuts, cuts[at] + WORDS, "right")) - 1)
        part = codes[cuts[at] : cuts[to]]
        ends = np.append(0, np.cumsum(sizes[part]))
        places = np.repeat(begins[part] - ends[:-1], sizes[part])
        places += np.arange(len(places))
        yield at, ids[places], ends[cuts[at : to + 1] - cuts[at]]
        at = to


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut the tokens of each text, followed by ``end_id``, into pieces of ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids (packed little-endian unsigned
    32-bit integers).  Null and empty texts give one piece with the end id alone.  The
    tokenizer must take white space as a word boundary and drop it, so that each distinct
    word is tokenized once.
    """
    with open(tokenizer_path, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _word_tokens(spec.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, ids, ends in _text_ids(batch.column(1), known):
                rows = []
                for doc_id, first, last in zip(keys[at:], ends[:-1].tolist(), ends[1:].tolist()):
                    whole = ids[first:last].tobytes() + end
                    rows += [(doc_id, i, i * capacity, whole[4 * i * capacity : 4 * (i + 1) * capacity]) for i in range(-(-len(whole) // (4 * capacity)))]
                ids_, pieces, starts, packed = zip(*rows)
                columns = [pa.array(ids_, batch.column(0).type), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = f"doc_id {dict(docs.dtypes)[id_col]}, piece int, start bigint, length bigint, ids binary"
    return map_texts(docs.select(id_col, text_col), work, schema)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots (length, first rank, last rank, copies, offset, first sequence) for ``counts``
    pieces of each length, by best fit.

    The pieces ranked first..last of a length fill ``copies`` neighbouring places from
    ``offset`` on in each sequence from the first sequence on.
    """
    left = {k: n for k, n in counts.items() if n}
    lengths, ranks = sorted(left), dict.fromkeys(left, 0)
    slots, sequence = [], 0
    while lengths:
        pattern, room, at = [], capacity, len(lengths)
        while at := bisect_right(lengths, room, 0, at):
            length = lengths[at - 1]
            copies = min(room // length, left[length])
            pattern.append((length, copies, capacity - room))
            room -= copies * length
            at -= 1
        times = min(left[length] // copies for length, copies, _ in pattern)
        for length, copies, offset in pattern:
            first = ranks[length]
            ranks[length] += copies * times
            left[length] -= copies * times
            slots.append((length, first, ranks[length] - 1, copies, offset, sequence))
            if not left[length]:
                lengths.remove(length)
        sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece (doc_id, piece, length and any others) a sequence_id and an offset.

    Sequences hold at most ``capacity`` tokens, are numbered from 0 and have no gaps before
    their end.  Pass a written table: it is read more than once.  Repeated rows are pieces
    of their own; an empty table gives no rows.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "length bigint, first bigint, last bigint, copies bigint, offset0 bigint, sequence0 bigint"
    )
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS))
    ranked = bucketed_positions(pieces, ["length"], [bucket], [F.col("doc_id"), F.col("piece")], "rank")
    nth = F.col("rank") - 1 - F.col("first")
    placed = ranked.join(F.broadcast(slots), "length").filter("rank - 1 BETWEEN first AND last")  # at most a few slots a length
    return placed.select(
        *pieces.columns,
        (F.col("sequence0") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("offset0") + nth % F.col("copies") * F.col("length")).alias("offset"),
    )


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from pieces with their ids and the places that ``pack`` gave them."""
    at = placed.select("doc_id", "piece", "sequence_id", "offset")
    parts = pieces.select("doc_id", "piece", "ids").join(at, ["doc_id", "piece"]).groupBy("sequence_id")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.agg(F.aggregate(ordered, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))


def packed_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, tokens: Column | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``: a row per piece with its ids and its place.

    The ids of a sequence's rows, in order of their offsets, are the whole sequence.  Where
    places suffice, ``tokens`` is what to keep of ids instead.  The default tokenizer is
    word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer_path, capacity)
    kept = F.col("ids") if tokens is None else tokens
    pieces = materialize(pieces.select("doc_id", "piece", "start", "length", kept), "pieces")
    return pack(pieces, capacity)


def training_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096, with a checksum of them."""
    return packed_documents(spark.read.parquet(f"{path}/documents.parquet"), tokens=F.crc32("ids").alias("ids_crc32"))
