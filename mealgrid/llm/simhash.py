"""Near-duplicate search over SimHash fingerprints by anchor points.

Fingerprints within ``distance`` bits of each other must meet somewhere to be compared.
The 64 bits are cut into parts, so many that two such fingerprints differ by one bit at
most in some part.  In each part the codewords of a Hamming code serve as anchors: every
value lies within one bit of an anchor (the covering radius), so a fingerprint is copied to
all anchors within that radius plus one bit, and both fingerprints of a pair reach the
anchor next to either of them.  For 3 bits this takes two parts of 31 bits, 2^26 anchors
each and 16 copies a part.

Only distinct fingerprints are compared.  An anchor with many of them is split into blocks,
and each pair of blocks is one unit of work; a unit gives the links of a spanning forest,
never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.skew import join_groups
from mealgrid.llm.text import map_texts
from mealgrid.operators.components import connected_components
from mealgrid.session import materialize

#: Fingerprints of one anchor that are compared as one block.
BLOCK = 2048
#: Shingles of a text that are counted at once.
SLICE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: bit i is set if it is set in over half the shingle hashes."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        part = words[at : min(at + SLICE, n) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fp, the 64 fingerprint bits as a signed long, of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.fromiter((fingerprint(x.as_py() or b"", shingle) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return map_texts(docs.select(id_col, text_col), work, f"doc_id {dict(docs.dtypes)[id_col]}, fp bigint")


def _codewords(value: Column, syndrome: Column, flip: Column, n: int) -> Column:
    """The codewords next to ``value``: flipping the bits i and i xor syndrome (number 0 is
    no bit) gives one for each i."""
    near = lambda i: value.bitwiseXOR(F.get(flip, i)).bitwiseXOR(F.get(flip, i.bitwiseXOR(syndrome)))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(n)), near))


def _tagged(part: int) -> Callable[[Column], Column]:
    return lambda code: F.struct(F.lit(part).alias("part"), code.alias("code"))


def _anchors(fp: Column, distance: int) -> Column:
    """The anchors of a fingerprint as an array of (part, codeword)."""
    parts = (distance + 2) // 2
    check = (64 // parts + 1).bit_length() - 1  # parity bits of the code
    n, found = 2**check - 1, []
    flip = F.array(*[F.lit(i and 1 << (i - 1)).cast("bigint") for i in range(n + 1)])
    for part in range(parts):
        value = F.shiftrightunsigned(fp, part * (64 // parts)).bitwiseAND(F.lit((1 << n) - 1))
        syndrome = F.lit(0)
        for k in range(check):
            members = sum(1 << (i - 1) for i in range(1, n + 1) if i >> k & 1)
            syndrome = syndrome + (F.bit_count(value.bitwiseAND(F.lit(members))) % 2) * (1 << k)
        found.append(F.transform(_codewords(value, syndrome.cast("int"), flip, n), _tagged(part)))
    return F.concat(*found)


def _forest(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints which are joined over steps of ``distance``."""
    found, left = [], fps
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                frontier.extend(left[near])
                found.extend((at, x) for x in left[near])
                left = left[~near]
    return found


def _compare(units: np.ndarray, fps: np.ndarray, distance: int) -> np.ndarray:
    """Links within each run of equal ``units``."""
    starts = np.flatnonzero(np.diff(units, prepend=units[:1] - 1))
    sizes = np.diff(starts, append=len(units))
    first = starts[sizes == 2]  # most units are a single pair
    near = first[np.bitwise_count(fps[first] ^ fps[first + 1]) <= distance]
    found = [np.stack([fps[near], fps[near + 1]], axis=1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        if forest := _forest(fps[start : start + size], distance):
            found.append(np.array(forest, np.uint64))
    return np.concatenate(found)


def links(fps: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of column fp, enough to connect all
    that are joined over steps of at most ``distance`` differing bits."""
    # A fingerprint takes few bytes and has many copies, so they are made in many tasks.
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = fps.repartition(tasks, "fp").select("fp", F.explode(_anchors(F.col("fp"), distance)).alias("anchor"))
    sizes = materialize(copies.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "anchors")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    units = (
        copies.join(sizes, "anchor")
        .select("fp", "anchor", F.pmod(F.xxhash64("fp"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "fp")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, fp = np.zeros(0, np.int64), np.zeros(0, np.uint64)  # rows of a unit that may go on
        for batch in chain(batches, [None]):
            if batch is not None:
                unit = np.concatenate([unit, batch.column(0).to_numpy()])
                fp = np.concatenate([fp, batch.column(1).to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(unit, unit[-1])) if batch is not None and len(unit) else len(unit)
            found = _compare(unit[:cut], fp[:cut], distance).view(np.int64)
            unit, fp = unit[cut:], fp[cut:]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(work, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` bits.

    Returns one row per row of ``docs``: the id, fingerprint (16 hex digits) and
    component_id, the smallest id that can be reached over links.  Texts without a word,
    null ones included, have fingerprint zero and link like any other; a text shorter than
    a shingle is one shingle.  Rows without id take part, but name no component.
    """
    rows = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct")
    roots = connected_components(links(distinct, distance))
    nodes = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(F.coalesce("root", "fp").alias("root"), "fp", "first_id", "n")
    nodes = materialize(nodes, "nodes")
    parts = materialize(nodes.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members")), "parts")
    groups = materialize(join_groups(nodes, parts, "root", "members").select("fp", "component_id", "n"), "groups")
    return join_groups(rows, groups, "fp", "n").select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_groups(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its fingerprint of three-word shingles and its group within 3 bits."""
    return near_duplicates(spark.read.parquet(f"{path}/documents.parquet"), shingle=3, distance=3)
