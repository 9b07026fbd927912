"""Array operations over the texts of an Arrow batch: words, spans and their hashes.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than space and
\\x09-\\x0D, which splits no character.  Every span of a batch is hashed in constant time
from one running sum, so that hashing all words or n-grams costs a few passes over the
bytes instead of a Python call for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of rows with texts that are handed to a Python worker at once, unless one row has more.
BATCH_BYTES = 8 << 20
#: Texts are taken together up to this many bytes; a longer text is handled alone.
CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15


def map_texts(
    docs: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``docs.mapInArrow`` with batches limited by their bytes, since texts differ in length.

    The limit is a setting of the session and stays in force there.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs.mapInArrow(work, schema)


class Remembered(dict):
    """Results of ``make`` for the keys asked for lately, at most twice ``size`` of them.

    When ``size`` new ones have come together, those not asked for since the time before
    are forgotten, so frequent keys stay.
    """

    def __init__(self, make: Callable[[str], bytes], size: int) -> None:
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        self[key] = found
        return found


SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; those that a chunk of usual size needs are kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 2), base % 2**64, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        _powers[base] = have[: CHUNK_BYTES + 2].copy()
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of consecutive texts; nulls count as empty."""
    texts = texts.fill_null("") if pa.types.is_string(texts.type) else texts.cast(pa.string()).fill_null("")
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, "right")) - 1)
        yield at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


class Spans:
    """Constant-time hashes of any byte ranges of ``data``."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        self.up = powers(BASE, n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(pow(BASE, -1, 2**64), n)[:-1], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.up[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = SEPARATOR[data]
    before, after = gap[:-2].copy(), gap[2:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = True, True
    solid = ~gap[1:-1]
    starts = np.flatnonzero(solid & before)
    return starts, np.flatnonzero(solid & after) + 1, np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive items; shorter input has none.

    Runs are joined from runs of half the length, so the cost grows with log(length).
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out, done, part, span, bits = np.zeros(len(hashes) - length + 1, np.uint64), 0, hashes, 1, length
    while bits:
        if bits & 1:
            out = out * np.uint64(pow(BASE, span, 2**64)) + part[done : done + len(out)]
            done += span
        bits >>= 1
        if bits:
            part = part[:-span] * np.uint64(pow(BASE, span, 2**64)) + part[span:]
            span *= 2
    return mix(out)


def char_ngrams(data: np.ndarray, offsets: np.ndarray, spans: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` characters within a text, and where each text's begin."""
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(starts[:-1], offsets)
    count = np.maximum(np.diff(first) - n + 1, 0)
    inside = np.repeat(first[:-1], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return spans.hash(starts[inside], starts[inside + n]), np.append(0, np.cumsum(count))
