"""Grouping spelling variants: words one edit apart, and the common form of each rare one.

Near words are what a composition of three finite-state machines accepts: the minimal
acceptor of the vocabulary, a transducer that makes one edit, and the acceptor again.  Up to
the edit both words take the same path, so the composition splits by the state which a shared
beginning leads to.  Each such state, with the words that pass it, is one unit of work, and
its part of the acceptor is built where the work is done.

A pair that differs early shares its ending instead.  Words are therefore read in both
directions: of two words with one edit between them, half of the shorter one lies before the
edit or behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of at least these many characters share half of that number at one end with all near words.
STEPS = (6, 8, 12, 16, 24, 32)


class Acceptor:
    """The minimal acyclic acceptor of sorted, distinct words.

    State i has the transitions ``moves[i]`` and accepts if ``final[i]``.  States are numbered
    from the ends of the words, so each state's successors come before it.
    """

    def __init__(self, words: list[str]) -> None:
        self.moves: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]  # states of the last word, not yet numbered
        last = ""

        def close(length: int) -> None:
            while len(path) > length + 1:
                moves, final = path.pop()
                key = (final, *moves.items())
                state = known.get(key)
                if state is None:
                    state = known[key] = len(self.moves)
                    self.moves.append(moves)
                    self.final.append(final)
                path[-1][0][last[len(path) - 1]] = state

        for word in words:
            shared, most = 0, min(len(word), len(last))
            while shared < most and word[shared] == last[shared]:
                shared += 1
            close(shared)
            path.extend(({}, False) for _ in range(len(word) - shared))
            path[-1] = (path[-1][0], True)
            last = word
        close(0)
        self.moves.append(path[0][0])
        self.final.append(path[0][1])

    def common(self, a: int, b: int, but: str = "") -> list[str]:
        """Words accepted from both states, without those that begin with ``but``."""
        found, left = [], [(a, b, "")]
        while left:
            a, b, word = left.pop()
            if self.final[a] and self.final[b]:
                found.append(word)
            x, y = self.moves[a], self.moves[b]
            for c in x.keys() & y.keys():
                if word or c != but:
                    left.append((x[c], y[c], word + c))
        return found

    def near_pairs(self) -> list[tuple[str, str]]:
        """All pairs of accepted words with one edit between them, each once.

        Where one word has a character more, the edit is the last place that gives the pair:
        what follows must not begin with that character.
        """
        pairs: list[list[tuple[str, str]]] = []
        for state, moves in enumerate(self.moves):
            found = [(c + a, c + b) for c, to in moves.items() for a, b in pairs[to]]
            options = sorted(moves.items())
            for i, (c, to) in enumerate(options):
                found += [(c + w, w) for w in self.common(to, state, but=c)]
                for d, other in options[:i]:
                    found += [(c + w, d + w) for w in self.common(to, other)]
            pairs.append(found)
        return pairs[-1]


def _step(length: int) -> int:
    return max((s for s in STEPS if s <= length), default=0)


def _units(words: DataFrame) -> DataFrame:
    """(step, back, half, rest, n): words under each half that near words may share with them.

    A word meets those of its own length and up, and as the longer one those a character
    shorter, which may belong to the step before.
    """
    length = F.length("word")
    step = lambda size: F.greatest(*[F.when(size >= s, s) for s in STEPS], F.lit(STEPS[0]))
    both = words.select("word", "n", F.explode(F.array_distinct(F.array(step(length), step(length - 1)))).alias("step"))
    read = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text"))))
    half = (F.col("step") / 2).cast("int")
    texts = both.select("step", "n", read.alias("r")).select("step", "n", "r.back", "r.text")
    return texts.select("step", "back", F.substr("text", F.lit(1), half).alias("half"), F.substr("text", half + 1).alias("rest"), "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for both directions of every pair of ``words`` (word, n) that differ
    by exactly one inserted, deleted or replaced character.

    Words are distinct and have at least ``STEPS[0]`` characters.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, str, int]] = []
        for (step, back, half), unit in groupby(rows(batches), key=lambda r: r[:3]):
            counts = {rest: n for _, _, _, rest, n in unit}
            if len(counts) > 1:
                for a, b in Acceptor(list(counts)).near_pairs():
                    x, y, shorter = half + a, half + b, len(half) + min(len(a), len(b))
                    # Pairs of another step, and those that share their beginning too, are found there.
                    if _step(shorter) != step or (back and x[-len(half) :] == y[-len(half) :]):
                        continue
                    x, y = (x[::-1], y[::-1]) if back else (x, y)
                    found += [(x, y, counts[b]), (y, x, counts[a])]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])

    keys = ["step", "back", "half"]
    return _units(words).repartition(*keys).sortWithinPartitions(*keys, "rest").mapInArrow(work, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms from each word of ``forms`` (word, form) ends.

    Each round doubles the steps that a word has followed.
    """
    state = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        moved = materialize(state.join(ahead, "root", "left"), "roots")
        if moved.filter("__next IS NOT NULL").isEmpty():
            return state
        state = moved.select("word", F.coalesce("__next", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Find for each word of ``words`` (word, n) the more common form it is a variant of.

    The form is the near word of largest n (ties: the smallest in code-point order) if that is
    at least ``ratio`` times the word's own n, else null; ``root`` is where following forms
    ends, the word itself if it has none.  Also returns n_near, the number of near words, and
    form_n, the form's n.  An empty vocabulary gives no rows.
    """
    words = materialize(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.struct("best.form", (-F.col("best.less")).alias("n"))).alias("f")
    )
    judged = materialize(judged.select("word", "n", "n_near", F.col("f.form").alias("form"), F.col("f.n").alias("form_n")), "forms")
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def runs(text: Column, least: int) -> Column:
    """The runs of at least ``least`` Latin letters in ``text``, with A-Z in lower case.

    The range of letters is that of the Latin-1 block and includes its two arithmetic signs.
    """
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))


def word_counts(words: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) of the words with ``shortest`` characters and ``least`` occurrences at least."""
    long = words.filter(F.length("word") >= shortest)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def with_slips(docs: DataFrame, every: int = 199) -> DataFrame:
    """The words of all texts, with a character left out of one in ``every`` of them.

    Which words slip, and where, follows from a checksum of the document's id and the word, so
    the variants to be found are the same in every run.
    """
    found = docs.select("doc_id", F.explode(runs(F.col("text"), 6)).alias("run"))
    check = found.withColumn("h", F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run"))))
    at = (F.col("h") % F.length("run")).cast("int")
    slipped = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    return check.select(F.when(F.col("h") % every == 0, slipped).otherwise(F.col("run")).alias("word"))


def document_words(spark: SparkSession, path: str) -> DataFrame:
    """Every frequent word of the documents with its common form, near words and counts."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    return spelling_variants(word_counts(with_slips(docs)))
