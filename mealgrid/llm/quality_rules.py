"""Rule-based quality checks in DataFrame expressions only.

Beside fixed limits on short and repetitive texts, a document is held against what is
usual: its shares of character classes and of common words are compared with those of clean
texts of each language by Jensen-Shannon distance, and a document that is far from every
language is dropped.  Texts too short for a stable histogram are not judged by it, nor are
those that no reference fits: texts in scripts without upper and lower case, and texts that
have frequent words of their own, as any language has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.session import materialize

GAP = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "in", "der", "die", "und", "von", "zu", "de", "la", "le", "et", "les", "que", "el", "los", "en")
WINDOW = 5
#: Characters and words from which on the two histograms count, and the largest distances.
#: A text without any common word is 0.25 from a language where they are an eighth of all.
MIN_CHARS, MIN_WORDS = 500, 100
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.235
#: A text's five most frequent words make up at least this share of it in ordinary prose.
MIN_OWN_SHARE = 0.08

#: Shares of character classes and of common words, as ``language_references`` gives them for
#: long texts of good quality.  They are fixed, so that no amount of junk becomes usual.
REFERENCES = {
    "en": (
        [0.0142, 0.7943, 0.0009, 0.1665, 0.0, 0.0242, 0.0],
        [0.05, 0.0264, 0.0216, 0.0157, 0.0109, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0025, 0.8728],
    ),
    "de": (
        [0.0131, 0.8095, 0.0007, 0.1546, 0.0, 0.0221, 0.0],
        [0.0001, 0.0001, 0.0, 0.0, 0.0153, 0.0496, 0.026, 0.0208, 0.0107, 0.0091, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0032, 0.8649],
    ),
    "fr": (
        [0.0143, 0.7937, 0.0014, 0.1665, 0.0, 0.0242, 0.0],
        [0.0002, 0.0001, 0.0001, 0.0, 0.0001, 0.0, 0.0, 0.0, 0.0, 0.0, 0.051, 0.0271, 0.0203, 0.0153, 0.0125, 0.006, 0.0, 0.0, 0.0099, 0.8576],
    ),
    "es": (
        [0.0141, 0.7996, 0.0009, 0.1618, 0.0, 0.0236, 0.0],
        [0.0004, 0.0001, 0.0, 0.0001, 0.0, 0.0001, 0.0, 0.0001, 0.0, 0.0, 0.0512, 0.0257, 0.0, 0.0, 0.0, 0.0206, 0.0145, 0.0094, 0.0131, 0.8648],
    ),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, "")).cast("bigint")


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        again = lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
        starts = F.array_sort(F.transform(_let(placed, again), lambda x: x["i"]))
        # Each start adds the words since the last one, five at most.
        begin = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last"))
        return F.aggregate(starts, begin, step, lambda a: a["n"])

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    found = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= WINDOW, found).otherwise(0).cast("bigint")


def _frequent_words(words: Column) -> Column:
    """How many of ``words`` are one of the five most frequent that consist of letters alone."""

    def largest(sorted_: Column) -> Column:
        begins = F.filter(F.sequence(F.lit(0), F.size(sorted_)), lambda i: ~F.get(sorted_, i).eqNullSafe(F.get(sorted_, i - 1)))
        sizes = _let(begins, lambda b: F.transform(b, lambda at, i: F.coalesce(F.get(b, i + 1) - at, F.lit(0))))
        return F.aggregate(F.slice(F.sort_array(sizes, asc=False), 1, 5), F.lit(0), lambda a, n: a + n)

    return _let(F.array_sort(F.filter(words, lambda w: w.rlike(r"^\p{L}+$"))), largest).cast("bigint")


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts of each text, among them the two histograms: ``chars`` (upper-case letters,
    lower-case letters, digits, white space, symbols, others) and ``common`` words.

    ``caseless`` counts letters of scripts without case, and ``n_frequent`` the text's own most
    frequent words where it has few of the common ones."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = F.filter(F.split(text, GAP + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{GAP[1:]}"))

    def of_words(words: Column) -> Column:
        hits = F.filter(words, lambda w: w.isin(*COMMON_WORDS))
        each = lambda h: F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda c: F.size(F.filter(h, lambda w: w == c)).cast("bigint"))
        few = 10 * F.size(hits) < F.size(words)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), _repeated_words(words).alias("n_repeat_words"), _let(hits, each).alias("common"),
            F.when(few & (F.size(words) >= MIN_WORDS), _frequent_words(words)).alias("n_frequent"),
        )

    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).alias("lang"),
        F.length(text).cast("bigint").alias("n_chars"),
        _count(text, GAP + "+").alias("word_chars"),
        _count(text, f"[^{SYMBOLS}]+").alias("n_symbols"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")).alias("n_dup_lines"),
        *[_count(text, rf"\P{{{c}}}+").alias(c) for c in ("Lu", "Ll", "Nd")],
        # Their letters take two bytes or more.
        F.when(2 * F.octet_length(text) > 3 * F.length(text), _count(text, r"[^\p{Lo}\p{M}]+")).otherwise(0).alias("caseless"),
        _let(split, of_words).alias("w"),
    )
    known = ["Lu", "Ll", "Nd", "gaps", "n_symbols"]
    rest = F.col("n_chars") - sum((F.col(c) for c in known), F.lit(0))
    return counted.withColumn("gaps", F.col("n_chars") - F.col("word_chars")).select(
        "doc_id", "lang", "n_chars", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        F.array(*known, F.greatest(rest, F.lit(0))).alias("chars"), F.col("w.common").alias("common"),
        "caseless", "w.n_frequent",
    )


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of ``total``, with what is left of it as a last share."""
    shares = F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def language_references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Mean shares of character classes and common words over the long enough documents of
    each language; rows without a language form one of their own."""
    long = measured.filter((F.col("n_chars") >= MIN_CHARS) & (F.col("n_words") >= MIN_WORDS))
    shares = long.select("lang", _shares(F.col("chars"), F.col("n_chars")).alias("c"), _shares(F.col("common"), F.col("n_words")).alias("w"))
    mean = lambda c, n: F.array(*[F.avg(F.col(c)[i]) for i in range(n)])
    rows = shares.groupBy("lang").agg(mean("c", 7).alias("c"), mean("w", len(COMMON_WORDS) + 1).alias("w")).collect()
    return [(r.c, r.w) for r in rows]


def judge(measured: DataFrame, references: Sequence[tuple[list[float], list[float]]]) -> DataFrame:
    """Add char_distance and word_distance to the nearest reference (null for texts that are
    too short or that no reference fits), base_failed and kept."""

    def nearest(shares: Column, which: int) -> Column:
        found = [jensen_shannon(shares, F.array(*map(F.lit, r[which]))) for r in references]
        return F.array_min(F.array(*found)) if found else F.lit(None).cast("double")

    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = lambda c, limit: F.coalesce(F.col(c) > limit, F.lit(False))
    cased = 2 * F.col("caseless") <= F.col("word_chars")
    own_words = F.coalesce(F.col("n_frequent") >= MIN_OWN_SHARE * F.col("n_words"), F.lit(False))
    return (
        measured.withColumn("char_distance", F.when((F.col("n_chars") >= MIN_CHARS) & cased, nearest(_shares(F.col("chars"), F.col("n_chars")), 0)))
        .withColumn("word_distance", F.when((F.col("n_words") >= MIN_WORDS) & cased & ~own_words, nearest(_shares(F.col("common"), F.col("n_words")), 1)))
        .withColumn("base_failed", base)
        .withColumn("kept", ~base & ~far("char_distance", MAX_CHAR_DISTANCE) & ~far("word_distance", MAX_WORD_DISTANCE))
    )


def apply_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    references: Sequence[tuple[list[float], list[float]]] | None = None,
) -> DataFrame:
    """Measure and judge every row of ``docs`` against ``references``.

    Without them they are taken from ``docs`` itself, which suits clean texts in languages
    that REFERENCES lacks; junk among them would shift what is usual.
    A null text counts as empty and fails, as any text under ten words does.  Repeated rows
    are judged alike; an empty table gives no rows.
    """
    measured = materialize(measures(docs, id_col, text_col, lang_col), "measures")
    return judge(measured, language_references(measured) if references is None else references)


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, by the fixed REFERENCES."""
    return apply_rules(spark.read.parquet(f"{path}/documents.parquet"), references=list(REFERENCES.values())).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance"
    )
