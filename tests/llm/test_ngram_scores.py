"""Language-model scores against plain counts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mealgrid.llm import ngram_scores
from mealgrid.llm.ngram_scores import score, train

DDL = "doc_id bigint, text string, held_out boolean, score string"


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


@pytest.mark.parametrize("frequent", [5, 1 << 22])
def test_base_and_model_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_scores, "FREQUENT", frequent)
    rng = random.Random(8)
    word = lambda: rng.choice(["The", "the", "É", "a", "cat"]) + (str(int(rng.paretovariate(0.7))) if rng.random() < 0.6 else "")
    rows = [(0, None, False, "x"), (1, "", True, None), (2, " \n", False, None), (3, "z" * 9999, True, None), (None, "the cat", False, None)]
    rows += [(i, " ".join(word() for _ in range(rng.randrange(120))), i % 7 == 0, None) for i in range(10, 250)]
    rows.append((11, rows[20][1], True, None))
    docs = spark.createDataFrame(rows, DDL).repartition(4)
    model, counts = train(docs.filter("NOT held_out"), filter_bits=20)
    got = score(docs, model, counts).collect()
    assert len(got) == len(rows)

    c, pairs = Counter(), Counter()
    for _, text, out, _ in rows:
        if not out:
            seen = tokens(text)
            c.update(seen)
            pairs.update(zip([None, *seen], seen))
    total = sum(c.values())
    assert all(r.train_tokens == total for r in got)
    quantised = lambda n: (3 * 2 ** (n.bit_length() - 1) - 1) / 2 if n else 0
    expected = []
    for doc_id, text, out, _ in rows:
        seen = tokens(text)
        low = total + 0.1 * (len(c) + 1)
        base = sum(math.log10((c[t] + 0.1) / low) for t in seen)
        full = 0
        for v, w in zip([None, *seen], seen):
            both = min(map(quantised, (pairs[v, w], c[v], c[w])))
            full += math.log10((both + 20 * (quantised(c[w]) + 0.1) / low) / (quantised(c[v]) + 20))
        expected.append((doc_id or -1, out, len(seen), sum(c[t] > 0 for t in seen), base, full))
    close = 0
    for r, e in zip(sorted(got, key=lambda r: (r.doc_id or -1, r.held_out, r.n_tokens)), sorted(expected)):
        assert (r.doc_id or -1, r.held_out, r.n_tokens, r.n_known) == e[:4]
        assert r.base_score == pytest.approx(e[4])
        close += r.score == pytest.approx(e[5], rel=0.02)
    assert close > 0.97 * len(rows)  # the filter may hold a pair that was never seen


def test_pairs_seen_once_are_held_however_large_the_filter(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "SEGMENT_TOKENS", 50)
    docs = spark.createDataFrame([(i, "a b " * 20 + f"x{i} y{i}", False, None) for i in range(2000)], DDL)
    model, counts = train(docs, filter_bits=14)
    assert len(model.filter.parts) > 10
    seen = [(i, f"x{i} y{i}", True, None) for i in range(300)]
    apart = [(1000 + i, f"x{i} y{i + 1}", True, None) for i in range(300)]
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(seen + apart, DDL), model, counts).collect()}
    assert sum(got[i] > got[1000 + i] + 1 for i in range(300)) > 285  # the filter may hold a pair that was never seen
    few = score(spark.createDataFrame(seen + apart, DDL), model, counts, together=40)
    assert {r.doc_id: r.score for r in few.collect()} == pytest.approx(got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DDL)
    model, counts = train(none, filter_bits=20)
    assert score(none, model, counts).count() == 0
    row = score(none.unionByName(spark.createDataFrame([(1, "a", True, None)], DDL)), model, counts).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0.0)


def test_held_out_text_is_likelier_than_its_shuffled_words(spark):
    rng = random.Random(1)
    phrases = [[f"w{rng.randrange(300)}" for _ in range(8)] for _ in range(60)]
    text = lambda: sum((rng.choice(phrases) for _ in range(12)), [])
    rows = [(i, " ".join(text()), False, None) for i in range(400)]
    for i in range(1000, 1100, 2):
        seen = text()
        rows += [(i, " ".join(seen), True, None), (i + 1, " ".join(rng.sample(seen, len(seen))), True, None)]
    docs = spark.createDataFrame(rows, DDL)
    got = {r.doc_id: r.score for r in score(docs, *train(docs.filter("NOT held_out"), 22)).filter(F.col("held_out")).collect()}
    assert all(got[i] > got[i + 1] for i in range(1000, 1100, 2))
