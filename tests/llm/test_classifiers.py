"""Quality and language classifiers: accuracy on held-out texts, and odd rows."""

import os
import random

import numpy as np
import pytest

from mealgrid.llm import language_id, quality_model
from mealgrid.llm.language_id import document_languages, predict
from mealgrid.llm.quality_model import quality_scores
from mealgrid.llm.text import Spans, char_ngrams, chunks

ODD = [(1, None, None, "a"), (2, "", "en", None), (3, " 12 .", "en", None), (None, "the cat", "en", None), (4, "é" * 100_000, None, None), (4, "é", None, None)]
DDL = "doc_id bigint, text string, lang string, score string"


def test_quality_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [r for r in quality_scores(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert len(held) > 50 and np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95
    assert quality_scores(spark, sf001).orderBy("doc_id").first() == quality_scores(spark, sf001).orderBy("doc_id").first()


def test_languages_of_held_out_documents(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, sf001).collect() if r.held_out]
    assert len(held) > 100 and np.mean([r.lang_pred == langs[r.doc_id] for r in held]) > 0.97
    assert all(0 < r.score <= 1 for r in held)


def test_odd_rows(spark, sf001):
    docs = spark.createDataFrame(ODD, DDL)
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    got = predict(docs.drop("score"), language_id.train(known)).collect()
    assert [(r.lang_pred, r.score) for r in got[:3]] == [("und", 0.0)] * 3
    assert all(r.lang_pred in {"en", "de", "fr", "es"} for r in got[3:])
    # Nothing to learn from: no language, and even odds.
    nothing = language_id.train(docs.limit(0).drop("score"))
    assert {r.lang_pred for r in predict(docs.drop("score"), nothing).collect()} == {"und"}
    labels = spark.createDataFrame([(9, None)], "doc_id bigint, label int")
    scored = quality_model.score(docs, quality_model.train(docs, labels)).collect()
    assert len(scored) == len(ODD) and {r["__score"] for r in scored} == {0.5}
    assert quality_model.score(docs.limit(0), quality_model.train(docs, labels)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5])
def test_character_runs_stay_within_texts(n):
    import pyarrow as pa

    rng = random.Random(n)
    texts = ["", None, *("".join(rng.choice("aé日😀 ") for _ in range(rng.randrange(12))) for _ in range(50))]
    ((_, data, offsets),) = chunks(pa.array(texts))
    hashes, first = char_ngrams(data, offsets, Spans(data), n)
    seen = {}
    for i, text in enumerate(texts):
        runs = [text[j : j + n] for j in range(len(text) - n + 1)] if text else []
        assert len(runs) == first[i + 1] - first[i]
        for run, h in zip(runs, hashes[first[i] :].tolist()):
            assert seen.setdefault(run, h) == h
    assert len(set(seen.values())) == len(seen)
