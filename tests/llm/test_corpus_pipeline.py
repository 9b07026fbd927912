"""The corpus pipeline, stage by stage and as a whole."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_does_its_part(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.schema.names == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs = corpus_pipeline.materialize(out)
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.select("text").distinct().count() == before
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == before


DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def rows_of(spark, texts):
    """Documents (doc_id, text) made up for the tests, with the other columns null."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in texts], DDL)


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_exact_copies_without_or_with_shared_ids(spark):
    texts = [(1, "a"), (5, "a"), (5, "b"), (5, "b"), (None, "c"), (None, "c"), (None, "a"), (7, None), (8, ""), (9, "é" * 70_000)]
    got = left(corpus_pipeline.drop_exact_copies(spark, rows_of(spark, texts), ""))
    assert got == sorted([(5, "a"), (5, "b"), (None, "c"), (8, ""), (9, "é" * 70_000)], key=str)


def test_near_copies_without_or_with_shared_ids(spark):
    words = lambda seed: " ".join(f"w{seed * 1000 + i}" for i in range(400))
    one, two, three = words(1), words(2), words(3)
    texts = [(4, one), (2, one.upper()), (2, two), (2, two), (None, three), (None, three), (None, one), (9, None), (8, " ")]
    got = left(corpus_pipeline.drop_near_copies(spark, rows_of(spark, texts), ""))
    assert got == sorted([(2, one.upper()), (2, two), (None, three), (8, " ")], key=str)


def test_passages_are_cut_and_emptied_documents_go(spark):
    text = " ".join(map(str, range(30)))
    texts = [(1, text), (2, text), (3, "own words  stay " + text), (4, None), (5, ""), (None, "x  y")]
    got = left(corpus_pipeline.cut_repeated_passages(spark, rows_of(spark, texts), ""))
    assert got == sorted([(1, text), (3, "own words stay"), (4, None), (5, ""), (None, "x  y")], key=str)


def test_packing_odd_documents(spark):
    texts = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b"), (4, "word " * 5000)]
    got = corpus_pipeline.pack_sequences(spark, rows_of(spark, texts), "").collect()
    assert sum(r.length for r in got) == 1 + 1 + 2 + 2 + 2 + 5001
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got) == 7


def test_packing_returns_the_tokens_of_whole_sequences(spark):
    texts = [(1, "one text"), (2, None), (None, "two, three"), (4, "word " * 5000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = [i for _, t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]]
    whole = {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, rows_of(spark, texts), "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert len(whole.setdefault(r.sequence_id, [])) == r.offset
        whole[r.sequence_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert sorted(sum(whole.values(), [])) == sorted(expected) and max(map(len, whole.values())) == 4096


def test_quality_stage_keeps_rows_with_missing_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    good = spark.read.parquet(f"{sf001}/labels.parquet").filter("quality = 1").join(docs, "doc_id").first().text
    extra = rows_of(spark, [(None, good), (-1, good), (-1, good), (-2, None), (-3, "")])
    got = corpus_pipeline.drop_low_quality(spark, docs.unionByName(extra), sf001).filter("doc_id IS NULL OR doc_id < 0").collect()
    assert sorted(r.doc_id or 0 for r in got if r.text) == [-1, -1, 0]


def test_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
