"""Exact deduplication: hand-built batches and a plain Python recount."""

import hashlib

from mealgrid.llm.exact_dedup import DigestIndex, deduplicate
from mealgrid.session import work_dir

DDL = "doc_id bigint, text string, keep_id string"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_largest_id_stays_and_null_is_empty(spark):
    rows = [(1, "a", "x"), (5, "a", None), (3, "a", "y"), (2, None, "z"), (4, "", None), (9, "A", None), (8, "é" * 50_000, None)]
    got = {r.doc_id: r for r in deduplicate(spark.createDataFrame(rows, DDL)).collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == {
        1: (5, 3, False), 5: (5, 3, True), 3: (5, 3, False), 2: (4, 2, False), 4: (4, 2, True), 9: (9, 1, True), 8: (8, 1, True),
    }
    assert all(got[i].text_sha256 == sha(t) for i, t, _ in rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "b", None)]
    got = sorted(deduplicate(spark.createDataFrame(rows, DDL)).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 2, True), (1, 1, 2, True), (None, None, 1, True)]
    assert deduplicate(spark.createDataFrame([], DDL)).count() == 0


def test_later_batches_are_held_against_the_index(spark):
    index = DigestIndex(spark, work_dir(spark, "index"), buckets=3)
    first = spark.createDataFrame([(1, "a", None), (2, "b", None)], DDL)
    second = spark.createDataFrame([(3, "b", None), (4, "c", None), (7, "c", None)], DDL)
    assert sorted(index.add(first).filter("kept").select("doc_id").collect()) == [(1,), (2,)]
    got = {r.doc_id: (r.keep_id, r.kept) for r in index.add(second).collect()}
    assert got == {3: (2, False), 4: (7, False), 7: (7, True)}
    assert index.read().count() == 3
    # A repeated batch changes nothing and gives the same answer.
    assert {r.doc_id: (r.keep_id, r.kept) for r in index.add(second).collect()} == got
    assert DigestIndex(spark, work_dir(spark, "other"), buckets=3).read().count() == 0
    assert index.read().count() == 3


def test_index_join_does_not_shuffle_the_index(spark):
    index = DigestIndex(spark, work_dir(spark, "index"), buckets=3)
    index.add(spark.createDataFrame([(1, "a", None)], DDL))
    plan = spark.table(index.table).groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
