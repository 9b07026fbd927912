"""Streaming jobs give the batch answer, and a second run over the same progress adds nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from mealgrid.functions.orders import distinct_lines, line_value
from mealgrid.sources.tables import Tables
from mealgrid.streaming.feedback import stream_feedback_digest
from mealgrid.streaming.orders import stream_order_ingest
from mealgrid.streaming.revenue import stream_hourly_revenue


def test_order_ingest_matches_batch_and_survives_a_restart(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="order-ingest-")
    first = {r["order_id"]: (r["line_count"], r["items_value"]) for r in stream_order_ingest(spark, odd_dir, out).collect()}
    again = {r["order_id"]: (r["line_count"], r["items_value"]) for r in stream_order_ingest(spark, odd_dir, out).collect()}
    assert first == again
    t = Tables.read(spark, odd_dir)
    sums = distinct_lines(t).groupBy("order_id").agg(F.count("*").alias("n"), F.sum(line_value()).alias("v"))
    want = {
        r["id"]: (r["n"] or 0, r["v"] or 0)
        for r in t.food_order.dropDuplicates(["id"]).join(sums, F.col("id") == F.col("order_id"), "left").collect()
    }
    assert first.keys() == want.keys()
    assert all(first[k][0] == want[k][0] and first[k][1] == want[k][1] for k in want)


def test_hourly_revenue_and_digest_run_twice_to_the_same_table(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="hourly-")
    a = sorted(map(tuple, stream_hourly_revenue(spark, odd_dir, out).collect()))
    b = sorted(map(tuple, stream_hourly_revenue(spark, odd_dir, out).collect()))
    assert a == b and len(a) > 0
    out2 = tempfile.mkdtemp(prefix="digest-")
    c = sorted(map(tuple, stream_feedback_digest(spark, odd_dir, out2).collect()))
    d = sorted(map(tuple, stream_feedback_digest(spark, odd_dir, out2).collect()))
    assert c == d and len(c) > 0


def test_continuous_trigger_processes_the_same_input(spark, odd_dir):
    from mealgrid.streaming.revenue import read_hourly_revenue, start_hourly_revenue

    out = tempfile.mkdtemp(prefix="hourly-continuous-")
    query = start_hourly_revenue(spark, odd_dir, out, available_now=False, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    once = tempfile.mkdtemp(prefix="hourly-once-")
    assert sorted(map(tuple, read_hourly_revenue(spark, out).collect())) == sorted(
        map(tuple, stream_hourly_revenue(spark, odd_dir, once).collect())
    )
