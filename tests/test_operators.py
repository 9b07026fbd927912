"""Operators and column functions: positions, month arithmetic, codes, interval joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from mealgrid.functions.dates import add_months_eom
from mealgrid.operators import ranking
from mealgrid.operators.ranking import bucketed_positions, range_positions
from mealgrid.session import materialize


def test_bucketed_positions_equal_a_global_row_number(spark):
    rows = [(g, i, (i * 7919) % 23) for g in ("a", "b") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, i int, k int")
    got = bucketed_positions(df, ["g"], [F.col("k") % 5], [F.col("k"), F.col("i")], name="pos").collect()
    for g in ("a", "b"):
        mine = sorted((r["k"] % 5, r["k"], r["i"], r["pos"]) for r in got if r["g"] == g)
        assert [r[3] for r in mine] == list(range(1, 201))


def test_range_positions_spread_one_busy_moment_over_many_tasks(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ranking, "materialize", lambda df, name: written.append(materialize(df, name)) or written[-1])
    rows = [(g, 7, i) for g, n in (("a", 900), ("b", 1), (None, 90)) for i in range(n)]
    got = range_positions(spark.createDataFrame(rows, "g string, t int, i int"), ["t", "i"], ["g"])
    assert sorted((r.g or "", r.i, r.position) for r in got.collect()) == sorted((g or "", i, i + 1) for g, _, i in rows)
    assert written[0].filter("g = 'a'").select(F.input_file_name()).distinct().count() > 4
    whole = range_positions(spark.createDataFrame(rows, "g string, t int, i int"), [F.desc("i"), "g"], name="n").orderBy("n").collect()
    assert [r.n for r in whole] == list(range(1, len(rows) + 1)) and [r.i for r in whole] == sorted((i for *_, i in rows), reverse=True)
    assert range_positions(spark.createDataFrame([], "i int"), ["i"]).collect() == []


def test_month_addition_keeps_time_and_month_ends(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 31, 8, 30), 1), (dt.datetime(2025, 2, 28, 8, 30), 1), (dt.datetime(2025, 1, 15, 0, 0), 13)],
        "t timestamp_ntz, n int",
    )
    got = [r[0] for r in df.select(add_months_eom(F.col("t"), F.col("n"))).collect()]
    assert got == [dt.datetime(2025, 2, 28, 8, 30), dt.datetime(2025, 3, 31, 8, 30), dt.datetime(2026, 2, 15, 0, 0)]


def test_bucketed_running_sum_equals_a_window_sum(spark):
    from mealgrid.operators.ranking import bucketed_running_sum

    rows = [("v", i, (i * 31) % 17, i % 3 == 0) for i in range(150)]
    df = spark.createDataFrame(rows, "g string, i int, k int, ok boolean")
    got = bucketed_running_sum(
        df, ["g"], [F.col("k") % 4], [F.col("k"), F.col("i")], F.col("ok").cast("int"), "before"
    ).collect()
    ordered = sorted(got, key=lambda r: (r["k"] % 4, r["k"], r["i"]))
    running = 0
    for r in ordered:
        assert r["before"] == running
        running += int(r["ok"])
