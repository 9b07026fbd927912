"""Approximate analytics against exact answers computed from the same tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mealgrid.functions.orders import distinct_lines, invoices
from mealgrid.plans import analytics
from mealgrid.sources.tables import Tables
from tests.compare import duckdb_result


def test_distinct_customer_estimates_are_close_and_small_counts_exact(spark, sf001):
    got = {(r[0], r[1], r[2]): r[3] for r in analytics.approx_distinct_customers(spark, sf001).collect()}
    exact = duckdb_result(sf001, analytics.MONTHLY_DISTINCT_CUSTOMERS_SQL)
    want = {(r.restaurant_id, r.year, r.month): r.customers_estimate for r in exact.itertuples()}
    assert got.keys() == want.keys()
    for key, n in want.items():
        if n <= 10:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_invoice_quantiles_fall_within_one_percent_of_rank(spark, sf001):
    t = Tables.read(spark, sf001)
    amounts = (
        invoices(t)
        .join(t.food_order.select(F.col("id").alias("order_id"), "restaurant_id"), "order_id")
        .groupBy("restaurant_id")
        .agg(F.sort_array(F.collect_list("amount")).alias("a"))
        .collect()
    )
    sorted_amounts = {r["restaurant_id"]: r["a"] for r in amounts}
    for r in analytics.approx_order_value_quantiles(t).collect():
        a = sorted_amounts[r["restaurant_id"]]
        n = len(a)
        assert r["invoice_count"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            window = a[max(0, target - 1 - slack): min(n, target + slack)]
            assert value in window


def test_heavy_hitters_cover_every_product_above_one_percent(spark, odd_dir):
    t = Tables.read(spark, odd_dir)
    counts = {r["product_id"]: r["count"] for r in distinct_lines(t).groupBy("product_id").count().collect()}
    total = sum(counts.values())
    got = {r["product_id"]: r["lines_estimate"] for r in analytics.heavy_hitter_products(t).collect()}
    for product, n in counts.items():
        if n >= 0.01 * total:
            assert abs(got[product] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert product not in got
