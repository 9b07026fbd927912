"""Rows are dealt out in tasks that stay small however large a table is."""

from __future__ import annotations

import contextlib
import io

import pytest

from mealgrid.operators import partitions
from mealgrid.plans import categories, demand, features, pricing, quality, reconciliation, settlement
from mealgrid.sources.schemas import DDL
from mealgrid.sources.tables import Tables
from tests.rows import D, line, order, tables, ts

AT = "2026-06-01"
QUERIES = {
    "validate_tables": quality.validate_tables,
    "reconcile_payments": reconciliation.reconcile_payments,
    "category_products": lambda t: categories.category_products(t, AT),
    "settle_open_orders": lambda t: settlement.settle_open_orders(t, AT),
    "category_revenue": lambda t: categories.category_revenue(t, AT),
    "order_totals": pricing.order_totals,
    "recommend_dishes": lambda t: demand.recommend_dishes(t, AT),
    "feature_usage_overview": features.feature_usage_overview,
}


def _plan(df) -> str:
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain("formatted")
    return plan.getvalue()


def test_partitions_follow_the_number_of_rows(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    assert partitions.spread(df, ["k"], 100 * partitions.ROWS_PER_TASK).rdd.getNumPartitions() == 100


@pytest.mark.parametrize("name", QUERIES)
def test_many_order_lines_get_many_tasks(spark, tmp_path, monkeypatch, name):
    since = ts("2024-01-01")
    made = tables(
        spark,
        food_order=[order(1, 7, "2025-01-01 10:00:00")],
        order_item=[line(i, 1, 10, 1, "5.00") for i in range(99)],
        product=[(10, "P", "Soup", "", since, None, 1, [], [])],
        restaurant=[(1, "R", "Inn", None, since, None, 0, 1440, False, 1, (1, *[None] * 9), [(10, 1, "All", False, since, None)])],
        price_component=[(1, None, 1, since, None, "price", D("5.00"), None, 10, *[None] * 8, 1)],
    )
    for table in DDL:
        made.table(table).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    assert "REPARTITION_BY_NUM" in _plan(QUERIES[name](Tables.read(spark, str(tmp_path))))


def test_open_orders_are_found_once(spark, sf001):
    """No check or total of an open order brings the payments into its tasks again."""
    plan = _plan(settlement.settle_open_orders(Tables.read(spark, sf001), AT))
    assert "open_orders" in plan and "payment.parquet" not in plan
