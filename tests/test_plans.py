"""Physical plan checks: built-in expressions only, no cartesian products of facts,
period filters reaching the Parquet scan, and results independent of partitioning."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mealgrid.plans import analytics, categories, features, geography, menus, payments, pricing, quality, views
from mealgrid.sources.tables import Tables

QUERIES = [
    ("city_orders", lambda t: views.city_orders(t)),
    ("state_ranking", lambda t: geography.state_ranking(t)),
    ("feature_group_popularity", lambda t: features.feature_group_popularity(t)),
    ("category_revenue", lambda t: categories.category_revenue(t, "2026-06-01")),
    ("menu_revenue", lambda t: menus.menu_revenue(t)),
    ("order_totals", lambda t: pricing.order_totals(t)),
    ("product_base_prices", lambda t: pricing.product_base_prices(t)),
    ("item_voucher_candidates", lambda t: pricing.item_voucher_candidates(t)),
    ("validate_redemptions", lambda t: quality.validate_redemptions(t, "2027-01-01")),
    ("restaurant_daily_kpis", lambda t: analytics.restaurant_daily_kpis(t)),
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name,build", QUERIES, ids=[q[0] for q in QUERIES])
def test_plans_use_no_python_and_no_cartesian_product(spark, sf001, name, build):
    plan = _plan(build(Tables.read(spark, sf001)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert marker not in plan, (name, marker)


def test_period_filter_reaches_the_scan(spark, sf001):
    plan = _plan(payments.payment_ledger(Tables.read(spark, sf001), 2025, 3))
    assert "GreaterThanOrEqual(paid_at,2025-03-01T00:00)" in plan
    assert "LessThan(paid_at,2025-04-01T00:00)" in plan


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    t = Tables.read(spark, sf001)
    scattered = t.with_frames(
        order_item=t.order_item.repartition(13, "product_id"),
        food_order=t.food_order.repartition(7),
        payment=t.payment.repartition(5, "paid_at"),
    )
    for build in (lambda x: pricing.order_totals(x), lambda x: views.city_orders(x), lambda x: payments.payment_ledger(x)):
        assert sorted(map(tuple, build(t).collect())) == sorted(map(tuple, build(scattered).collect()))


def test_scans_read_only_the_needed_nested_fields(spark, sf001):
    t = Tables.read(spark, sf001)
    totals = _plan(pricing.order_totals(t))
    assert "features:array<struct<quantity:int,unit_price:decimal(18,2)>>" in totals
    assert "remarks" not in totals
    cities = _plan(views.city_orders(t))
    assert "addresses:array<struct<address_id:bigint,city:string,state:string>>" in cities
    ledger = _plan(payments.payment_ledger(t, 2025, 3))
    assert "invoice:struct<id:bigint>" in ledger


def test_price_rules_of_lines_are_judged_in_compiled_code(spark, sf001):
    """Rules within a list would be interpreted one by one, for every order line."""
    assert "lambda" not in _plan(pricing.item_adjustments(Tables.read(spark, sf001)))


def test_orders_meet_their_subscriptions_without_copies(spark, sf001):
    """Orders are read twice for their plans, and only subscriptions are copied."""
    plan = _plan(pricing.order_context(Tables.read(spark, sf001)))
    scans = re.findall(r"\nLocation: .*/(\w+)\.parquet", plan)
    assert sorted(scans) == ["food_order", "food_order", "monthly_subscription"]
    assert len(re.findall(r"\n\(\d+\) Generate", plan)) == 1


def test_lines_meet_their_base_price_in_one_join(spark, sf001):
    """Lines are read once, and joined only to their orders and to the prices."""
    plan = _plan(pricing.product_base_prices(Tables.read(spark, sf001)))
    assert len(re.findall(r"\nLocation: .*/order_item\.parquet", plan)) == 1
    assert len(re.findall(r"\n\(\d+\) \w+Join", plan)) == 2


def test_addons_are_listed_within_their_lines(spark, sf001):
    """Not grouped anew, and without the entries' other fields."""
    plan = _plan(pricing.feature_base_prices(Tables.read(spark, sf001)))
    assert "remarks" not in plan
    assert "HashAggregate" not in plan
