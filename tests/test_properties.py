"""Property tests with generated carts and request batches."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mealgrid.plans import bulk, pricing
from tests.rows import adj, line, order, tables, ts

amounts = st.decimals(min_value=Decimal("0.01"), max_value=Decimal("50"), places=2)
rates = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("0.9"), places=4)
adjustment = st.tuples(st.sampled_from([1, 2, 3, 4, 5, 6]), st.one_of(st.tuples(st.just("amount"), amounts), st.tuples(st.just("rate"), rates)))


def _fold(start: Decimal, adjs) -> Decimal:
    total = start
    for kind, (how, value) in adjs:
        if how == "amount":
            total = total - value if kind == 1 else total + value
        else:
            total = total * (1 - value) if kind == 1 else total * (1 + value)
    return max(total, Decimal(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    price=amounts,
    qty=st.integers(min_value=1, max_value=5),
    line_adjs=st.lists(adjustment, max_size=4),
    order_adjs=st.lists(adjustment, max_size=3),
)
def test_compounding_subtotal_matches_a_decimal_fold(spark, price, qty, line_adjs, order_adjs):
    # Generated carts: one line with adjustments numbered in list order, then order ones.
    stored = []
    for i, (kind, (how, value)) in enumerate(line_adjs, start=1):
        stored.append(adj(i, 101, kind, amount=str(value)) if how == "amount" else adj(i, 101, kind, pct=str(value)))
    for i, (kind, (how, value)) in enumerate(order_adjs, start=100):
        stored.append(adj(i, None, kind, amount=str(value)) if how == "amount" else adj(i, None, kind, pct=str(value)))
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-01-01 10:00:00", adjustments=stored)],
        order_item=[line(101, 1, 10, qty, str(price))],
    )
    line_total = price * qty
    unrounded_line = line_total
    for kind, (how, value) in line_adjs:
        if how == "amount":
            unrounded_line = unrounded_line - value if kind == 1 else unrounded_line + value
        else:
            unrounded_line = unrounded_line * (1 - value) if kind == 1 else unrounded_line * (1 + value)
    unrounded_line = max(unrounded_line, Decimal(0))
    want = _fold(unrounded_line, order_adjs)
    got = pricing.order_subtotals(t).collect()[0]["subtotal"]
    assert abs(got - want) <= Decimal("0.01")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    order_ids=st.lists(st.integers(min_value=1, max_value=6), min_size=1, max_size=12),
)
def test_every_dispatch_request_gets_exactly_one_outcome(spark, order_ids):
    t = tables(
        spark,
        food_order=[order(i, 7, "2025-01-01 10:00:00", order_type=1 + (i % 2)) for i in range(1, 5)],
        payment=[(i, 1, ts("2025-01-01 10:00:00"), None, Decimal("5.00"), "{}", (100 + i, i, ts("2025-01-01 10:00:00"), Decimal("5.00"))) for i in (1, 2, 3)],
    )
    reqs = spark.createDataFrame(
        [(r, o, 1, 1, dt.datetime(2025, 1, 1, 11) + dt.timedelta(minutes=r)) for r, o in enumerate(order_ids, start=1)],
        "request_id bigint, order_id bigint, address_id bigint, vendor_id bigint, requested_at timestamp_ntz",
    )
    out = bulk.dispatch_orders(t, reqs).collect()
    assert sorted(r["request_id"] for r in out) == list(range(1, len(order_ids) + 1))
    accepted = [r for r in out if r["outcome"] == "accepted"]
    # An order is dispatched at most once, and only paid delivery orders are: orders 2
    # and 4 are deliveries (odd ids are pickups) and orders 1-3 are paid.
    by_request = dict(enumerate(order_ids, start=1))
    dispatched = [by_request[r["request_id"]] for r in accepted]
    assert len(dispatched) == len(set(dispatched))
    assert set(dispatched) == ({2} & set(order_ids))
