"""Golden cases for totals, compounding subtotals, time-valid prices and vouchers."""

from __future__ import annotations

from decimal import Decimal

from mealgrid.plans import jobs, pricing
from tests.rows import D, adj, line, order, tables, ts


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_additive_total_of_the_worked_example(spark):
    # Two lines (2 x 25.00 and 1 x 15.00), 10% off line 1, a 5.00 fee: 65.00.
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-01-01 10:00:00", adjustments=[adj(1, 101, 1, pct="0.1000"), adj(2, None, 5, amount="5.00")])],
        order_item=[line(101, 1, 10, 2, "25.00"), line(102, 1, 11, 1, "15.00")],
    )
    row = pricing.order_totals(t).collect()[0]
    assert row["items"] == D("65.00")
    assert row["item_adj"] == D("-5.00")
    assert row["order_adj"] == D("5.00")
    assert row["total"] == D("65.00")


def test_totals_count_replays_once_and_handle_empty_orders(spark):
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-01-01 10:00:00"), order(2, 7, "2025-01-02 10:00:00", adjustments=[adj(3, None, 1, amount="4.00")])],
        order_item=[line(101, 1, 10, 1, "10.00", [(5, 2, "1.50")]), line(101, 1, 10, 1, "10.00", [(5, 2, "1.50")]), line(102, 1, 11, 3, None)],
    )
    rows = _by(pricing.order_totals(t), "order_id")
    assert rows[1]["items"] == D("10.00") and rows[1]["addons"] == D("3.00") and rows[1]["total"] == D("13.00")
    assert rows[2]["items"] == D("0.00") and rows[2]["order_adj"] == D("-4.00") and rows[2]["total"] == D("-4.00")


def test_compounding_line_and_order_subtotals(spark):
    # Line 20.00 with a 5.00 add-on and 10% off: 22.50.  An order of 100.00 with -10%
    # then +5%: 94.50.  3.00 with a 5.00 discount floors at 0.00.
    t = tables(
        spark,
        food_order=[
            order(1, 7, "2025-01-01 10:00:00", adjustments=[adj(1, 101, 1, pct="0.1000")]),
            order(2, 7, "2025-01-01 11:00:00", adjustments=[adj(3, None, 2, pct="0.0500"), adj(2, None, 1, pct="0.1000")]),
            order(3, 7, "2025-01-01 12:00:00", adjustments=[adj(4, None, 1, amount="5.00")]),
            order(4, 7, "2025-01-01 13:00:00"),
        ],
        order_item=[
            line(101, 1, 10, 1, "20.00", [(5, 1, "5.00")]),
            line(201, 2, 10, 1, "100.00"),
            line(301, 3, 10, 1, "3.00"),
        ],
    )
    items = _by(pricing.item_subtotals(t), "order_item_id")
    assert items[101]["subtotal"] == D("22.50")
    orders = _by(pricing.order_subtotals(t), "order_id")
    assert orders[1]["subtotal"] == D("22.50")
    assert orders[2]["subtotal"] == D("94.50")
    assert orders[3]["subtotal"] == D("0.00")
    assert orders[4]["subtotal"] == D("0.00")


def _rule(id_, ptype, start, end=None, amount=None, pct=None, product=None, feature=None, qband=None, vband=None,
          restaurant=None, membership=None, voucher=None, vendor=None):
    return (
        id_, None, ptype, None if start is None else ts(start), None if end is None else ts(end), "rule",
        None if amount is None else D(amount), None if pct is None else D(pct),
        product, feature, None, qband, vband, restaurant, membership, voucher, vendor, 1,
    )


def test_base_price_is_the_earliest_rule_valid_at_order_time(spark):
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-03-01 00:00:00"), order(2, 7, "2025-06-01 00:00:00")],
        order_item=[line(101, 1, 10, 1, "12.00"), line(201, 2, 10, 1, "12.00"), line(202, 2, 99, 1, "1.00")],
        price_component=[
            _rule(1, 1, "2025-01-01 00:00:00", "2025-03-01 00:00:00", amount="10.00", product=10),
            _rule(2, 1, "2025-03-01 00:00:00", None, amount="12.00", product=10),
            _rule(3, 1, "2025-02-01 00:00:00", None, amount="11.00", product=10),
            _rule(4, 1, "2025-01-01 00:00:00", None, amount="9.00", product=10, restaurant=1),
        ],
    )
    rows = _by(pricing.product_base_prices(t), "order_item_id")
    # At 1 March rule 1 has ended (upper bound exclusive); rule 3 started earlier than 2.
    assert rows[101]["rule_id"] == 3 and rows[101]["base_price"] == D("11.00") and rows[101]["matches_stored"] is False
    assert rows[201]["rule_id"] == 3
    assert rows[202]["status"] == "no_price" and rows[202]["rule_id"] is None


def test_overlapping_base_prices_take_turns(spark):
    """Also with gaps, ties, replayed lines, lines of missing orders, rules that never apply and a NULL start."""
    spans = [  # (id, from, thru)
        (9, "2025-01-01", "2025-02-01"),
        (2, "2025-01-01", "2025-01-15"),  # the same start: the lower id wins
        (3, "2025-01-10", "2025-01-20"),  # covered by rule 9
        (4, "2025-01-20", "2025-03-01"),
        (5, "2025-04-01", "2025-03-01"),  # ends before it starts
        (6, "2025-05-01", None),
        (7, "2025-06-01", "2025-07-01"),
        (8, None, "2026-01-01"),
    ]
    rules = [_rule(i, 1, start, end, amount=f"{i}.00", product=10) for i, start, end in spans]
    rules += [_rule(i + 100, 1, start, end, amount=f"{i}.00", feature=5) for i, start, end in spans]
    days = ["2024-12-31", "2025-01-01", "2025-01-15", "2025-01-31", "2025-02-01", "2025-02-28", "2025-03-01", "2025-05-01", "2025-06-15", "2031-01-01"]
    want = [None, 2, 9, 9, 4, 4, None, 6, 6, 6]
    lines = [line(i, i, 10, 1, "9.00", [(5, 1, "1.00"), (5, 2, "1.00")]) for i in range(len(days) + 1)]  # the last one's order is missing
    t = tables(spark, food_order=[order(i, 7, d) for i, d in enumerate(days)], order_item=[*lines, lines[2]], price_component=rules)
    rows = sorted(pricing.product_base_prices(t).collect(), key=lambda r: r["order_item_id"])
    assert [r["rule_id"] for r in rows] == want
    assert [r["base_price"] for r in rows] == [id_ and D(f"{id_}.00") for id_ in want]
    assert [r["matches_stored"] for r in rows] == [id_ and id_ == 9 for id_ in want]
    addons = sorted(pricing.feature_base_prices(t).collect(), key=lambda r: r["order_item_id"])
    assert [r["rule_id"] for r in addons] == [id_ and id_ + 100 for id_ in want]
    assert [r["base_price"] for r in addons] == [D(f"{id_ or 0}.00") for id_ in want]


def test_each_addon_of_a_line_has_one_base_price(spark):
    """Whatever its quantities; lines may be replayed or lack add-ons, and a feature may be NULL."""
    repeated = line(101, 1, 10, 1, "9.00", [(5, 1, "1.00"), (5, 2, "1.00"), (None, 1, "1.00"), (6, 1, "1.00"), (None, 2, "1.00")])
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-03-01 00:00:00")],
        order_item=[repeated, repeated, line(102, 1, 10, 1, "9.00"), (103, 1, 10, 1, None, None, None), line(104, 1, 10, 1, None, [(5, 1, "1.00")])],
        price_component=[_rule(1, 1, "2025-01-01 00:00:00", amount="2.00", feature=5)],
    )
    got = [tuple(r) for r in pricing.feature_base_prices(t).collect()]
    want = [(101, None, None, D("0.00")), (101, 5, 1, D("2.00")), (101, 6, None, D("0.00")), (104, 5, 1, D("2.00"))]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_item_rules_need_a_product_for_restaurant_scope(spark):
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-03-01 00:00:00", restaurant=4)],
        order_item=[line(101, 1, 10, 3, "5.00")],
        price_component=[
            _rule(1, 2, "2025-01-01 00:00:00", amount="1.00", product=10),
            _rule(2, 3, "2025-01-01 00:00:00", pct="0.1000", product=10, qband=(1, 3, None)),
            _rule(3, 2, "2025-01-01 00:00:00", amount="1.00", product=10, qband=(2, 5, 9)),
            _rule(4, 2, "2025-01-01 00:00:00", amount="1.00", restaurant=4),
            _rule(5, 2, "2025-01-01 00:00:00", "2025-03-01 00:00:00", pct="0.0500"),
            _rule(6, 1, "2025-01-01 00:00:00", amount="5.00", product=10),
        ],
    )
    got = sorted((r["rule_id"], r["adjustment_type"]) for r in pricing.item_adjustments(t).collect())
    # Rule 5 has no scope and is valid at its inclusive end; rule 4 lacks a product.
    assert got == [(1, 1), (2, 2), (5, 1)]


def test_voucher_allocation_respects_grants_and_limits(spark):
    grants = [(11, 7, None), (12, 7, None), (13, 8, None), (14, 9, 999)]
    t = tables(
        spark,
        food_order=[
            order(1, 7, "2025-03-01 10:00:00"),
            order(2, 7, "2025-03-02 10:00:00"),
            order(3, 7, "2025-03-03 10:00:00"),
            order(4, 8, "2025-03-04 10:00:00"),
        ],
        order_item=[line(101, 1, 10, 1, "5.00"), line(201, 2, 10, 1, "5.00"), line(301, 3, 10, 1, "5.00"), line(401, 4, 10, 1, "5.00")],
        price_component=[_rule(1, 2, "2025-01-01 00:00:00", amount="1.00", product=10, voucher=50)],
        voucher=[(50, "V", "voucher", 3, ts("2025-01-01 00:00:00"), None, 1, grants)],
    )
    got = sorted((r["order_item_id"], r["distribution_id"]) for r in pricing.allocate_vouchers(t).collect())
    # Limit 3 with one grant already redeemed leaves 2 uses: member 7 takes both (two
    # grants, lowest distribution id first); its third line and member 8 get nothing.
    assert got == [(101, 11), (201, 12)]


def test_voucher_allocation_never_exceeds_a_grant_or_a_limit(spark):
    import random

    rng = random.Random(5)
    orders, lines_, grants = [], [], []
    for o in range(1, 41):
        member = rng.randint(1, 6)
        orders.append(order(o, member, f"2025-03-{1 + o % 27:02d} {o % 24:02d}:00:00"))
        lines_.append(line(o * 100 + 1, o, 10, 1, "5.00"))
    for g in range(1, 15):
        grants.append((1000 + g, rng.randint(1, 6), None))
    t = tables(
        spark,
        food_order=orders,
        order_item=lines_,
        price_component=[_rule(1, 2, "2025-01-01 00:00:00", amount="1.00", product=10, voucher=50)],
        voucher=[(50, "V", "voucher", 9, ts("2025-01-01 00:00:00"), None, 1, grants)],
    )
    got = pricing.allocate_vouchers(t).collect()
    used = [r["distribution_id"] for r in got]
    assert len(used) == len(set(used)) <= 9
    owner = {g[0]: g[1] for g in grants}
    member_of = {o[0]: o[1] for o in orders}
    assert all(owner[r["distribution_id"]] == member_of[r["order_id"]] for r in got)


def test_active_subscription_bounds_are_inclusive(spark):
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-02-01 00:00:00"), order(2, 7, "2025-03-01 00:00:01")],
        monthly_subscription=[
            (30, 2, 7, ts("2025-01-01 00:00:00"), ts("2025-02-01 00:00:00"), [1]),
            (31, 1, 7, ts("2025-02-01 00:00:00"), ts("2025-03-01 00:00:00"), [2]),
        ],
    )
    rows = _by(pricing.active_subscriptions(t), "order_id")
    assert rows[1]["subscription_id"] == 30 and rows[1]["membership_id"] == 2
    assert rows[2]["subscription_id"] is None


def test_decimal_types_are_money(spark):
    t = tables(spark, food_order=[order(1, 7, "2025-01-01 10:00:00")], order_item=[line(101, 1, 10, 1, "1.00")])
    types = dict(pricing.order_totals(t).dtypes)
    assert types["total"] == "decimal(18,2)"
    assert isinstance(pricing.order_totals(t).collect()[0]["total"], Decimal)


def test_whole_cart_pricing_applies_rules_then_vouchers(spark):
    # Made-up cart: 2 x product 10 at a base price of 10.00 (stored price ignored), an
    # add-on feature 5 at 1.50, a 10% item discount, a 2.00 voucher on the product, and
    # an order surcharge of 5% for orders from 10.00 up.
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-03-01 12:00:00", restaurant=4)],
        order_item=[line(101, 1, 10, 2, "99.00", [(5, 1, "0.00")])],
        price_component=[
            _rule(1, 1, "2025-01-01 00:00:00", amount="10.00", product=10),
            _rule(2, 1, "2025-01-01 00:00:00", amount="1.50", feature=5),
            _rule(3, 2, "2025-01-01 00:00:00", pct="0.1000", product=10),
            _rule(4, 2, "2025-01-01 00:00:00", amount="2.00", product=10, voucher=50),
            _rule(5, 3, "2025-01-01 00:00:00", pct="0.0500", vband=(9, D("10.00"), None)),
        ],
        voucher=[(50, "V", "voucher", None, ts("2025-01-01 00:00:00"), None, 1, [(11, 7, None)])],
    )
    row = jobs.price_orders(t).collect()[0]
    # Line: (2 x 10.00 + 1.50) = 21.50, -10% = 19.35, -2.00 voucher = 17.35; order +5% = 18.2175.
    assert row["status"] == "priced"
    assert row["items_value"] == D("20.00") and row["addons_value"] == D("1.50")
    assert row["lines_subtotal"] == D("17.35")
    assert row["subtotal"] == D("18.22") and row["payment_amount"] == D("18.22")
    assert row["paid_at"] == ts("2025-03-01 12:00:00")
    assert row["redeemed_grants"] == [11] and row["vouchers"] == [50]


def test_cart_with_an_unpriced_line_is_not_paid(spark):
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-03-01 12:00:00")],
        order_item=[line(101, 1, 10, 1, "5.00"), line(102, 1, 11, 1, "5.00")],
        price_component=[_rule(1, 1, "2025-01-01 00:00:00", amount="5.00", product=10)],
    )
    row = jobs.price_orders(t).collect()[0]
    assert row["status"] == "unpriced" and row["payment_amount"] is None and row["redeemed_grants"] is None


def test_unpriced_cart_leaves_its_voucher_to_a_later_order(spark):
    # Made-up carts of one member with a single grant: the first cannot be priced.
    start = "2025-01-01 00:00:00"
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-03-01 12:00:00"), order(2, 7, "2025-03-02 12:00:00")],
        order_item=[line(101, 1, 10, 1, "5.00"), line(102, 1, 11, 1, "5.00"), line(201, 2, 10, 1, "5.00")],
        price_component=[_rule(1, 1, start, amount="5.00", product=10), _rule(2, 2, start, amount="2.00", product=10, voucher=50)],
        voucher=[(50, "V", "voucher", None, ts(start), None, 1, [(11, 7, None)])],
    )
    got = {r["order_id"]: r for r in jobs.price_orders(t).collect()}
    assert got[1]["status"] == "unpriced" and got[1]["vouchers"] == []
    assert got[2]["redeemed_grants"] == [11] and got[2]["payment_amount"] == D("3.00")


def test_every_entry_of_a_repeated_addon_is_charged(spark):
    start = "2025-01-01 00:00:00"
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-03-01 12:00:00")],
        order_item=[line(101, 1, 10, 1, "5.00", [(5, 1, "0.00"), (5, 3, "0.00")])],
        price_component=[
            _rule(1, 1, start, amount="5.00", product=10),
            _rule(2, 1, start, amount="1.50", feature=5),
            _rule(3, 2, start, amount="1.00", feature=5),
        ],
    )
    row = jobs.price_orders(t).collect()[0]
    assert row["addons_value"] == D("6.00") and row["subtotal"] == D("10.00")
    assert pricing.feature_adjustments(t).count() == 1


def test_rules_without_a_scope_or_with_a_far_end_match(spark):
    start = "2025-01-01 00:00:00"
    far = _rule(3, 2, start, "9999-12-31 00:00:00", amount="1.00")
    t = tables(
        spark,
        food_order=[order(1, 7, "2025-03-01 12:00:00"), order(2, 7, "2025-03-01 12:00:00")],
        order_item=[line(101, 1, 10, 1, "5.00"), line(201, 2, 10, 1, "50.00")],
        price_component=[_rule(1, 3, start, pct="0.0500", vband=(9, D("10.00"), None)), far],
    )
    assert {tuple(r) for r in pricing.order_adjustments(t).select("order_id", "rule_id").collect()} == {(1, 3), (2, 1), (2, 3)}
    assert {tuple(r) for r in pricing.item_adjustments(t).select("order_item_id", "rule_id").collect()} == {(101, 3), (201, 3)}
