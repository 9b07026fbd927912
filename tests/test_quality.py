"""Validation, repair and change-capture jobs on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mealgrid.plans import bulk, quality
from tests.rows import D, line, order, tables, ts


def test_redemptions_act_in_time_order_and_rejects_use_nothing(spark):
    def pay(pid, inv, at):
        return (pid, 1, ts(at), None, D("10.00"), "{}", (inv, 1, ts(at), D("10.00")))

    t = tables(
        spark,
        voucher=[(50, "V", "v", 2, ts("2025-01-10 00:00:00"), ts("2025-01-31 00:00:00"), 1,
                  [(1, 7, 900), (2, 7, 901), (3, 8, 902), (4, 8, 903), (5, 9, 999)])],
        payment=[pay(1, 900, "2025-01-05 00:00:00"), pay(2, 901, "2025-01-11 00:00:00"),
                 pay(3, 902, "2025-01-12 00:00:00"), pay(4, 903, "2025-01-13 00:00:00")],
    )
    got = {r["distribution_id"]: (r["outcome"], r["reason"]) for r in quality.validate_redemptions(t, "2026-01-01").collect()}
    assert got == {
        1: ("rejected", "validity"),
        2: ("accepted", None),
        3: ("accepted", None),
        4: ("rejected", "limit"),
        5: ("rejected", "orphan"),
    }


def test_chain_subscriptions_shift_overlaps_by_whole_months(spark):
    t = tables(
        spark,
        monthly_subscription=[
            (1, 1, 7, ts("2025-01-31 10:00:00"), ts("2025-02-28 10:00:00"), [1]),
            (2, 1, 7, ts("2025-02-10 00:00:00"), ts("2025-04-10 00:00:00"), [2]),
            (3, 1, 7, ts("2025-09-01 00:00:00"), ts("2025-10-01 00:00:00"), [3]),
        ],
    )
    got = {r["subscription_id"]: (r["from_date"], r["thru_date"], r["shifted"]) for r in quality.chain_subscriptions(t).collect()}
    assert got[1] == (ts("2025-01-31 10:00:00"), ts("2025-02-28 10:00:00"), False)
    assert got[2] == (ts("2025-02-28 10:00:00"), ts("2025-04-30 10:00:00"), True)
    assert got[3][2] is False


def test_feedback_images_beyond_three_are_rejected(spark):
    imgs = [(i, f"u{i}", ts(f"2025-01-0{i} 00:00:00")) for i in range(1, 6)]
    fb = (1, None, 1, None, 5, "ok", ts("2025-01-01 00:00:00"), None, "VISIBLE", imgs)
    t = tables(spark, feedback=[fb, fb])
    got = sorted((r["image_id"], r["position"]) for r in quality.limit_feedback_images(t).collect())
    assert got == [(4, 4), (5, 5)]
    requests = spark.createDataFrame(
        [(10, 1, "x", ts("2025-02-01 00:00:00")), (11, 2, "y", ts("2025-02-01 00:00:00"))],
        "request_id bigint, feedback_id bigint, url string, requested_at timestamp_ntz",
    )
    out = {r["request_id"]: (r["code"], r["image_count"]) for r in bulk.add_feedback_images(t, requests).collect()}
    assert out == {10: (-20002, 5), 11: (-20001, None)}


def test_band_deduplication_is_idempotent(spark):
    def rule(i, q, v):
        return (i, None, 2, ts("2025-01-01 00:00:00"), None, "r", D("1.00"), None, 1, None, None, q, v, None, None, None, None, 1)

    t = tables(
        spark,
        price_component=[
            rule(1, (30, 2, None), None),
            rule(2, (31, 2, None), None),
            rule(3, None, (40, D("100.00"), None)),
            rule(4, None, (41, D("100.00"), D("200.00"))),
            rule(5, None, (42, D("100.00"), None)),
        ],
    )
    got = {(r["band_kind"], r["band_id"]): (r["canonical_id"], r["rules_repointed"]) for r in quality.deduplicate_bands(t).collect()}
    assert got[("quantity", 31)] == (30, 1)
    assert got[("order_value", 42)] == (40, 1)
    assert got[("order_value", 41)] == (41, 0)
    again = t.with_frames(price_component=quality.repoint_bands(t))
    assert quality.deduplicate_bands(again).filter(F.col("rules_repointed") > 0).count() == 0


def test_items_off_menu_and_unknown_products(spark):
    t = tables(
        spark,
        restaurant=[(1, "R1", "r", None, ts("2024-01-01 00:00:00"), None, 600, 1200, False, 1, None,
                     [(10, None, None, False, ts("2024-01-01 00:00:00"), None)])],
        product=[(10, "P10", "p", "d", ts("2024-01-01 00:00:00"), None, 1, [], []),
                 (11, "P11", "q", "d", ts("2024-01-01 00:00:00"), None, 1, [], [])],
        food_order=[order(1, 7, "2025-01-01 10:00:00")],
        order_item=[line(101, 1, 10, 1, "1.00"), line(102, 1, 11, 1, "1.00"), line(103, 1, 12, 1, "1.00"), line(201, 2, 10, 1, "1.00")],
    )
    got = {r["order_item_id"]: r["code"] for r in quality.check_items_on_menu(t).collect()}
    assert got == {102: -20002, 103: -20003, 201: -20003}


def test_dispatch_checks_apply_in_order(spark):
    def inv(pid, oid):
        return (pid, 1, ts("2025-01-01 00:00:00"), None, D("5.00"), "{}", (pid + 100, oid, ts("2025-01-01 00:00:00"), D("5.00")))

    t = tables(
        spark,
        food_order=[order(1, 7, "2025-01-01 10:00:00"), order(2, 7, "2025-01-01 10:00:00", order_type=2),
                    order(3, 7, "2025-01-01 10:00:00"), order(4, 7, "2025-01-01 10:00:00")],
        payment=[inv(1, 1), inv(2, 2), inv(4, 4)],
    )
    req = spark.createDataFrame(
        [(r, o, 5, 1, dt.datetime(2025, 1, 1, 11, 0) + dt.timedelta(minutes=r)) for r, o in [(1, 1), (2, 2), (3, 3), (4, 9), (5, 4), (6, 4)]],
        "request_id bigint, order_id bigint, address_id bigint, vendor_id bigint, requested_at timestamp_ntz",
    )
    got = {r["request_id"]: r["code"] for r in bulk.dispatch_orders(t, req).collect()}
    assert got == {1: None, 2: -20002, 3: -20004, 4: -20001, 5: None, 6: -20003}


def test_change_sets_append_update_and_delete(spark):
    from mealgrid.sources.changes import append_rows, apply_deletes, apply_updates

    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id bigint, name string, qty int")
    added = append_rows(target, spark.createDataFrame([(3, "c")], "id bigint, name string"), {"qty": 0})
    assert sorted(map(tuple, added.collect())) == [(1, "a", 10), (2, "b", 20), (3, "c", 0)]
    changes = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], "id bigint, name string, seq int")
    updated = apply_updates(added, changes, order="seq")
    assert sorted(map(tuple, updated.collect())) == [(1, "y", 10), (2, "b", 20), (3, "c", 0)]
    left = apply_deletes(updated, spark.createDataFrame([(2,)], "id bigint"))
    assert sorted(r["id"] for r in left.collect()) == [1, 3]


def test_classification_resolves_owner_category_names(spark):
    from mealgrid.plans import catalogue

    cats = [(900, "Drinks", None, None, ts("2024-01-01 00:00:00"), None, False)]
    t = tables(
        spark,
        product=[
            (1, "P1", "tea", "d", ts("2024-01-01 00:00:00"), None, 5, cats, []),
            (2, "P2", "soup", "d", ts("2024-01-01 00:00:00"), None, 5, [], []),
            (3, "P3", "cake", "d", ts("2024-01-01 00:00:00"), None, 6, [], []),
        ],
    )
    mapping = spark.createDataFrame(
        [(5, "P1", "Drinks"), (5, "P2", "Drinks"), (6, "P3", "Drinks")], "owner_id bigint, product_code string, category_name string"
    )
    got = sorted((r["product_id"], r["category_id"], r["is_primary"]) for r in catalogue.classify_products(t, mapping).collect())
    # Owner 6 has no category named Drinks, so its product stays unclassified.
    assert got == [(1, 900, True), (2, 900, True)]


def test_validation_removes_replayed_lines_once(spark, sf001):
    plan = quality.validate_tables(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "unit_price" in line for line in plan.splitlines()) == 1
