"""Merging and erasing members: what the written tables hold afterwards."""

from __future__ import annotations

from pyspark.sql import functions as F

from mealgrid.plans import accounts, jobs
from mealgrid.session import work_dir
from mealgrid.sources.tables import Tables
from tests.rows import order, tables, ts

CUTOFF = "2025-01-01 00:00:00"
DAY = "2025-03-01 00:00:00"


def member(id_, username, email, homes=()):
    address = lambda i: (i, False, "N", "0", f"Street {i}", "Floor 2", None, "C", "S", "1", "X")
    return (id_, username, email, ts("2023-05-01 00:00:00"), [address(i) for i in homes])


def test_accounts_that_match_over_a_chain_become_one(spark):
    # Made-up accounts: 9, 4, 7 and 2 form a chain; 5 and 6 have only blank texts in common.
    people = [
        member(9, "ann", "a@x", [1]), member(4, " ANN ", "b@x", [2, 3]), member(7, "bob", "B@x "),
        member(2, "BOB", "c@x", [4]), member(5, "", None), member(6, " ", None),
    ]
    t = tables(
        spark,
        members=people,
        food_order=[order(i, m, DAY) for i, m in enumerate([9, 7, 2, 99, 5])],
        voucher=[(1, "v", "d", None, ts(DAY), None, 4, [(1, 9, None), (2, 5, 8), (3, 7, None)]), (2, "w", "d", None, ts(DAY), None, 6, [(4, 5, None)])],
    )
    out = work_dir(spark, "merge")
    found = {(r["member_id"], r["kept_id"], r["accounts"], r["orders_moved"]) for r in jobs.merge_member_accounts(t, out).collect()}
    assert found == {(2, 2, 4, 0), (4, 2, 4, 0), (7, 2, 4, 1), (9, 2, 4, 1), (5, 5, 1, 0), (6, 6, 1, 0)}
    then = jobs.after(t, out)
    homes = {r["id"]: [a["address_id"] for a in r["addresses"]] for r in then.members.collect()}
    assert homes == {2: [4, 2, 3, 1], 5: [], 6: []}
    assert sorted(r["member_id"] for r in then.food_order.collect()) == [2, 2, 2, 5, 99]
    vouchers = {r["id"]: (r["created_by_id"], [tuple(g) for g in r["grants"]]) for r in then.voucher.collect()}
    assert vouchers == {1: (2, [(1, 2, None), (2, 5, 8), (3, 2, None)]), 2: (6, [(4, 5, None)])}


def test_merging_again_changes_nothing(spark, sf001):
    t, out = Tables.read(spark, sf001), work_dir(spark, "merge")
    merged = jobs.merge_member_accounts(t, out)
    assert merged.filter("kept_id <> member_id").count() > 0
    then = jobs.after(t, out)
    assert then.members.count() == merged.select("kept_id").distinct().count()
    homes = lambda t: t.members.select(F.explode("addresses.address_id")).count()
    assert homes(then) == homes(t)
    assert accounts.merge_member_accounts(then).filter("kept_id <> member_id OR accounts > 1").isEmpty()
    gone = merged.filter("kept_id <> member_id").select(F.col("member_id").alias("gone"))
    for name, column in accounts.MEMBER_COLUMNS.items():
        assert then.table(name).count() == t.table(name).count()
        assert then.table(name).join(gone, F.col(column) == F.col("gone"), "left_semi").isEmpty()


def test_erased_members_leave_no_texts_and_all_else_stays(spark, sf001):
    t, out = Tables.read(spark, sf001), work_dir(spark, "erase")
    done = jobs.erase_members(t, CUTOFF, out)
    then = jobs.after(t, out)
    gone = done.select("member_id")
    assert done.agg(F.sum("remarks") * F.sum("feedback") * F.sum("addresses")).first()[0] > 0
    # What is left to erase: the addresses, which stay as rows.
    assert accounts.erase_members(then, CUTOFF).agg(F.sum("remarks") + F.sum("feedback")).first()[0] == 0

    of_gone = lambda t: t.members.join(gone, F.col("id") == F.col("member_id"), "left_semi")
    texts = lambda df: {v for r in df.select("username", "email", F.explode("addresses").alias("a")).collect() for v in (*r[:2], *r["a"][2:]) if v}
    assert not texts(of_gone(t)) & texts(of_gone(then))
    assert of_gone(then).select("username").distinct().count() == of_gone(then).select("email").distinct().count() == gone.count()

    orders = t.food_order.join(gone, "member_id", "left_semi").select(F.col("id").alias("order_id"))
    others = lambda t: {
        "members": t.members.join(gone, F.col("id") == F.col("member_id"), "left_anti"),
        "order_item": t.order_item.join(orders, "order_id", "left_anti"),
        "feedback": t.feedback.join(orders, "order_id", "left_anti"),
    }
    facts = lambda t: {
        "homes": t.members.select("id", "created_at", "addresses.address_id", "addresses.is_primary"),
        "lines": t.order_item.select("id", "order_id", "product_id", "quantity", "unit_price", "features.product_feature_id", "features.unit_price"),
        "ratings": t.feedback.select("id", "code", "order_id", "order_item_id", "rating", "created_at", "updated_at", "status"),
    }
    for part in (others, facts):
        before, after = part(t), part(then)
        for name in before:
            assert before[name].exceptAll(after[name]).isEmpty() and after[name].exceptAll(before[name]).isEmpty(), name


def test_members_with_undated_orders_or_property_are_not_erased(spark):
    # Made-up members: 1 is inactive, 2 has an order without a time, 3 owns a voucher.
    undated = (2, 2, None, 1, 1, [], None)
    t = tables(
        spark,
        members=[member(i, f"u{i}", f"e{i}") for i in (1, 2, 3)],
        food_order=[order(1, 1, "2024-12-31 23:59:59"), undated],
        voucher=[(1, "v", "d", None, ts(DAY), None, 3, [])],
    )
    assert [tuple(r) for r in accounts.erase_members(t, CUTOFF).collect()] == [(1, 0, 0, 0)]
