"""Jobs that write: the written tables hold new ids, links and rejects, and later batches see them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mealgrid.plans import jobs, pricing
from mealgrid.session import release, work_dir
from mealgrid.sources.tables import Tables
from tests.rows import D, tables, ts

NOW = dt.datetime(2026, 6, 15, 12)


def unique(df, column="id"):
    return df.select(column).distinct().count() == df.count()


def test_second_upgrade_in_a_month_is_rejected_on_the_written_tables(spark):
    # Made-up member with one running month of the cheaper plan.
    t = tables(
        spark,
        membership=[(1, "Basic", "b", D("8.00")), (2, "Plus", "p", D("24.00"))],
        monthly_subscription=[(5, 1, 7, ts("2026-06-01 00:00:00"), ts("2026-07-01 00:00:00"), [40])],
        payment=[(40, 1, ts("2026-06-01 00:00:00"), "REF202606010001", D("8.00"), "{}", None)],
    )
    ddl = "request_id bigint, member_id bigint, membership_id bigint, amount decimal(18,2), payment_method_id bigint, requested_at timestamp_ntz"
    batch = lambda i: spark.createDataFrame([(i, 7, 2, D("16.00"), 1, NOW + dt.timedelta(days=i))], ddl)
    out = work_dir(spark, "upgrade")
    assert jobs.upgrade_memberships(t, batch(1), out).first()["outcome"] == "accepted"
    then = jobs.after(t, out)
    (month,) = then.monthly_subscription.collect()
    assert month["membership_id"] == 2 and month["payment_ids"] == [40, 41]
    top_up = then.payment.filter("id = 41").first()
    assert top_up["amount"] == D("16.00") and "UPGRADE_TOPUP" in top_up["payment_method_data"]
    again = work_dir(spark, "upgrade")
    jobs.upgrade_memberships(then, batch(2), again)
    assert [tuple(r) for r in spark.read.parquet(f"{again}/rejects").collect()] == [(2, "already_upgraded", -20035)]


def _redeemed(t):
    return {r["id"]: r["i"] for r in t.voucher.select(F.explode("grants").alias("g")).select(F.col("g.distribution_id").alias("id"), F.col("g.redeemed_invoice_id").alias("i")).collect() if r["i"]}


def test_allocated_vouchers_are_settled_for_good(spark, sf001):
    t = Tables.read(spark, sf001)
    out = work_dir(spark, "vouchers")
    given = jobs.allocate_vouchers(t, out).collect()
    then = jobs.after(t, out)
    assert len(given) > 50 and then.voucher_settlement.count() == len(given)
    adjustments = lambda t: t.food_order.select("id", F.explode("adjustments").alias("a")).select("id", "a.*")
    new = adjustments(then).exceptAll(adjustments(t).toDF("id", *adjustments(t).columns[1:])).collect()
    assert sorted((r[0], r["order_item_id"] or 0) for r in new) == sorted((r["order_id"], r["order_item_id"] or 0) for r in given)
    assert {r["adjustment_type"] for r in new} == {1}
    # Grants of unpaid orders stay out of use, and are redeemed once their order is paid.
    again = work_dir(spark, "vouchers")
    key = lambda r: (r["target"], r["order_id"], r["order_item_id"], r["product_feature_id"])
    second = jobs.allocate_vouchers(then, again).collect()
    assert not {key(r) for r in given} & {key(r) for r in second}
    assert not {r["distribution_id"] for r in given} & {r["distribution_id"] for r in second}
    waiting = [r for r in given if r["distribution_id"] not in _redeemed(then)]
    assert waiting
    ddl = "request_id bigint, order_id bigint, payment_method_id bigint, amount decimal(18,2), description string, requested_at timestamp_ntz"
    orders = sorted({r["order_id"] for r in waiting})
    requests = spark.createDataFrame([(i, o, 1, D("5.00"), "d", NOW) for i, o in enumerate(orders)], ddl)
    pay = work_dir(spark, "pay")
    jobs.finalize_payments(then, requests, pay)
    paid = jobs.after(then, pay)
    invoices = {r["invoice"]["order_id"]: r["invoice"]["id"] for r in paid.payment.filter(F.col("paid_at") == F.lit(NOW)).collect()}
    assert [_redeemed(paid)[r["distribution_id"]] for r in waiting] == [invoices[r["order_id"]] for r in waiting]


def test_charged_carts_are_written_as_priced(spark, sf001):
    t = Tables.read(spark, sf001)
    out = work_dir(spark, "carts")
    carts = {r["order_id"]: r for r in jobs.price_orders(t, out).collect()}
    then = jobs.after(t, out)
    charged = {o: r["payment_amount"] for o, r in carts.items() if r["status"] == "priced"}
    assert len(charged) > 100 and {r["status"] for r in carts.values()} == {"priced", "unpriced", "paid"}
    new = then.payment.join(t.payment.select("id"), "id", "left_anti").collect()
    assert {r["invoice"]["order_id"]: r["amount"] for r in new} == charged and len(new) == len(charged)
    assert all(r["paid_at"] == r["invoice"]["invoiced_at"] == carts[r["invoice"]["order_id"]]["ordered_at"] for r in new)
    # What is stored with the order now adds up to what was paid.
    subtotals = {r["order_id"]: r["subtotal"] for r in pricing.order_subtotals(then).collect()}
    assert {o: subtotals[o] for o in charged} == charged
    invoice = {r["invoice"]["order_id"]: r["invoice"]["id"] for r in new}
    before, now = _redeemed(t), _redeemed(then)
    assert {g: i for g, i in now.items() if g not in before} == {g: invoice[o] for o in charged for g in carts[o]["redeemed_grants"]}
    again = jobs.price_orders(then).groupBy("status").count().collect()
    assert {r["status"] for r in again} == {"paid", "unpriced"}


def test_settled_orders_are_paid_and_on_their_way(spark, sf001):
    t = Tables.read(spark, sf001)
    out, at = work_dir(spark, "settle"), "2027-01-01 00:00:00"
    rows = {r["order_id"]: r for r in jobs.settle_open_orders(t, at, out_dir=out).collect()}
    then = jobs.after(t, out)
    new = then.payment.filter(F.col("paid_at") == F.lit(at).cast("timestamp_ntz")).collect()
    assert {r["invoice"]["order_id"]: r["invoice"]["amount"] for r in new} == {o: r["amount"] for o, r in rows.items() if r["outcome"] != "rejected"}
    assert sorted(r["ref_no"] for r in new) == [f"REF20270101{i + 1:04d}" for i in range(len(new))]
    sent = {r["id"]: r["delivery"] for r in then.food_order.filter("delivery IS NOT NULL").join(t.food_order.filter("delivery IS NULL").select("id"), "id").collect()}
    assert {o: (d["address_id"], d["estimated_arrive_at"]) for o, d in sent.items()} == {
        o: (r["address_id"], r["due_at"]) for o, r in rows.items() if r["outcome"] == "dispatched"
    }
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert {r["order_id"]: r["code"] for r in rejects} == {o: r["code"] for o, r in rows.items() if r["outcome"] == "rejected"}
    assert {r["outcome"] for r in jobs.settle_open_orders(then, at).collect()} == {"rejected"}


def test_tables_of_an_unfinished_job_are_not_visible(spark):
    t = tables(spark, membership=[(1, "a", "a", D("1.00"))])
    out = work_dir(spark, "half")
    broken = t.membership.withColumn("price", F.raise_error(F.lit("lost")).cast("decimal(18,2)"))
    with pytest.raises(Exception, match="lost"):
        jobs.publish(t, out, {"membership": t.membership.limit(0), "members": broken})
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.after(t, out)
    jobs.publish(t, f"{out}/again", {"membership_added": t.membership})
    assert jobs.after(t, f"{out}/again").membership.count() == 2


def test_import_writes_products_and_rejects_existing_codes(spark, sf001):
    t = Tables.read(spark, sf001)
    known = t.product.agg(F.min("code")).first()[0]
    ddl = "request_id bigint, product_code string, name string, description string, owner_id bigint, config string"
    feed = spark.createDataFrame([(1, known, "n", "d", 1, "Size:S"), (2, "BRANDNEW", "n", "d", 1, "Size:S,L|Extra:Egg")], ddl)
    out = work_dir(spark, "import")
    assert jobs.import_products(t, feed, "2027-01-01 00:00:00", out).count() == 3
    assert [tuple(r) for r in spark.read.parquet(f"{out}/rejects").collect()] == [(1, "invalid_product_import", -20010)]
    new = jobs.after(t, out).product
    assert new.count() == t.product.count() + 1 and unique(new)


def test_merged_feedback_is_a_whole_table(spark, sf001):
    t = Tables.read(spark, sf001)
    old = t.feedback.dropDuplicates(["id"])
    first = old.agg(F.min("id")).first()[0]
    ddl = "id bigint, status string, changed_at timestamp_ntz, seq int, order_id bigint, content string"
    changes = spark.createDataFrame([(first, "HIDDEN", NOW, 1, None, None), (-5, "VISIBLE", NOW, 2, 77, "new")], ddl)
    out = work_dir(spark, "feedback")
    jobs.upsert_feedback(t, changes, out)
    merged = jobs.after(t, out).feedback
    assert merged.schema.names == old.schema.names and merged.count() == old.count() + 1 and unique(merged)
    row = merged.filter("id = -5").first()
    assert (row["order_id"], row["content"], row["created_at"], row["images"]) == (77, "new", NOW, [])
    assert merged.filter(F.col("id") == first).first()["content"] == old.filter(F.col("id") == first).first()["content"]


@pytest.mark.parametrize(
    "job, table",
    [
        ("allocate_vouchers", "voucher"),
        ("propagate_category_ancestors", "product"),
        ("derive_menus", "restaurant"),
        ("deduplicate_bands", "price_component"),
        ("assign_daily_codes", "payment"),
        ("chain_subscriptions", "monthly_subscription"),
    ],
)
def test_rewritten_tables_keep_their_rows(spark, sf001, job, table):
    t = Tables.read(spark, sf001)
    out = work_dir(spark, job)
    outcomes = getattr(jobs, job)(t, out_dir=out)
    new = jobs.after(t, out).table(table)
    # Menus in these tables already list all products of their owners.
    assert (outcomes.count() == 0) == (job == "derive_menus") and unique(new)
    assert new.count() == t.table(table).select("id").distinct().count()
    if job == "propagate_category_ancestors":
        assert jobs.propagate_category_ancestors(jobs.after(t, out)).count() == 0
    if job == "derive_menus":
        assert jobs.derive_menus(jobs.after(t, out)).count() == 0


def test_new_ids_avoid_supplied_ones(spark):
    t = tables(spark, membership=[(1, "a", "a", D("1.00")), (2, "b", "b", D("1.00"))])
    rows = spark.createDataFrame([(3, "c", "c", D("1.00")), (None, "d", "d", D("1.00"))], t.membership.schema)
    none = t.membership.limit(0)
    out = work_dir(spark, "merge")
    merged = jobs.merge_table_changes(t, "membership", none.select("id", "name"), none.select("id"), rows, [F.col("name")], out)
    assert sorted(r["id"] for r in merged.collect()) == [1, 2, 3, 4]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/change_counts").filter("change = 'inserted'").collect()] == [("inserted", 2)]


def test_release_deletes_what_jobs_wrote(spark, monkeypatch):
    from mealgrid import session

    monkeypatch.setattr(session, "_made", [])
    path = work_dir(spark, "gone")
    spark.range(3).write.parquet(path)
    assert release() == 1
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    assert not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def test_catalogue_steps_build_on_one_another(spark):
    # Made-up catalogue of owner 5: Drinks > Tea > Green, with Tea's parent not linked yet.
    at = ts("2024-01-01 00:00:00")
    cat = lambda i, name, parent=None: (i, name, parent, None, at, None, False)
    sizes = [(70, "Old", 0, 1, [(1, "Small", "P1-S"), (2, "Extra milk", "P1-M"), (3, "Small", "X9-S")])]
    t = tables(
        spark,
        product=[
            (1, "P1", "all teas", "d", at, None, 5, [cat(10, "Drinks"), cat(11, "Tea", 99), cat(12, "Green", 11)], sizes),
            (2, "P2", "sencha", "d", at, None, 5, [], []),
            (3, "P3", "cake", "d", at, None, 6, [], []),
        ],
        restaurant=[(8, "R", "r", "d", at, None, 0, 1439, False, 5, None, [])],
    )
    parents = spark.createDataFrame([(11, "Drinks")], "category_id bigint, root_name string")
    templates = spark.createDataFrame([(5, "Size", 1, 1)], "owner_id bigint, type string, min int, max int")
    patterns = spark.createDataFrame([("Size", "Small", False), ("Size", "Extra%", True)], "type string, pattern string, is_like boolean")
    classes = spark.createDataFrame([(5, "P2", "Tea"), (6, "P3", "Tea")], "owner_id bigint, product_code string, category_name string")
    out = work_dir(spark, "catalogue")
    got = {r["product_id"]: tuple(r)[1:] for r in jobs.build_catalogue(t, parents, templates, patterns, classes, out_dir=out).collect()}
    assert got == {1: (5, "P1", None, 3, 2, 1), 2: (5, "P2", 11, 2, 1, 1), 3: (6, "P3", None, 0, 0, 0)}
    then = jobs.after(t, out)
    built = {r["id"]: r for r in then.product.collect()}
    # The newly classified product gets the ancestor that its category has since the first step.
    assert [(c["category_id"], c["parent_id"], c["is_primary"]) for c in built[2]["categories"]] == [(11, 10, True), (10, None, False)]
    new = built[1]["feature_groups"][1]
    assert (new["group_id"], new["name"], [f["feature_id"] for f in new["features"]]) == (71, "Size_P1", [1, 2])
    assert [m["product_id"] for m in then.restaurant.first()["menu"]] == [1, 2]
