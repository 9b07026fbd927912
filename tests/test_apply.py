"""Applying job outputs to tables: appended rows, new ids and rewritten columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.plans import apply, bulk, catalogue, pricing, quality
from mealgrid.sources.tables import Tables
from tests.rows import D


def test_dispatches_fill_deliveries_with_fresh_ids(spark, sf001):
    t = Tables.read(spark, sf001)
    requests = t.food_order.filter(F.col("delivery").isNull() & (F.col("order_type") == 1)).select(
        F.col("id").alias("request_id"),
        F.col("id").alias("order_id"),
        F.lit(1).cast("bigint").alias("address_id"),
        F.lit(2).cast("bigint").alias("vendor_id"),
        (F.col("ordered_at") + F.expr("INTERVAL 30 MINUTES")).alias("requested_at"),
    )
    outcomes = bulk.dispatch_orders(t, requests)
    accepted = outcomes.filter("outcome = 'accepted'").count()
    updated = apply.apply_dispatches(t, outcomes)
    before = t.food_order.filter(F.col("delivery").isNotNull()).count()
    assert updated.filter(F.col("delivery").isNotNull()).count() == before + accepted
    ids = updated.select("delivery.id").filter(F.col("id").isNotNull())
    assert ids.distinct().count() == ids.count()
    assert bulk.rejects(outcomes, "dispatch_orders").filter(F.col("rule").isNull()).count() == 0


def test_plan_sales_become_linked_subscriptions_and_payments(spark, sf001):
    t = Tables.read(spark, sf001)
    requests = t.members.limit(40).select(
        F.col("id").alias("request_id"),
        F.col("id").alias("member_id"),
        F.lit(1).cast("bigint").alias("membership_id"),
        F.lit(24).cast("decimal(18,2)").alias("amount"),
        F.lit(1).cast("bigint").alias("payment_method_id"),
        F.lit(dt.datetime(2027, 1, 1)).cast("timestamp_ntz").alias("requested_at"),
    )
    outcomes = bulk.subscribe_members(t, requests)
    subs, pays = apply.subscription_rows(t, requests, outcomes)
    months = outcomes.filter("outcome = 'accepted'").count()
    assert subs.count() == pays.count() == months
    max_sub = t.monthly_subscription.agg(F.max("id")).first()[0]
    assert subs.agg(F.min("id")).first()[0] == max_sub + 1
    linked = subs.select(F.explode("payment_ids").alias("id")).join(pays, "id").count()
    assert linked == months


def test_feedback_images_are_appended(spark, sf001):
    t = Tables.read(spark, sf001)
    fb = t.feedback.dropDuplicates(["id"]).filter(F.size("images") == 0).limit(5)
    requests = fb.select(
        F.col("id").alias("request_id"),
        F.col("id").alias("feedback_id"),
        F.lit("https://img.example/a.jpg").alias("url"),  # made-up address for the test
        (F.col("created_at") + F.expr("INTERVAL 1 DAY")).alias("requested_at"),
    )
    outcomes = bulk.add_feedback_images(t, requests)
    updated = apply.add_feedback_images(t, requests, outcomes)
    ids = [r["id"] for r in fb.collect()]
    got = updated.filter(F.col("id").isin(ids)).select(F.size("images").alias("n")).distinct().collect()
    assert [r["n"] for r in got] == [1]


def test_ancestor_links_and_menu_entries_are_appended(spark, sf001):
    t = Tables.read(spark, sf001)
    new_links = catalogue.propagate_category_ancestors(t).count()
    before = t.product.select(F.sum(F.size("categories"))).first()[0]
    after = apply.add_ancestor_links(t).select(F.sum(F.size("categories"))).first()[0]
    assert after == before + new_links
    entries = spark.createDataFrame(
        [(1, 2, 1, dt.datetime(2027, 1, 1))], "restaurant_id bigint, product_id bigint, group_id bigint, from_date timestamp_ntz"
    )
    menus = apply.add_menu_entries(t, entries)
    assert menus.filter("id = 1").select(F.size("menu")).first()[0] == t.restaurant.filter("id = 1").select(F.size("menu")).first()[0] + 1


def test_recoded_tables_carry_the_daily_codes(spark, sf001):
    t = Tables.read(spark, sf001)
    tables = apply.recode_tables(t)
    codes = quality.assign_daily_codes(t)
    pay = tables["payment"].select(F.col("id").alias("row_id"), F.col("ref_no").alias("code"))
    assert pay.exceptAll(codes.filter("table_name = 'payment'").select("row_id", "code")).count() == 0


def test_rewritten_subscriptions_do_not_overlap(spark, sf001):
    t = Tables.read(spark, sf001)
    s = apply.rewrite_subscriptions(t)
    w = Window.partitionBy("member_id").orderBy("from_date", "id").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = s.withColumn("end_before", F.max("thru_date").over(w)).filter(F.col("end_before") > F.col("from_date"))
    assert overlaps.count() == 0


def test_catalogue_edits_land_in_the_nested_product_lists(spark, sf001):
    t = Tables.read(spark, sf001)
    products = t.product.limit(3).select(F.col("id"), "code").collect()
    reqs = spark.createDataFrame(
        [(p["id"], p["code"], "Topping", " Corn, Olive ,Basil,") for p in products],
        "request_id bigint, product_code string, group string, names string",
    )
    created = bulk.add_feature_groups(t, reqs)
    updated = apply.add_groups_to_products(t, created)
    ids = [p["id"] for p in products]
    before = {r["id"]: r["n"] for r in t.product.filter(F.col("id").isin(ids)).select("id", F.size("feature_groups").alias("n")).collect()}
    after = {r["id"]: r["n"] for r in updated.filter(F.col("id").isin(ids)).select("id", F.size("feature_groups").alias("n")).collect()}
    accepted = {r["request_id"] for r in created.select("request_id").distinct().collect()}
    assert all(after[i] == before[i] + (1 if i in accepted else 0) for i in ids)

    feature_reqs = spark.createDataFrame(
        [(p["id"], p["code"], "Gift Wrap", None, "Size") for p in products],
        "request_id bigint, product_code string, name string, code string, group_type string",
    )
    outcomes = bulk.add_features(t, feature_reqs)
    with_features = apply.add_features_to_groups(t, outcomes)
    assert _feature_count(with_features) == _feature_count(t.product) + outcomes.filter("outcome = 'accepted'").count()


def _feature_count(products):
    return products.select(F.explode("feature_groups").alias("g")).select(F.sum(F.size("g.features"))).first()[0]


def test_voucher_creation_rows_share_new_bands(spark, sf001):
    t = Tables.read(spark, sf001)
    cond = "struct<membership_id: bigint, order_value_from: decimal(18,2), order_value_thru: decimal(18,2)>"
    reqs = spark.createDataFrame(
        [
            (1, D("0.1"), dt.datetime(2027, 1, 1), dt.datetime(2027, 2, 1), 5, [(None, D("777"), None), (1, None, None)]),
            (2, D("5"), dt.datetime(2027, 1, 1), dt.datetime(2027, 2, 1), 6, [(None, D("777"), None)]),
        ],
        f"request_id bigint, discount decimal(18,4), from_date timestamp_ntz, thru_date timestamp_ntz, created_by_id bigint, conditions array<{cond}>",
    )
    outcomes = bulk.create_vouchers(t, reqs)
    vouchers, rules = apply.voucher_rows(t, reqs, outcomes)
    assert vouchers.count() == 2 and rules.count() == 3
    bands = rules.filter(F.col("order_value").isNotNull()).select("order_value.id").distinct().count()
    assert bands == 1


def test_imported_products_carry_their_groups_and_features(spark, sf001):
    t = Tables.read(spark, sf001)
    reqs = spark.createDataFrame(
        [(1, "ZZ1", "House Special", "made up for the test", 3, dt.datetime(2027, 1, 1), "Size:Small,Large|Notes|Sauce:Chili,")],
        "request_id bigint, product_code string, name string, description string, owner_id bigint, "
        "introduction_date timestamp_ntz, config string",
    )
    created = bulk.import_products(t, reqs)
    rows = apply.import_product_rows(t, reqs, created).collect()
    assert len(rows) == 1
    groups = {g["name"]: sorted(f["name"] for f in g["features"]) for g in rows[0]["feature_groups"]}
    assert groups == {"Size_ZZ1": ["Large", "Small"], "Sauce_ZZ1": ["Chili"]}
    assert rows[0]["id"] > t.product.agg(F.max("id")).first()[0]
