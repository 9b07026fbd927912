"""Jobs that decide on a batch and write what follows from it.

Each job takes the tables, its batch of requests or changes, and ``out_dir`` (a new folder
under the session's shared folder if none is given).  It writes, and at the end lists as published,

* ``outcomes``: the decisions, which it also returns, read back from there;
* ``rejects``: request_id, rule and code of each rejected request, where requests can fail;
* ``<table>``: a new version of each table whose rows change;
* ``<table>_added``: the new rows of each table that only grows, to be read beside it.

The input is never overwritten.  ``after`` gives the tables as they are after a job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.codes import daily_codes
from mealgrid.functions.orders import invoices
from mealgrid.operators.ids import assign_ids
from mealgrid.plans import accounts, analytics, apply, bulk, catalogue, checkout, pricing, quality, settlement
from mealgrid.session import materialize, work_dir
from mealgrid.sources.changes import merge_changes
from mealgrid.sources.schemas import DDL, KEPT, SUPPLIED
from mealgrid.sources.tables import Tables, table_query


def publish(t: Tables, out: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` to the folder ``out`` and then list them there as complete.

    ``after`` takes only what is listed, so the tables become visible together, and those of
    a run that fails half-way never do.
    """
    for name, rows in tables.items():
        rows.write.parquet(f"{out}/{name}")
    listed = t.spark.createDataFrame([(name,) for name in tables], "name string")
    listed.coalesce(1).write.mode("append").parquet(f"{out}/published")


def _write(
    t: Tables, job: str, out_dir: str | None, outcomes: DataFrame, tables: Callable[[DataFrame], dict[str, DataFrame]]
) -> DataFrame:
    """Write the outcomes once, derive the tables from the written copy and publish them."""
    out = (out_dir or work_dir(t.spark, job)).rstrip("/")
    outcomes.write.parquet(f"{out}/outcomes")
    done = t.spark.read.schema(outcomes.schema).parquet(f"{out}/outcomes")
    if "outcome" in done.columns and job in bulk.REJECT_RULES:
        bulk.rejects(done, job).write.parquet(f"{out}/rejects")
    publish(t, out, tables(done))
    return done


def after(t: Tables, out_dir: str) -> Tables:
    """``t`` with the new versions and added rows that a job has published in ``out_dir``.

    Fails where no job has finished.
    """
    changed, schemas = {}, DDL | KEPT | SUPPLIED
    for (found,) in t.spark.read.schema("name string").parquet(f"{out_dir}/published").distinct().collect():
        name = found.removesuffix("_added")
        if name in schemas:
            rows = t.spark.read.schema(schemas[name]).parquet(f"{out_dir}/{found}")
            changed[name] = t.table(name).unionByName(rows) if found != name else rows
    return t.with_frames(**changed)


def _paid(t: Tables, payments: DataFrame) -> dict[str, DataFrame]:
    """Tables that follow from new payments: vouchers settled for their orders are redeemed."""
    if t.voucher_settlement.isEmpty():
        return {"payment_added": payments}
    payments = materialize(payments, "payments")
    invoice_of = payments.select("invoice.order_id", F.col("invoice.id").alias("invoice_id"))
    return {"payment_added": payments, "voucher": apply.redeem_grants(t, t.voucher_settlement, invoice_of)}


def _charges(t: Tables, orders: DataFrame, payment_method_id: int) -> DataFrame:
    """Payments with their invoices for ``orders`` (order_id, amount, paid_at)."""
    outcomes = orders.select(
        F.col("order_id").alias("request_id"), F.lit("accepted").alias("outcome"), F.lit(payment_method_id).cast("bigint").alias("payment_method_id"),
        "paid_at", F.col("paid_at").alias("invoiced_at"), "amount", F.lit("{}").alias("payment_method_data"),
    )
    return bulk.new_payments(t, orders.select(F.col("order_id").alias("request_id"), "order_id"), outcomes)


def finalize_payments(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Pay and invoice unpaid orders; vouchers that such an order had been given are redeemed."""
    return _write(t, "finalize_payments", out_dir, bulk.finalize_payments(t, requests), lambda done: _paid(t, bulk.new_payments(t, requests, done)))


def dispatch_orders(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Hand paid delivery orders to a courier."""
    return _write(t, "dispatch_orders", out_dir, bulk.dispatch_orders(t, requests), lambda done: {"food_order": apply.apply_dispatches(t, done)})


def subscribe_members(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Sell monthly plans, with one payment linked to each month."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        months, payments = apply.subscription_rows(t, requests, done)
        return {"monthly_subscription_added": months, "payment_added": payments}

    return _write(t, "subscribe_members", out_dir, bulk.subscribe_members(t, requests), tables)


def upgrade_memberships(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Move periods to a dearer plan, each with a top-up payment linked to it."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        paid = bulk.upgrade_payment_data(done).join(requests.select("request_id", "payment_method_id", F.col("requested_at").alias("paid_at")), "request_id")
        paid = assign_ids(paid, t.payment.select("id"), [F.col("request_id")])
        coded = daily_codes(paid, "paid_at", "id", "REF", "yyyyMMdd", existing=t.payment.select("paid_at"))
        payments = coded.select(
            "id", "payment_method_id", "paid_at", F.col("code").alias("ref_no"), "amount", "payment_method_data",
            F.lit(None).cast(t.payment.schema["invoice"].dataType).alias("invoice"),
        )
        links = paid.groupBy(F.col("subscription_id").alias("__s")).agg(F.collect_list("id").alias("__new"))
        moved = bulk.apply_upgrades(t, done).join(links, F.col("id") == F.col("__s"), "left")
        linked = moved.withColumn("payment_ids", F.concat("payment_ids", F.coalesce("__new", F.array().cast("array<bigint>"))))
        return {"payment_added": payments, "monthly_subscription": linked.drop("__s", "__new")}

    return _write(t, "upgrade_memberships", out_dir, bulk.upgrade_memberships(t, requests), tables)


def create_vouchers(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Create vouchers and their discount rules."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        vouchers, rules = apply.voucher_rows(t, requests, done)
        return {"voucher_added": vouchers, "price_component_added": rules}

    return _write(t, "create_vouchers", out_dir, bulk.create_vouchers(t, requests), tables)


def add_features(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Add features to groups of products."""
    return _write(t, "add_features", out_dir, bulk.add_features(t, requests), lambda done: {"product": apply.add_features_to_groups(t, done)})


def _left_out(requests: DataFrame, done: DataFrame, job: str) -> DataFrame:
    """Rejects of a job whose outcomes only list what was created."""
    (code, rule), = bulk.REJECT_RULES[job].items()
    return requests.join(done, "request_id", "left_anti").select("request_id", F.lit(rule).alias("rule"), F.lit(code).alias("code"))


def add_feature_groups(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Attach new feature groups to products."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        return {"product": apply.add_groups_to_products(t, done), "rejects": _left_out(requests, done, "add_feature_groups")}

    return _write(t, "add_feature_groups", out_dir, bulk.add_feature_groups(t, requests), tables)


def import_products(t: Tables, requests: DataFrame, introduced: str, out_dir: str | None = None) -> DataFrame:
    """Import products of a feed, all introduced at one time; each request whole or not at all."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        dated = requests.withColumn("introduction_date", F.lit(introduced).cast("timestamp_ntz"))
        products = apply.import_product_rows(t, dated.drop("config"), done)
        return {"product_added": products, "rejects": _left_out(requests, done, "import_products")}

    return _write(t, "import_products", out_dir, bulk.import_products(t, requests), tables)


def add_menu_items(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """List products on menus."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        return {"restaurant": apply.add_menu_entries(t, apply.accepted_menu_items(done, requests))}

    return _write(t, "add_menu_items", out_dir, bulk.add_menu_items(t, requests), tables)


def add_feedback_images(t: Tables, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Attach uploaded images to feedback."""
    return _write(t, "add_feedback_images", out_dir, bulk.add_feedback_images(t, requests), lambda done: {"feedback": apply.add_feedback_images(t, requests, done)})


def upsert_feedback(t: Tables, changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Merge moderation changes; a change may also carry any other column of feedback, which
    then fills the rows that it inserts."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        old = t.feedback.dropDuplicates(["id"])
        judged = done.select("id", F.col("status").alias("__status"), F.col("updated_at").alias("__at"))
        extra = [c for c in old.columns if c in changes.columns and c not in ("id", "status", "updated_at")]
        given = changes.groupBy("id").agg(*[F.max_by(c, F.struct("changed_at", "seq")).alias(f"__{c}") for c in ("changed_at", *extra)])
        filled = {"status": F.col("__status"), "updated_at": F.col("__at")} | {c: F.coalesce(F.col(c), F.col(f"__{c}")) for c in extra}
        filled.setdefault("created_at", F.coalesce("created_at", "__changed_at"))
        filled.setdefault("images", F.coalesce(F.col("images"), F.array().cast(old.schema["images"].dataType)))
        return {"feedback": judged.join(old, "id", "left").join(given, "id", "left").withColumns(filled).select(*old.columns)}

    return _write(t, "upsert_feedback", out_dir, quality.upsert_feedback(t, changes), tables)


def audit_product_changes(t: Tables, updates: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Update products and keep a log of what changed."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        return {"product": apply.apply_product_updates(t, updates), "product_audit_added": done}

    return _write(t, "audit_product_changes", out_dir, quality.audit_product_changes(t, updates), tables)


def merge_table_changes(
    t: Tables, name: str, updates: DataFrame, deletes: DataFrame, appends: DataFrame, order: list, out_dir: str | None = None
) -> DataFrame:
    """Apply a change set to the table ``name``, and count the changes by kind."""
    merged = merge_changes(t.table(name), updates, deletes, appends, order)

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        return {name: done.drop("change"), "change_counts": done.groupBy("change").agg(F.count("*").alias("rows"))}

    return _write(t, f"merge_{name}", out_dir, merged, tables)


@table_query
def allocate_vouchers(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Allocate vouchers for good: each gives its order or line a discount and uses up a grant.

    The grant is redeemed by the order's first invoice.  Where there is none yet, the written
    settlement keeps it from being used again until ``finalize_payments`` redeems it.
    """

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        paid = invoices(t).groupBy("order_id").agg(F.min("invoice_id").alias("invoice_id"))
        return {"voucher_settlement_added": done, "food_order": apply.add_discounts(t, done), "voucher": apply.redeem_grants(t, done, paid)}

    return _write(t, "allocate_vouchers", out_dir, pricing.allocate_vouchers(t), tables)


@table_query
def price_orders(t: Tables, out_dir: str | None = None, payment_method_id: int = 1) -> DataFrame:
    """Price whole carts, and charge those that have no invoice yet.

    A charged cart's lines and add-ons get the prices, and its order the adjustments, that were
    found; it gets a payment with an invoice at order time, which redeems the vouchers it uses.
    Paid carts are priced for comparison only.
    """
    carts, adjustments, allocations, prices = checkout.price_carts(t)

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        charged = done.filter("payment_amount IS NOT NULL").select("order_id", F.col("payment_amount").alias("amount"), "paid_at")
        payments = materialize(_charges(t, charged, payment_method_id), "payments")
        paid = payments.select("invoice.order_id", F.col("invoice.id").alias("invoice_id"))
        of_charged = lambda df: df.join(charged.select("order_id"), "order_id", "left_semi")
        used = of_charged(allocations)
        return {
            "payment_added": payments,
            "voucher": apply.redeem_grants(t, used, paid),
            "voucher_settlement_added": used,
            "food_order": apply.replace_adjustments(t, charged.select("order_id"), of_charged(adjustments)),
            "order_item": apply.set_prices(t, of_charged(prices)),
        }

    return _write(t, "price_orders", out_dir, carts, tables)


@table_query
def settle_open_orders(t: Tables, paid_at: str, payment_method_id: int = 2, vendor_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Pay, invoice and dispatch every order that has no invoice yet, all at one time."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        at = F.lit(paid_at).cast("timestamp_ntz")
        charged = done.filter("outcome <> 'rejected'").select("order_id", "amount", at.alias("paid_at"))
        sent = done.filter("outcome = 'dispatched'").select(
            F.col("order_id").alias("request_id"), F.lit("accepted").alias("outcome"), "address_id", F.lit(vendor_id).cast("bigint").alias("vendor_id"),
            at.alias("ordered_at"), F.col("due_at").alias("estimated_arrive_at"),
        )
        rejects = done.filter("outcome = 'rejected'").select("order_id", settlement.broken_rule(F.col("code")).alias("rule"), "code")
        return _paid(t, _charges(t, charged, payment_method_id)) | {"food_order": apply.apply_dispatches(t, sent), "rejects": rejects}

    return _write(t, "settle_open_orders", out_dir, settlement.settle_open_orders(t, paid_at), tables)


@table_query
def merge_member_accounts(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Merge the accounts of one person, and point every table at the account that is kept."""

    def tables(done: DataFrame) -> dict[str, DataFrame]:
        return accounts.merged_tables(t, done.filter("kept_id <> member_id").select("member_id", "kept_id"))

    return _write(t, "merge_member_accounts", out_dir, accounts.merge_member_accounts(t), tables)


@table_query
def erase_members(t: Tables, cutoff: dt.datetime | str, out_dir: str | None = None) -> DataFrame:
    """Erase the personal data of members who have been inactive since before ``cutoff``."""
    return _write(t, "erase_members", out_dir, accounts.erase_members(t, cutoff), lambda done: accounts.erased_tables(t, done.select("member_id")))


@table_query
def propagate_category_ancestors(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Link products to all ancestors of their primary categories."""
    return _write(t, "category_ancestors", out_dir, catalogue.propagate_category_ancestors(t), lambda _: {"product": apply.add_ancestor_links(t)})


@table_query
def derive_menus(t: Tables, mapping: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """List owners' products on their menus, in the groups that ``mapping`` gives."""
    return _write(t, "menus", out_dir, catalogue.derive_menus(t, mapping), lambda done: {"restaurant": apply.add_menu_entries(t, done)})


def build_catalogue(
    t: Tables,
    parent_mapping: DataFrame,
    templates: DataFrame,
    patterns: DataFrame,
    class_mapping: DataFrame,
    menu_mapping: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a catalogue from owner mappings, each step on the tables that the last one left.

    Category parents come first, then template groups with their features, attachments of
    groups to products, primary categories with all their ancestors, and menus.  Writes the
    new ``product`` and ``restaurant`` tables.  Returns for each product its owner, code and
    primary category and how many categories, groups and menus it is in.
    """
    out = (out_dir or work_dir(t.spark, "catalogue")).rstrip("/")

    def then(product: DataFrame) -> Tables:
        return t.with_frames(product=materialize(product, "product"))

    t = then(apply.set_category_parents(t, catalogue.link_category_parents(t, parent_mapping)))
    groups = catalogue.expand_group_templates(t, templates)
    t = then(apply.add_template_groups(t, groups, catalogue.assign_features_to_groups(t, groups, patterns)))
    t = then(apply.attach_groups(t, catalogue.attach_groups_to_products(t)))
    t = then(apply.set_primary_categories(t, catalogue.classify_products(t, class_mapping)))
    publish(t, out, {"product": apply.add_ancestor_links(t)})
    t = after(t, out)
    publish(t, out, {"restaurant": apply.add_menu_entries(t, catalogue.derive_menus(t, menu_mapping))})
    menus = after(t, out).restaurant.select("id", F.explode("menu.product_id").alias("product_id"))
    listed = menus.groupBy("product_id").agg(F.count_distinct("id").alias("menus"))
    primary = F.array_min(F.transform(F.filter("categories", lambda c: c["is_primary"]), lambda c: c["category_id"]))
    size = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("bigint").alias(c)
    products = t.product.select(
        F.col("id").alias("product_id"), F.col("created_by_id").alias("owner_id"), "code", primary.alias("primary_category_id"), size("categories"), size("feature_groups")
    )
    return products.join(listed, "product_id", "left").withColumn("menus", F.coalesce("menus", F.lit(0)))


@table_query
def deduplicate_bands(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Point price rules at one band for each pair of bounds."""
    return _write(t, "bands", out_dir, quality.deduplicate_bands(t), lambda _: {"price_component": quality.repoint_bands(t)})


@table_query
def assign_daily_codes(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Recompute the codes of payments, price rules and feedback."""
    return _write(t, "daily_codes", out_dir, quality.assign_daily_codes(t), lambda _: apply.recode_tables(t))


@table_query
def chain_subscriptions(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Shift overlapping subscription periods."""
    return _write(t, "chained", out_dir, quality.chain_subscriptions(t), lambda _: {"monthly_subscription": apply.rewrite_subscriptions(t)})


@table_query
def validate_tables(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Write the table of all rule breaks."""
    return _write(t, "violations", out_dir, quality.validate_tables(t), lambda _: {})


@table_query
def order_fact_table(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Write the order facts, partitioned by order month."""
    facts, out = analytics.order_fact_table(t), (out_dir or work_dir(t.spark, "order_facts")).rstrip("/")
    analytics.write_order_facts(facts, f"{out}/order_facts")
    return t.spark.read.parquet(f"{out}/order_facts").select(*facts.columns)
