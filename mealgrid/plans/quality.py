"""Table-wide validation, repair and change-capture jobs.

Each job checks or repairs whole tables at once: row-local rules become one filtered
pass, keys become grouped counts, references become anti joins, and order-dependent
rules (limits, running counts, chains) become windows or folds over small per-key
groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.functions.codes import daily_codes
from mealgrid.functions.dates import add_months_eom, timestamp_value
from mealgrid.functions.orders import distinct_feedback, distinct_lines, distinct_payments, invoices
from mealgrid.operators.ranking import bucketed_running_sum, range_positions
from mealgrid.plans.views import category_links, menu_entries
from mealgrid.sources.tables import Tables, table_query

PRICE_RULE_CODE = -20300


def _first_failing(checks: list[tuple[Column, str]]) -> Column:
    out = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


@table_query
def validate_price_rules(t: Tables) -> DataFrame:
    """Price rules whose type and scopes contradict each other, with the first failed check."""
    pc = t.price_component
    target = F.col("product_id").isNotNull() | F.col("product_feature_id").isNotNull()
    check = _first_failing(
        [
            ((F.col("price_type") == 1) & (~target | F.col("amount").isNull()), "base_needs_target"),
            (target & F.col("order_value").isNotNull(), "target_excludes_order_value"),
            (target & F.col("vendor_id").isNotNull(), "target_excludes_vendor"),
            (F.col("quantity_break").isNotNull() & ~target, "band_needs_target"),
        ]
    )
    return (
        pc.select(F.col("id").alias("rule_id"), check.alias("check"))
        .filter(F.col("check").isNotNull())
        .withColumn("code", F.lit(PRICE_RULE_CODE))
    )


@table_query
def validate_redemptions(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Check every voucher redemption against the voucher's limit and validity.

    Redemptions naming no invoice are 'orphan'.  Per voucher the rest act one at a time
    in (invoiced_at, distribution_id) order; rejected ones use up nothing, so a
    redemption hits the 'limit' exactly when the in-period redemptions before it
    already reach the limit, and otherwise fails 'validity' when out of period (a NULL
    end means ``as_of``).
    """
    at = timestamp_value(as_of)
    red = t.voucher.select(
        F.col("id").alias("voucher_id"), "usage_limit", "from_date", "thru_date", F.explode("grants").alias("g")
    ).filter(F.col("g.redeemed_invoice_id").isNotNull()).select(
        "voucher_id",
        "usage_limit",
        "from_date",
        "thru_date",
        F.col("g.distribution_id").alias("distribution_id"),
        F.col("g.redeemed_invoice_id").alias("invoice_id"),
    )
    inv = invoices(t).select("invoice_id", "invoiced_at")
    red = red.join(inv, "invoice_id", "left")
    in_period = (F.col("invoiced_at") >= F.col("from_date")) & (
        F.col("invoiced_at") <= F.coalesce(F.col("thru_date"), at)
    )
    known = red.filter(F.col("invoiced_at").isNotNull()).withColumn("ok_period", in_period)
    # In-period redemptions before each one, counted per (voucher, day) and shifted by
    # earlier days, so a heavily used voucher is not ordered in a single task.
    known = bucketed_running_sum(
        known,
        ["voucher_id"],
        [F.to_date("invoiced_at")],
        [F.col("invoiced_at"), F.col("distribution_id")],
        F.col("ok_period").cast("int"),
        "before",
    )
    reason = (
        F.when(F.col("usage_limit").isNotNull() & (F.col("before") >= F.col("usage_limit")), "limit")
        .when(~F.col("ok_period"), "validity")
    )
    checked = known.select("distribution_id", "voucher_id", "invoice_id", reason.alias("reason"))
    orphans = red.filter(F.col("invoiced_at").isNull()).select(
        "distribution_id", "voucher_id", "invoice_id", F.lit("orphan").alias("reason")
    )
    out = checked.unionByName(orphans)
    return out.select(
        "distribution_id",
        "voucher_id",
        "invoice_id",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.lit(PRICE_RULE_CODE)).alias("code"),
    )


def validate_limit_changes(t: Tables, changes: DataFrame) -> DataFrame:
    """Reject usage-limit changes (voucher_id, new_limit) that fall to or below the
    voucher's redemptions so far; a NULL new limit passes."""
    redeemed = t.voucher.select(
        F.col("id").alias("voucher_id"),
        F.size(F.filter("grants", lambda g: g["redeemed_invoice_id"].isNotNull())).cast("bigint").alias("redeemed"),
    )
    r = changes.join(redeemed, "voucher_id", "left").withColumn("redeemed", F.coalesce("redeemed", F.lit(0)))
    bad = F.col("new_limit").isNotNull() & (F.col("redeemed") >= F.col("new_limit"))
    return r.select(
        "voucher_id",
        F.col("new_limit").cast("int"),
        "redeemed",
        F.when(bad, "rejected").otherwise("accepted").alias("outcome"),
        F.when(bad, F.lit(PRICE_RULE_CODE)).alias("code"),
    )


def check_paid_order_lock(t: Tables, changes: DataFrame) -> DataFrame:
    """Reject line changes on invoiced orders (-20001).

    Changes: order_item_id, change_kind ('insert', 'update' or 'delete'), old_order_id,
    new_order_id.  Deletes are checked against the old order, inserts and updates
    against the new one.
    """
    paid = invoices(t).select("order_id").distinct().withColumn("paid", F.lit(True))
    checked = changes.withColumn(
        "order_id", F.when(F.col("change_kind") == "delete", F.col("old_order_id")).otherwise(F.col("new_order_id"))
    )
    r = checked.join(paid, "order_id", "left")
    return r.select(
        "order_item_id",
        "change_kind",
        "order_id",
        F.when(F.col("paid").isNotNull(), "rejected").otherwise("accepted").alias("outcome"),
        F.when(F.col("paid").isNotNull(), F.lit(-20001)).alias("code"),
    )


@table_query
def check_items_on_menu(t: Tables) -> DataFrame:
    """Lines whose order or product is unknown (-20003) or whose product is not on the
    order's restaurant's menu (-20002); availability and dates are ignored."""
    lines = distinct_lines(t).select(F.col("id").alias("order_item_id"), "order_id", "product_id")
    orders = t.food_order.select(F.col("id").alias("order_id"), "restaurant_id")
    products = t.product.select(F.col("id").alias("product_id")).withColumn("known_product", F.lit(True))
    menu = menu_entries(t).select("restaurant_id", "product_id").distinct().withColumn("on_menu", F.lit(True))
    r = lines.join(orders, "order_id", "left").join(products, "product_id", "left").join(
        menu, ["restaurant_id", "product_id"], "left"
    )
    code = F.when(F.col("restaurant_id").isNull() | F.col("known_product").isNull(), -20003).when(
        F.col("on_menu").isNull(), -20002
    )
    return r.select("order_item_id", "order_id", "product_id", code.alias("code")).filter(F.col("code").isNotNull())


def check_product_deletes(t: Tables, keys: DataFrame) -> DataFrame:
    """Decide product deletes (keys: product_id): blocked by attached feature groups
    (-20021), category links, expired ones included (-20022), or both (-20023)."""
    counts = t.product.select(
        F.col("id").alias("product_id"),
        F.size(F.array_distinct(F.transform("feature_groups", lambda g: g["group_id"]))).cast("bigint").alias("groups"),
        F.size(F.array_distinct(F.transform("categories", lambda c: c["category_id"]))).cast("bigint").alias("categories"),
    )
    r = keys.select("product_id").join(counts, "product_id", "left").select(
        "product_id", F.coalesce("groups", F.lit(0)).alias("groups"), F.coalesce("categories", F.lit(0)).alias("categories")
    )
    code = (
        F.when((F.col("groups") > 0) & (F.col("categories") > 0), -20023)
        .when(F.col("groups") > 0, -20021)
        .when(F.col("categories") > 0, -20022)
    )
    return r.select(
        "product_id",
        "groups",
        "categories",
        F.when(code.isNull(), "allowed").otherwise("blocked").alias("outcome"),
        code.alias("code"),
    )


@table_query
def enforce_primary_category(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Per product: reject more than one open primary category (-20020), or promote the
    earliest open link when none of the open links is primary."""
    at = timestamp_value(as_of)
    links = category_links(t).filter(F.col("thru_date").isNull() | (F.col("thru_date") > at))
    per = links.groupBy("product_id").agg(
        F.count_distinct(F.when(F.col("is_primary"), F.col("category_id"))).alias("primaries"),
        F.min_by("category_id", F.struct(F.col("from_date"), F.col("category_id"))).alias(
            "first_link"
        ),
    )
    return per.filter(F.col("primaries") != 1).select(
        "product_id",
        F.when(F.col("primaries") > 1, "reject").otherwise("promote").alias("action"),
        F.when(F.col("primaries") == 0, F.col("first_link")).alias("category_id"),
        F.when(F.col("primaries") > 1, F.lit(-20020)).alias("code"),
    )


@table_query
def resolve_default_addresses(t: Tables) -> DataFrame:
    """Leave each member at most one primary address, the highest address_id, demoting
    the others; members without a primary stay without one."""
    addrs = t.members.select(F.col("id").alias("member_id"), F.explode("addresses").alias("a")).select(
        "member_id", F.col("a.address_id").alias("address_id"), F.col("a.is_primary").alias("is_primary")
    )
    prim = addrs.filter(F.col("is_primary"))
    latest = prim.groupBy("member_id").agg(F.max("address_id").alias("keep"))
    return (
        prim.join(latest, "member_id")
        .filter(F.col("address_id") != F.col("keep"))
        .select("member_id", "address_id", F.lit(False).alias("is_primary"))
        .distinct()
    )


@table_query
def limit_feedback_images(t: Tables, limit: int = 3) -> DataFrame:
    """Feedback images beyond the ``limit``-th per feedback in (uploaded_at, id) order."""
    imgs = (
        distinct_feedback(t)
        .select(F.col("id").alias("feedback_id"), F.explode("images").alias("i"))
        .select("feedback_id", F.col("i.id").alias("image_id"), F.col("i.uploaded_at").alias("uploaded_at"))
        .dropDuplicates(["feedback_id", "image_id"])
    )
    w = Window.partitionBy("feedback_id").orderBy("uploaded_at", "image_id")
    return (
        imgs.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") > limit)
        .select("feedback_id", "image_id", "position", F.lit(-20002).alias("code"))
    )


@table_query
def chain_subscriptions(t: Tables) -> DataFrame:
    """Shift each member's overlapping periods to start when earlier coverage ends.

    Periods are folded per member in (from_date, id) order, carrying the latest end so
    far; an overlapping period restarts there and keeps its length in whole months
    (month difference rounded half up, with month-end days mapping to month ends).
    A member's periods are few, so the fold runs on a sorted array per member.
    """
    subs = t.monthly_subscription.select(
        "member_id",
        F.struct(
            F.col("from_date").alias("from_date"),
            F.col("id").alias("id"),
            F.col("thru_date").alias("thru_date"),
            F.round(F.months_between("thru_date", "from_date", False), 0).cast("int").alias("months"),
        ).alias("p"),
    )
    per = subs.groupBy("member_id").agg(F.array_sort(F.collect_list("p")).alias("ps"))
    acc_type = "struct<e: timestamp_ntz, out: array<struct<id: bigint, from_date: timestamp_ntz, thru_date: timestamp_ntz, shifted: boolean>>>"
    init = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("e"),
        F.array().cast("array<struct<id: bigint, from_date: timestamp_ntz, thru_date: timestamp_ntz, shifted: boolean>>").alias("out"),
    ).cast(acc_type)

    def step(acc, p):
        shift = acc["e"].isNotNull() & (acc["e"] > p["from_date"])
        start = F.when(shift, acc["e"]).otherwise(p["from_date"])
        end = F.when(shift, add_months_eom(acc["e"], p["months"])).otherwise(p["thru_date"])
        row = F.struct(
            p["id"].alias("id"), start.alias("from_date"), end.alias("thru_date"), shift.alias("shifted")
        )
        new_e = F.when(acc["e"].isNull(), end).otherwise(F.greatest(acc["e"], end))
        return F.struct(new_e.alias("e"), F.array_append(acc["out"], row).alias("out")).cast(acc_type)

    folded = per.select("member_id", F.explode(F.aggregate("ps", init, step)["out"]).alias("r"))
    return folded.select(
        F.col("r.id").alias("subscription_id"),
        "member_id",
        F.col("r.from_date").alias("from_date"),
        F.col("r.thru_date").alias("thru_date"),
        F.col("r.shifted").alias("shifted"),
    )


def audit_product_changes(t: Tables, updates: DataFrame) -> DataFrame:
    """Log every changed product name or description of a batch of updates.

    Updates: product_id, name, description (new values), changed_at, changed_by.  Every
    update takes the next daily audit number (in (changed_at, product_id) order within
    its day) even if nothing changes.  audit_id = 'PA' + yyMMdd + the number as at least
    four digits, plus '01' (NAME) or '02' (DESCRIPTION) only when both changed.
    """
    old = t.product.select(F.col("id").alias("product_id"), F.col("name").alias("old_name"), F.col("description").alias("old_description"))
    u = updates.join(old, "product_id").withColumn("day", F.to_date("changed_at"))
    numbered = range_positions(u, ["changed_at", "product_id"], ["day"], name="n")
    name_changed = ~F.col("name").eqNullSafe(F.col("old_name"))
    desc_changed = ~F.col("description").eqNullSafe(F.col("old_description"))
    both = name_changed & desc_changed
    base = F.concat(F.lit("PA"), F.date_format("changed_at", "yyMMdd"), F.format_string("%04d", F.col("n")))
    entries = F.array(
        F.when(name_changed, F.struct(F.lit("NAME").alias("column_name"), F.col("old_name").alias("old_value"), F.col("name").alias("new_value"), F.lit("01").alias("suffix"))),
        F.when(desc_changed, F.struct(F.lit("DESCRIPTION").alias("column_name"), F.col("old_description").alias("old_value"), F.col("description").alias("new_value"), F.lit("02").alias("suffix"))),
    )
    rows = numbered.select(
        "product_id", "changed_at", "changed_by", base.alias("base"), both.alias("both"), F.explode(F.array_compact(entries)).alias("e")
    )
    return rows.select(
        F.concat(F.col("base"), F.when(F.col("both"), F.col("e.suffix")).otherwise(F.lit(""))).alias("audit_id"),
        "product_id",
        F.col("e.column_name").alias("column_name"),
        F.col("e.old_value").alias("old_value"),
        F.col("e.new_value").alias("new_value"),
        "changed_at",
        "changed_by",
    )


@table_query
def assign_daily_codes(t: Tables) -> DataFrame:
    """Recompute payment (REF yyyyMMdd), price rule (PR yyyyMMdd) and feedback
    (FB ddMMyyyy) codes with a four-digit-or-wider counter restarting each day."""
    pay = daily_codes(distinct_payments(t).select("id", "paid_at"), "paid_at", "id", "REF", "yyyyMMdd")
    pr = daily_codes(t.price_component.select("id", "from_date"), "from_date", "id", "PR", "yyyyMMdd")
    fb = daily_codes(distinct_feedback(t).select("id", "created_at"), "created_at", "id", "FB", "ddMMyyyy")
    return (
        pay.select(F.lit("payment").alias("table_name"), F.col("id").alias("row_id"), "code")
        .unionByName(pr.select(F.lit("price_component").alias("table_name"), F.col("id").alias("row_id"), "code"))
        .unionByName(fb.select(F.lit("feedback").alias("table_name"), F.col("id").alias("row_id"), "code"))
    )


def upsert_feedback(t: Tables, changes: DataFrame) -> DataFrame:
    """Merge moderation changes into feedback.

    Changes: id, status, changed_at, seq (position in the batch).  The latest change per
    id wins (ties by the later position); it sets status and stamps updated_at with its
    time.  Ids not in feedback are inserted.  Rows without changes keep their status,
    and a NULL updated_at is filled with created_at.
    """
    fb = distinct_feedback(t).select("id", "status", "updated_at", "created_at", "rating")
    last = changes.groupBy("id").agg(
        F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "seq")).alias("c")
    )
    merged = fb.join(last, "id", "full")
    return merged.select(
        "id",
        F.when(F.col("c").isNotNull(), F.col("c.status")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("c").isNotNull(), F.col("c.changed_at"))
        .otherwise(F.coalesce(F.col("updated_at"), F.col("created_at")))
        .alias("updated_at"),
        "rating",
    )


def _broken_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]], id_col: str = "id") -> DataFrame:
    """One pass over a table: each row emits the names of the rules it breaks (a rule
    whose condition is NULL passes)."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules]))
    return df.select(F.col(id_col).alias("row_id"), F.explode(names).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", "row_id"
    )


def _line_rules() -> list[tuple[str, Column]]:
    return [
        ("quantity", F.col("quantity") <= 0),
        ("unit_price", F.col("unit_price").isNull() | (F.col("unit_price") <= 0)),
    ]


def _with_parents(child: DataFrame, references: dict[str, tuple[str, DataFrame]]) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """``child`` marked with the parents it finds, and a rule for each that it names in vain;
    ``references`` maps a rule to the naming column and the parent table."""
    rules = []
    for rule, (fk, parent) in references.items():
        found = parent.select(F.col("id").alias(fk)).distinct().withColumn(f"__{rule}", F.lit(True))
        child = child.join(found, fk, "left")
        rules.append((rule, F.col(fk).isNotNull() & F.col(f"__{rule}").isNull()))
    return child, rules


def _line_parents(t: Tables) -> tuple[DataFrame, list[tuple[str, Column]]]:
    return _with_parents(distinct_lines(t), {"orphan_order": ("order_id", t.food_order), "orphan_product": ("product_id", t.product)})


@table_query
def check_rows(t: Tables) -> DataFrame:
    """Row-local rule breaks: order type, quantity, unit price, rating, status, amount XOR
    rate, rules without scope, end before start, usage limit, negative payment."""
    return _union([_check_other_rows(t), _broken_rules(distinct_lines(t), "order_item", _line_rules())])


def _check_other_rows(t: Tables) -> DataFrame:
    """Row-local rule breaks of all tables but the order lines."""
    statuses = ["VISIBLE", "HIDDEN", "REPORTED"]
    scope_cols = [
        "product_id", "product_feature_id", "product_category_id", "quantity_break", "order_value",
        "restaurant_id", "membership_id", "voucher_id", "vendor_id",
    ]
    no_scope = F.lit(True)
    for c in scope_cols:
        no_scope = no_scope & F.col(c).isNull()
    parts = [
        _broken_rules(t.food_order, "food_order", [("order_type", ~F.col("order_type").isin(1, 2))]),
        _broken_rules(
            distinct_feedback(t),
            "feedback",
            [
                ("rating", (F.col("rating") < 1) | (F.col("rating") > 10)),
                ("status", ~F.col("status").isin(*statuses)),
            ],
        ),
        _broken_rules(
            t.price_component,
            "price_component",
            [
                ("value_xor", F.col("amount").isNull() == F.col("percentage").isNull()),
                ("no_scope", no_scope),
                ("dates", F.col("thru_date") <= F.col("from_date")),
            ],
        ),
        _broken_rules(t.monthly_subscription, "monthly_subscription", [("dates", F.col("thru_date") <= F.col("from_date"))]),
        _broken_rules(t.voucher, "voucher", [("usage_limit", F.col("usage_limit") <= 0)]),
        _broken_rules(distinct_payments(t), "payment", [("amount", F.col("amount") < 0)]),
    ]
    return _union(parts)


@table_query
def check_unique(t: Tables) -> DataFrame:
    """Duplicate keys: repeated usernames, two payments invoicing one order, two feedback
    rows on one (order, item) with NULL equal to NULL; every row of a group is listed."""
    pay = distinct_payments(t)
    fb = distinct_feedback(t)
    dup_user = t.members.groupBy("username").agg(F.count("*").alias("n")).filter("n > 1")
    users = t.members.join(dup_user, "username", "left_semi").select(
        F.lit("members").alias("table_name"), F.lit("dup_username").alias("rule"), F.col("id").alias("row_id")
    )
    inv_orders = pay.filter(F.col("invoice.order_id").isNotNull()).select("id", F.col("invoice.order_id").alias("oid"))
    dup_inv = inv_orders.groupBy("oid").agg(F.count("*").alias("n")).filter("n > 1")
    invs = inv_orders.join(dup_inv, "oid", "left_semi").select(
        F.lit("payment").alias("table_name"), F.lit("dup_invoice").alias("rule"), F.col("id").alias("row_id")
    )
    fb_keys = fb.select("id", F.col("order_id").alias("o"), F.col("order_item_id").alias("i"))
    dup_fb = fb_keys.groupBy("o", "i").agg(F.count("*").alias("n")).filter("n > 1")
    fbs = fb_keys.join(dup_fb, fb_keys["o"].eqNullSafe(dup_fb["o"]) & fb_keys["i"].eqNullSafe(dup_fb["i"]), "left_semi").select(
        F.lit("feedback").alias("table_name"), F.lit("dup_feedback").alias("rule"), F.col("id").alias("row_id")
    )
    return _union([users, invs, fbs])


@table_query
def check_references(t: Tables) -> DataFrame:
    """Dangling references: orders of unknown members, lines of unknown orders or
    products, subscriptions of unknown plans."""
    lines, rules = _line_parents(t)
    return _union([_check_other_references(t), _broken_rules(lines, "order_item", rules)])


def _check_other_references(t: Tables) -> DataFrame:
    """Dangling references of all tables but the order lines."""
    orders = _with_parents(t.food_order, {"orphan_member": ("member_id", t.members)})
    plans = _with_parents(t.monthly_subscription, {"orphan_plan": ("membership_id", t.membership)})
    return _union([_broken_rules(orders[0], "food_order", orders[1]), _broken_rules(plans[0], "monthly_subscription", plans[1])])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@table_query
def validate_tables(t: Tables) -> DataFrame:
    """Every row-local rule break, duplicate key and dangling reference, one row per
    (table, rule, offending row id); a rule on a NULL value passes unless it says NULL.

    Order lines, the largest table, meet all their rules in one pass."""
    lines, rules = _line_parents(t)
    of_lines = _broken_rules(lines, "order_item", [*_line_rules(), *rules])
    return _union([_check_other_rows(t), check_unique(t), _check_other_references(t), of_lines]).distinct()


def _band_rows(t: Tables) -> DataFrame:
    pc = t.price_component
    q = pc.filter(F.col("quantity_break").isNotNull()).select(
        F.lit("quantity").alias("band_kind"),
        F.col("quantity_break.id").alias("band_id"),
        F.col("quantity_break.from_quantity").cast("decimal(18,2)").alias("lo"),
        F.col("quantity_break.thru_quantity").cast("decimal(18,2)").alias("hi"),
    )
    v = pc.filter(F.col("order_value").isNotNull()).select(
        F.lit("order_value").alias("band_kind"),
        F.col("order_value.id").alias("band_id"),
        F.col("order_value.from_amount").alias("lo"),
        F.col("order_value.thru_amount").alias("hi"),
    )
    return q.unionByName(v)


def band_canonical_ids(t: Tables) -> DataFrame:
    """Per (band_kind, band_id): the lowest id among bands of that kind with equal bounds
    (grouping treats NULL bounds as equal)."""
    rows = _band_rows(t)
    canon = rows.groupBy("band_kind", "lo", "hi").agg(F.min("band_id").alias("canonical_id"))
    bands = rows.select("band_kind", "band_id", "lo", "hi").distinct()
    return bands.join(
        canon,
        (bands["band_kind"] == canon["band_kind"]) & bands["lo"].eqNullSafe(canon["lo"]) & bands["hi"].eqNullSafe(canon["hi"]),
    ).select(bands["band_kind"], "band_id", "canonical_id")


@table_query
def deduplicate_bands(t: Tables) -> DataFrame:
    """Merge quantity and order-value bands with equal bounds into the lowest id.

    One row per distinct band: its canonical id and the number of price rules that
    ``repoint_bands`` moves off it (0 for canonical bands).  Running the job on its own
    output changes nothing."""
    holders = _band_rows(t).groupBy("band_kind", "band_id").agg(F.count("*").alias("holders"))
    ids = band_canonical_ids(t).dropDuplicates(["band_kind", "band_id"])
    return ids.join(holders, ["band_kind", "band_id"]).select(
        "band_kind",
        "band_id",
        "canonical_id",
        F.when(F.col("band_id") != F.col("canonical_id"), F.col("holders")).otherwise(F.lit(0)).cast("bigint").alias(
            "rules_repointed"
        ),
    )


def repoint_bands(t: Tables) -> DataFrame:
    """price_component with every band replaced by its canonical band."""
    ids = band_canonical_ids(t).dropDuplicates(["band_kind", "band_id"])
    q = ids.filter(F.col("band_kind") == "quantity").select(F.col("band_id").alias("q_id"), F.col("canonical_id").alias("q_canon"))
    v = ids.filter(F.col("band_kind") == "order_value").select(F.col("band_id").alias("v_id"), F.col("canonical_id").alias("v_canon"))
    pc = t.price_component
    out = pc.join(q, pc["quantity_break.id"] == q["q_id"], "left").join(
        v, pc["order_value.id"] == v["v_id"], "left"
    )
    return out.withColumn(
        "quantity_break", F.when(F.col("quantity_break").isNotNull(), F.col("quantity_break").withField("id", F.col("q_canon")))
    ).withColumn(
        "order_value", F.when(F.col("order_value").isNotNull(), F.col("order_value").withField("id", F.col("v_canon")))
    ).select(*pc.columns)


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

CHECK_ITEMS_ON_MENU_SQL = """
WITH li AS (SELECT DISTINCT ON (id) id, order_id, product_id FROM order_item),
menu AS (SELECT DISTINCT r.id AS restaurant_id, m.product_id FROM restaurant r, unnest(r.menu) u(m)),
x AS (
    SELECT li.id AS order_item_id, li.order_id, li.product_id,
           CASE WHEN o.id IS NULL OR p.id IS NULL THEN -20003
                WHEN menu.product_id IS NULL THEN -20002 END AS code
    FROM li LEFT JOIN food_order o ON o.id = li.order_id LEFT JOIN product p ON p.id = li.product_id
    LEFT JOIN menu ON menu.restaurant_id = o.restaurant_id AND menu.product_id = li.product_id
)
SELECT * FROM x WHERE code IS NOT NULL
"""

VALIDATE_PRICE_RULES_SQL = """
WITH c AS (
    SELECT id AS rule_id,
           CASE WHEN price_type = 1 AND ((product_id IS NULL AND product_feature_id IS NULL) OR amount IS NULL)
                     THEN 'base_needs_target'
                WHEN (product_id IS NOT NULL OR product_feature_id IS NOT NULL) AND order_value IS NOT NULL
                     THEN 'target_excludes_order_value'
                WHEN (product_id IS NOT NULL OR product_feature_id IS NOT NULL) AND vendor_id IS NOT NULL
                     THEN 'target_excludes_vendor'
                WHEN quantity_break IS NOT NULL AND product_id IS NULL AND product_feature_id IS NULL
                     THEN 'band_needs_target' END AS "check"
    FROM price_component
)
SELECT rule_id, "check", -20300 AS code FROM c WHERE "check" IS NOT NULL
"""

LIMIT_FEEDBACK_IMAGES_SQL = """
WITH i AS (
    SELECT DISTINCT f.id AS feedback_id, u.i.id AS image_id, u.i.uploaded_at AS uploaded_at
    FROM (SELECT DISTINCT ON (id) * FROM feedback) f, unnest(f.images) u(i)
)
SELECT feedback_id, image_id, position::INT AS position, -20002 AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY feedback_id ORDER BY uploaded_at, image_id) AS position FROM i
) WHERE position > 3
"""

RESOLVE_DEFAULT_ADDRESSES_SQL = """
WITH a AS (SELECT m.id AS member_id, u.a.address_id AS address_id FROM members m, unnest(m.addresses) u(a) WHERE u.a.is_primary),
k AS (SELECT member_id, max(address_id) AS keep FROM a GROUP BY 1)
SELECT DISTINCT a.member_id, a.address_id, false AS is_primary FROM a JOIN k USING (member_id) WHERE a.address_id <> k.keep
"""

VALIDATE_TABLES_SQL = """
WITH oi AS (SELECT DISTINCT ON (id) * FROM order_item),
pay AS (SELECT DISTINCT ON (id) * FROM payment),
fb AS (SELECT DISTINCT ON (id) * FROM feedback),
v AS (
    SELECT 'food_order' AS table_name, 'order_type' AS rule, id AS row_id FROM food_order WHERE order_type NOT IN (1, 2)
    UNION ALL SELECT 'order_item', 'quantity', id FROM oi WHERE quantity <= 0
    UNION ALL SELECT 'order_item', 'unit_price', id FROM oi WHERE unit_price IS NULL OR unit_price <= 0
    UNION ALL SELECT 'feedback', 'rating', id FROM fb WHERE rating < 1 OR rating > 10
    UNION ALL SELECT 'feedback', 'status', id FROM fb WHERE status NOT IN ('VISIBLE', 'HIDDEN', 'REPORTED')
    UNION ALL SELECT 'price_component', 'value_xor', id FROM price_component WHERE (amount IS NULL) = (percentage IS NULL)
    UNION ALL SELECT 'price_component', 'no_scope', id FROM price_component
        WHERE product_id IS NULL AND product_feature_id IS NULL AND product_category_id IS NULL AND quantity_break IS NULL
          AND order_value IS NULL AND restaurant_id IS NULL AND membership_id IS NULL AND voucher_id IS NULL AND vendor_id IS NULL
    UNION ALL SELECT 'price_component', 'dates', id FROM price_component WHERE thru_date <= from_date
    UNION ALL SELECT 'monthly_subscription', 'dates', id FROM monthly_subscription WHERE thru_date <= from_date
    UNION ALL SELECT 'voucher', 'usage_limit', id FROM voucher WHERE usage_limit <= 0
    UNION ALL SELECT 'payment', 'amount', id FROM pay WHERE amount < 0
    UNION ALL SELECT 'members', 'dup_username', id FROM members
        WHERE username IN (SELECT username FROM members GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'payment', 'dup_invoice', id FROM pay
        WHERE invoice.order_id IN (SELECT invoice.order_id FROM pay WHERE invoice.order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'feedback', 'dup_feedback', f.id FROM fb f JOIN (
        SELECT order_id, order_item_id FROM fb GROUP BY ALL HAVING count(*) > 1
    ) d ON d.order_id IS NOT DISTINCT FROM f.order_id AND d.order_item_id IS NOT DISTINCT FROM f.order_item_id
    UNION ALL SELECT 'food_order', 'orphan_member', id FROM food_order WHERE member_id NOT IN (SELECT id FROM members)
    UNION ALL SELECT 'order_item', 'orphan_order', id FROM oi WHERE order_id NOT IN (SELECT id FROM food_order)
    UNION ALL SELECT 'order_item', 'orphan_product', id FROM oi WHERE product_id NOT IN (SELECT id FROM product)
    UNION ALL SELECT 'monthly_subscription', 'orphan_plan', id FROM monthly_subscription
        WHERE membership_id NOT IN (SELECT id FROM membership)
)
SELECT DISTINCT table_name, rule, row_id FROM v
"""

VALIDATE_REDEMPTIONS_SQL = """
WITH inv AS (SELECT DISTINCT ON (invoice.id) invoice.id AS invoice_id, invoice.invoiced_at AS t FROM payment WHERE invoice IS NOT NULL),
r AS (
    SELECT v.id AS voucher_id, v.usage_limit, v.from_date, v.thru_date, u.g.distribution_id AS distribution_id,
           u.g.redeemed_invoice_id AS invoice_id
    FROM voucher v, unnest(v.grants) u(g) WHERE u.g.redeemed_invoice_id IS NOT NULL
),
k AS (
    SELECT r.*, inv.t, inv.t >= r.from_date AND inv.t <= coalesce(r.thru_date, TIMESTAMP '{as_of}') AS ok
    FROM r JOIN inv USING (invoice_id)
),
c AS (
    SELECT *, coalesce(sum(ok::INT) OVER (PARTITION BY voucher_id ORDER BY t, distribution_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM k
),
x AS (
    SELECT distribution_id, voucher_id, invoice_id,
           CASE WHEN usage_limit IS NOT NULL AND before >= usage_limit THEN 'limit' WHEN NOT ok THEN 'validity' END AS reason
    FROM c
    UNION ALL
    SELECT distribution_id, voucher_id, invoice_id, 'orphan' FROM r WHERE invoice_id NOT IN (SELECT invoice_id FROM inv)
)
SELECT distribution_id, voucher_id, invoice_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       reason, CASE WHEN reason IS NOT NULL THEN -20300 END AS code
FROM x
"""

ASSIGN_DAILY_CODES_SQL = """
SELECT 'payment' AS table_name, id AS row_id,
       'REF' || strftime(paid_at, '%Y%m%d') || lpad(row_number() OVER (PARTITION BY paid_at::DATE ORDER BY paid_at, id)::VARCHAR, 4, '0') AS code
FROM (SELECT DISTINCT ON (id) * FROM payment)
UNION ALL
SELECT 'price_component', id,
       'PR' || strftime(from_date, '%Y%m%d') || lpad(row_number() OVER (PARTITION BY from_date::DATE ORDER BY from_date, id)::VARCHAR, 4, '0')
FROM price_component
UNION ALL
SELECT 'feedback', id,
       'FB' || strftime(created_at, '%d%m%Y') || lpad(row_number() OVER (PARTITION BY created_at::DATE ORDER BY created_at, id)::VARCHAR, 4, '0')
FROM (SELECT DISTINCT ON (id) * FROM feedback)
"""

ENFORCE_PRIMARY_CATEGORY_SQL = """
WITH l AS (
    SELECT p.id AS product_id, u.c.category_id AS category_id, u.c.from_date AS from_date, u.c.is_primary AS is_primary
    FROM product p, unnest(p.categories) u(c)
    WHERE u.c.thru_date IS NULL OR u.c.thru_date > TIMESTAMP '{as_of}'
),
per AS (SELECT product_id, count(DISTINCT CASE WHEN is_primary THEN category_id END) AS primaries,
               arg_min(category_id, (from_date, category_id)) AS first_link FROM l GROUP BY 1)
SELECT product_id, CASE WHEN primaries > 1 THEN 'reject' ELSE 'promote' END AS action,
       CASE WHEN primaries = 0 THEN first_link END AS category_id, CASE WHEN primaries > 1 THEN -20020 END AS code
FROM per WHERE primaries <> 1
"""

DEDUPLICATE_BANDS_SQL = """
WITH b AS (
    SELECT 'quantity' AS band_kind, quantity_break.id AS band_id, quantity_break.from_quantity::DECIMAL(18,2) AS lo,
           quantity_break.thru_quantity::DECIMAL(18,2) AS hi FROM price_component WHERE quantity_break IS NOT NULL
    UNION ALL
    SELECT 'order_value', order_value.id, order_value.from_amount, order_value.thru_amount
    FROM price_component WHERE order_value IS NOT NULL
),
holders AS (SELECT band_kind, band_id, count(*) AS n FROM b GROUP BY 1, 2),
canon AS (SELECT band_kind, lo, hi, min(band_id) AS canonical_id FROM b GROUP BY 1, 2, 3),
ids AS (SELECT DISTINCT ON (b.band_kind, b.band_id) b.band_kind, b.band_id, c.canonical_id
        FROM b JOIN canon c ON c.band_kind = b.band_kind AND c.lo IS NOT DISTINCT FROM b.lo AND c.hi IS NOT DISTINCT FROM b.hi)
SELECT ids.band_kind, ids.band_id, ids.canonical_id,
       (CASE WHEN ids.band_id <> ids.canonical_id THEN holders.n ELSE 0 END)::BIGINT AS rules_repointed
FROM ids JOIN holders USING (band_kind, band_id)
"""
