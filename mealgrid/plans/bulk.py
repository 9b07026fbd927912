"""Bulk business operations: request tables in, accepted rows and rejects out.

Every job takes a request table (the operation's arguments as columns plus
``request_id`` and ``requested_at``) and returns one outcome row per request:
``outcome`` is 'accepted' or 'rejected', ``code`` the numeric rejection code (NULL when
accepted) and the new row's columns (NULL when rejected).  Checks apply in a fixed
precedence order; within a batch, requests act as single statements in
(requested_at, request_id) order.  Companion functions build the rows to append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.functions.codes import daily_codes
from mealgrid.functions.dates import add_months_eom
from mealgrid.functions.money import MONEY
from mealgrid.functions.orders import distinct_lines, distinct_payments, invoices
from mealgrid.operators.ids import assign_ids
from mealgrid.sources.tables import Tables


def _first_failure(checks: list[tuple[Column, str, int]]) -> tuple[Column, Column]:
    """(rule, code) of the first failing check, NULL when all pass."""
    rule = F.lit(None).cast("string")
    code = F.lit(None).cast("int")
    for cond, name, num in reversed(checks):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
        code = F.when(cond, F.lit(num)).otherwise(code)
    return rule, code


def _outcome(code: Column) -> Column:
    return F.when(code.isNull(), "accepted").otherwise("rejected")


def _first_per(df: DataFrame, key: str) -> Column:
    """True for the earliest request per key in (requested_at, request_id) order."""
    return F.row_number().over(Window.partitionBy(key).orderBy("requested_at", "request_id")) == 1


# --- payments and dispatch ------------------------------------------------------------


def finalize_payments(t: Tables, requests: DataFrame) -> DataFrame:
    """Turn payment requests into payments and invoices.

    Requests: request_id, order_id, payment_method_id, amount, description,
    requested_at.  An order without items is rejected (-20402); an order already
    invoiced, or paid by an earlier request of the batch, is rejected (-20401).  The
    amount is not compared with any order total.  Payment and invoice share the
    request's time and amount; the payment data is the description as JSON.
    """
    with_items = distinct_lines(t).select("order_id").distinct().withColumn("has_items", F.lit(True))
    invoiced = invoices(t).select("order_id").distinct().withColumn("invoiced", F.lit(True))
    r = (
        requests.join(with_items, "order_id", "left")
        .join(invoiced, "order_id", "left")
        .withColumn("first", _first_per(requests, "order_id"))
    )
    rule, code = _first_failure(
        [
            (F.col("has_items").isNull(), "order_without_items", -20402),
            (F.col("invoiced").isNotNull() | ~F.col("first"), "already_invoiced", -20401),
        ]
    )
    r = r.withColumn("rule", rule).withColumn("code", code)
    ok = F.col("code").isNull()
    return r.select(
        "request_id",
        _outcome(F.col("code")).alias("outcome"),
        "code",
        F.when(ok, F.col("payment_method_id")).cast("bigint").alias("payment_method_id"),
        F.when(ok, F.col("amount")).cast(MONEY).alias("amount"),
        F.when(ok, F.col("requested_at")).alias("paid_at"),
        F.when(ok, F.col("requested_at")).alias("invoiced_at"),
        F.when(ok, F.to_json(F.struct(F.col("description").alias("description")))).alias("payment_method_data"),
    )


def new_payments(t: Tables, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Payment rows (with nested invoices) for accepted payment requests.

    Payment and invoice ids continue above the current maxima; reference codes restart
    each day as REF + yyyyMMdd + counter, continuing after that day's existing codes.
    """
    acc = outcomes.filter(F.col("outcome") == "accepted").join(
        requests.select("request_id", "order_id"), "request_id"
    )
    order = [F.col("paid_at"), F.col("request_id")]
    with_ids = assign_ids(acc, t.payment.select("id"), order, name="id")
    max_inv = invoices(t).select("invoice_id")
    with_ids = assign_ids(with_ids, max_inv, order, name="invoice_id")
    coded = daily_codes(with_ids, "paid_at", "id", "REF", "yyyyMMdd", existing=t.payment.select("paid_at"))
    return coded.select(
        "id",
        "payment_method_id",
        "paid_at",
        F.col("code").alias("ref_no"),
        "amount",
        "payment_method_data",
        F.struct(
            F.col("invoice_id").alias("id"),
            "order_id",
            F.col("invoiced_at").alias("invoiced_at"),
            "amount",
        ).alias("invoice"),
    )


def dispatch_orders(t: Tables, requests: DataFrame) -> DataFrame:
    """Turn dispatch requests into deliveries due 45 minutes after the request.

    Requests: request_id, order_id, address_id, vendor_id, requested_at.  Checks in
    order: unknown order -20001, pickup order -20002, no invoice -20004, already
    dispatched (stored, or by an earlier request of the batch) -20003.
    """
    orders = t.food_order.select(
        F.col("id").alias("order_id"), "order_type", F.col("delivery").isNotNull().alias("has_delivery")
    )
    paid = invoices(t).select("order_id").distinct().withColumn("paid", F.lit(True))
    r = requests.join(orders, "order_id", "left").join(paid, "order_id", "left")
    # Earlier accepted requests of the batch dispatch the order too.
    eligible = F.col("order_type").isNotNull() & (F.col("order_type") != 2) & F.col("paid").isNotNull()
    w = Window.partitionBy("order_id").orderBy("requested_at", "request_id")
    r = r.withColumn(
        "earlier", F.sum(eligible.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    rule, code = _first_failure(
        [
            (F.col("order_type").isNull(), "unknown_order", -20001),
            (F.col("order_type") == 2, "pickup_order", -20002),
            (F.col("paid").isNull(), "unpaid_order", -20004),
            (F.col("has_delivery") | (F.coalesce(F.col("earlier"), F.lit(0)) > 0), "already_dispatched", -20003),
        ]
    )
    r = r.withColumn("code", code)
    ok = F.col("code").isNull()
    return r.select(
        "request_id",
        _outcome(F.col("code")).alias("outcome"),
        "code",
        F.when(ok, F.col("address_id")).cast("bigint").alias("address_id"),
        F.when(ok, F.col("vendor_id")).cast("bigint").alias("vendor_id"),
        F.when(ok, F.col("requested_at")).alias("ordered_at"),
        F.when(ok, F.col("requested_at") + F.expr("INTERVAL 45 MINUTES")).alias("estimated_arrive_at"),
    )


# --- plans -----------------------------------------------------------------------------


def subscribe_members(t: Tables, requests: DataFrame) -> DataFrame:
    """Sell monthly plans: split each paid amount into monthly periods.

    Requests: request_id, member_id, membership_id, amount, payment_method_id,
    requested_at.  Unknown plan -20002; an amount that is not a positive whole multiple
    of the plan price -20001.  An accepted request yields n = amount / price months,
    chained from the later of requested_at and the member's latest expiry (including
    months sold to earlier requests of the same member in the batch).  Each month gets
    a payment of the plan price with {"status":"AUTO_SPLIT","month_index":i}.
    """
    plans = F.broadcast(t.membership.select(F.col("id").alias("membership_id"), F.col("price").alias("price")))
    r = requests.join(plans, "membership_id", "left")
    multiple = F.try_divide(F.col("amount"), F.col("price"))
    rule, code = _first_failure(
        [
            (F.col("price").isNull(), "unknown_plan", -20002),
            (
                F.col("amount").isNull()
                | (F.col("amount") <= 0)
                | (F.col("price") <= 0)
                | (multiple != F.floor(multiple)),
                "bad_amount",
                -20001,
            ),
        ]
    )
    r = r.withColumn("code", code).withColumn("n", F.when(F.col("code").isNull(), multiple.cast("int")))
    latest = t.monthly_subscription.groupBy("member_id").agg(F.max("thru_date").alias("latest"))
    r = r.join(latest, "member_id", "left")
    # Months sold to earlier accepted requests of the same member push the start.
    w = Window.partitionBy("member_id").orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    first_start = F.greatest(F.col("requested_at"), F.coalesce(F.col("latest"), F.col("requested_at")))
    r = r.withColumn("start", add_months_eom(first_start, F.col("before").cast("int")))
    accepted = r.filter(F.col("code").isNull()).select(
        "request_id", "membership_id", "price", "start", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")
    )
    months = accepted.select(
        "request_id",
        F.lit("accepted").alias("outcome"),
        F.lit(None).cast("int").alias("code"),
        F.col("i").cast("int").alias("month_index"),
        F.col("membership_id").cast("bigint").alias("membership_id"),
        add_months_eom(F.col("start"), F.col("i") - 1).alias("from_date"),
        add_months_eom(F.col("start"), F.col("i")).alias("thru_date"),
        F.col("price").cast(MONEY).alias("amount"),
        F.to_json(F.struct(F.lit("AUTO_SPLIT").alias("status"), F.col("i").alias("month_index"))).alias(
            "payment_method_data"
        ),
    )
    rejected = r.filter(F.col("code").isNotNull()).select(
        "request_id",
        F.lit("rejected").alias("outcome"),
        "code",
        F.lit(None).cast("int").alias("month_index"),
        F.lit(None).cast("bigint").alias("membership_id"),
        F.lit(None).cast("timestamp_ntz").alias("from_date"),
        F.lit(None).cast("timestamp_ntz").alias("thru_date"),
        F.lit(None).cast(MONEY).alias("amount"),
        F.lit(None).cast("string").alias("payment_method_data"),
    )
    return months.unionByName(rejected)


def upgrade_memberships(t: Tables, requests: DataFrame) -> DataFrame:
    """Upgrade the member's current period to a dearer plan for the price difference.

    Requests: request_id, member_id, membership_id (target plan), amount,
    payment_method_id, requested_at.  Checks in order: an upgrade payment already made in
    the request's calendar month -20035 (also by an earlier accepted request of the
    batch); no period covering requested_at -20030; unknown target plan -20031; target
    not dearer -20033; amount other than the price difference -20032.  Accepted requests
    pay {"action":"UPGRADE_TOPUP","old_id":<subscription id>} and change that period's
    plan only.
    """
    subs = t.monthly_subscription
    pays = distinct_payments(t).select(F.col("id").alias("payment_id"), "paid_at", "payment_method_data")
    upgrades = (
        subs.select("member_id", F.explode("payment_ids").alias("payment_id"))
        .join(pays, "payment_id")
        .filter(F.col("payment_method_data").contains("UPGRADE_TOPUP"))
        .select("member_id", F.date_trunc("month", "paid_at").cast("timestamp_ntz").alias("month"))
        .distinct()
        .withColumn("upgraded", F.lit(True))
    )
    r = requests.withColumn("month", F.date_trunc("month", "requested_at").cast("timestamp_ntz"))
    r = r.join(upgrades, ["member_id", "month"], "left")
    cover = subs.select(
        F.col("member_id").alias("c_member"),
        F.col("id").alias("subscription_id"),
        F.col("membership_id").alias("current_plan"),
        F.col("from_date").alias("s_from"),
        F.col("thru_date").alias("s_thru"),
    )
    r = r.join(
        cover,
        (F.col("member_id") == F.col("c_member"))
        & (F.col("s_from") <= F.col("requested_at"))
        & (F.col("requested_at") <= F.col("s_thru")),
        "left",
    ).drop("c_member")
    r = r.withColumn(
        "pick", F.row_number().over(Window.partitionBy("request_id").orderBy(F.col("subscription_id").asc_nulls_last()))
    ).filter("pick = 1")
    prices = t.membership.select(F.col("id").alias("plan_id"), F.col("price"))
    r = r.join(F.broadcast(prices.withColumnRenamed("plan_id", "current_plan").withColumnRenamed("price", "old_price")), "current_plan", "left")
    r = r.join(F.broadcast(prices.withColumnRenamed("plan_id", "membership_id").withColumnRenamed("price", "new_price")), "membership_id", "left")
    base_checks = [
        (F.col("subscription_id").isNull(), "no_current_period", -20030),
        (F.col("new_price").isNull(), "unknown_plan", -20031),
        (F.col("new_price") <= F.col("old_price"), "plan_not_dearer", -20033),
        (F.col("amount") != F.col("new_price") - F.col("old_price"), "wrong_amount", -20032),
    ]
    _, pre = _first_failure(base_checks)
    w = Window.partitionBy("member_id", "month").orderBy("requested_at", "request_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    r = r.withColumn("earlier_ok", F.sum(pre.isNull().cast("int")).over(w))
    already = F.col("upgraded").isNotNull() | (F.coalesce(F.col("earlier_ok"), F.lit(0)) > 0)
    _, code = _first_failure([(already, "already_upgraded", -20035), *base_checks])
    r = r.withColumn("code", code)
    ok = F.col("code").isNull()
    return r.select(
        "request_id",
        _outcome(F.col("code")).alias("outcome"),
        "code",
        F.when(ok, F.col("subscription_id")).cast("bigint").alias("subscription_id"),
        F.when(ok, F.col("membership_id")).cast("bigint").alias("new_membership_id"),
        F.when(ok, F.col("amount")).cast(MONEY).alias("amount"),
    )


def upgrade_payment_data(outcomes: DataFrame) -> DataFrame:
    """Payment data of accepted upgrades: {"action":"UPGRADE_TOPUP","old_id":<id>}."""
    return outcomes.filter(F.col("outcome") == "accepted").select(
        "request_id",
        "subscription_id",
        "amount",
        F.to_json(F.struct(F.lit("UPGRADE_TOPUP").alias("action"), F.col("subscription_id").alias("old_id"))).alias(
            "payment_method_data"
        ),
    )


def apply_upgrades(t: Tables, outcomes: DataFrame) -> DataFrame:
    """The subscription table with upgraded periods moved to their new plan."""
    changes = outcomes.filter(F.col("outcome") == "accepted").select(
        F.col("subscription_id").alias("id"), "new_membership_id"
    )
    return (
        t.monthly_subscription.join(changes, "id", "left")
        .withColumn("membership_id", F.coalesce("new_membership_id", "membership_id"))
        .select(*t.monthly_subscription.columns)
    )


# --- vouchers ---------------------------------------------------------------------------


def create_vouchers(t: Tables, requests: DataFrame) -> DataFrame:
    """Create one voucher per request and one discount rule per condition.

    Requests: request_id, discount, from_date, thru_date, created_by_id and
    conditions array<struct<membership_id, order_value_from, order_value_thru>>.
    Conditions are alternatives, each its own price_type 2 rule.  A discount >= 1 is an
    amount, below 1 a percentage.  A band condition reuses the lowest existing
    order-value band id with equal bounds (NULL equal to NULL) or shares one new band
    per distinct bounds; band_reused is NULL for plan conditions.
    """
    conds = requests.select(
        "request_id", "discount", "from_date", "thru_date", F.posexplode("conditions").alias("pos", "c")
    ).select(
        "request_id",
        "discount",
        "from_date",
        "thru_date",
        (F.col("pos") + 1).cast("int").alias("condition_index"),
        F.col("c.membership_id").cast("bigint").alias("membership_id"),
        F.col("c.order_value_from").cast(MONEY).alias("order_value_from"),
        F.col("c.order_value_thru").cast(MONEY).alias("order_value_thru"),
    )
    bands = (
        t.price_component.filter(F.col("order_value").isNotNull())
        .groupBy(F.col("order_value.from_amount").alias("b_from"), F.col("order_value.thru_amount").alias("b_thru"))
        .agg(F.min("order_value.id").alias("band_id"))
    )
    is_band = F.col("order_value_from").isNotNull() | F.col("order_value_thru").isNotNull()
    joined = conds.join(
        bands,
        is_band
        & conds["order_value_from"].eqNullSafe(bands["b_from"])
        & conds["order_value_thru"].eqNullSafe(bands["b_thru"]),
        "left",
    )
    return joined.select(
        "request_id",
        "condition_index",
        F.lit(2).alias("price_type"),
        F.when(F.col("discount") >= 1, F.col("discount")).cast(MONEY).alias("amount"),
        F.when(F.col("discount") < 1, F.col("discount")).cast("decimal(5,4)").alias("percentage"),
        "membership_id",
        "order_value_from",
        "order_value_thru",
        "from_date",
        "thru_date",
        F.when(is_band, F.col("band_id").isNotNull()).alias("band_reused"),
    )


# --- catalogue edits ----------------------------------------------------------------------


def _feature_code(product_code: Column, name: Column) -> Column:
    return F.upper(F.replace(F.concat(product_code, F.lit("_"), name), F.lit(" "), F.lit("_")))


def add_features(t: Tables, requests: DataFrame) -> DataFrame:
    """Add a named feature to a product's attached group '<type>_<product code>'.

    Requests: request_id, product_code, name, code (NULL for the default), group_type.
    A missing product or group is rejected with -20011.  Otherwise one feature is
    created (even if the name exists), owned by the product's owner, with code
    upper('<product code>_<name>') with spaces as '_' unless one is given.
    """
    products = t.product.select(
        F.col("code").alias("product_code"),
        F.col("created_by_id").alias("owner_id"),
        F.transform("feature_groups", lambda g: g["name"]).alias("group_names"),
    )
    r = requests.join(products, "product_code", "left")
    group_name = F.concat(F.col("group_type"), F.lit("_"), F.col("product_code"))
    found = F.col("owner_id").isNotNull() & F.array_contains(F.col("group_names"), group_name)
    code = F.when(found, F.lit(None).cast("int")).otherwise(F.lit(-20011))
    r = r.withColumn("code_", code)
    ok = F.col("code_").isNull()
    return r.select(
        "request_id",
        _outcome(F.col("code_")).alias("outcome"),
        F.col("code_").alias("code"),
        F.when(ok, group_name).alias("group_name"),
        F.when(ok, F.col("name")).alias("feature_name"),
        F.when(ok, F.coalesce(F.col("code"), _feature_code(F.col("product_code"), F.col("name")))).alias(
            "feature_code"
        ),
        F.when(ok, F.col("owner_id")).cast("bigint").alias("owner_id"),
    )


def _split_names(text: Column) -> Column:
    """Trimmed comma-separated names; an empty last name is dropped (others stay empty)."""
    parts = F.transform(F.split(text, ","), lambda x: F.trim(x))
    return F.when(
        (F.size(parts) > 0) & (F.try_element_at(parts, F.lit(-1)) == ""), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def add_feature_groups(t: Tables, requests: DataFrame) -> DataFrame:
    """Create a min 1 / max 1 feature group '<group>_<product code>' on a product from a
    comma-separated list of feature names.

    Requests: request_id, product_code, group, names.  An empty name before the last
    rejects the whole request (-20010); so does a group of that name already attached,
    or an unknown product.  Returns one row per created feature with its 1-based place.
    """
    products = t.product.select(
        F.col("code").alias("product_code"),
        F.col("created_by_id").alias("owner_id"),
        F.transform("feature_groups", lambda g: g["name"]).alias("group_names"),
    )
    r = requests.join(products, "product_code", "left").withColumn("names_", _split_names(F.col("names")))
    group_name = F.concat(F.col("group"), F.lit("_"), F.col("product_code"))
    bad = (
        F.col("owner_id").isNull()
        | F.exists("names_", lambda n: n == "")
        | F.coalesce(F.array_contains(F.col("group_names"), group_name), F.lit(False))
    )
    ok = r.filter(~bad)
    return ok.select(
        "request_id", group_name.alias("group_name"), "product_code", F.posexplode("names_").alias("pos", "feature_name")
    ).select(
        "request_id",
        "group_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "feature_name",
        _feature_code(F.col("product_code"), F.col("feature_name")).alias("feature_code"),
        F.lit(1).alias("min"),
        F.lit(1).alias("max"),
    )


def feature_group_rejects(t: Tables, requests: DataFrame) -> DataFrame:
    """Requests of ``add_feature_groups`` rejected whole, with rule and code -20010."""
    created = add_feature_groups(t, requests).select("request_id").distinct()
    return requests.join(created, "request_id", "left_anti").select(
        "request_id", F.lit("invalid_feature_group").alias("rule"), F.lit(-20010).alias("code")
    )


def import_products(t: Tables, requests: DataFrame) -> DataFrame:
    """Import a catalogue feed: products with groups and features from a configuration.

    Requests: request_id, product_code, name, description, owner_id, config, where
    config is 'Group:a,b|Group:c'.  Segments split at '|'; one without ':' is skipped;
    the first ':' splits group from names; names are trimmed, an empty last name is
    skipped and an empty earlier one rejects the request.  An existing product code
    rejects the request (-20010).  A request is accepted or rejected whole.  Returns
    one row per created feature.
    """
    existing = t.product.select(F.col("code").alias("product_code")).distinct().withColumn("exists", F.lit(True))
    r = requests.join(existing, "product_code", "left")
    segs = r.select(
        "request_id", "product_code", "exists", F.posexplode(F.split("config", r"\|")).alias("seg_pos", "seg")
    ).filter(F.col("seg").contains(":"))
    parts = segs.select(
        "request_id",
        "product_code",
        "exists",
        "seg_pos",
        F.split(F.col("seg"), ":", 2).alias("kv"),
    ).select(
        "request_id",
        "product_code",
        "exists",
        "seg_pos",
        F.try_element_at("kv", F.lit(1)).alias("group"),
        _split_names(F.try_element_at("kv", F.lit(2))).alias("names"),
    )
    bad = parts.groupBy("request_id").agg(
        F.max(F.exists("names", lambda n: n == "").cast("int")).alias("empty"), F.max(F.col("exists").isNotNull().cast("int")).alias("dup")
    ).filter((F.col("empty") == 1) | (F.col("dup") == 1))
    good = parts.join(bad, "request_id", "left_anti")
    return good.select(
        "request_id", "product_code", "group", F.explode("names").alias("feature_name")
    ).select(
        "request_id",
        "product_code",
        F.concat(F.col("group"), F.lit("_"), F.col("product_code")).alias("group_name"),
        F.lit(1).alias("min"),
        F.lit(1).alias("max"),
        "feature_name",
        _feature_code(F.col("product_code"), F.col("feature_name")).alias("feature_code"),
    ).dropDuplicates(["request_id", "group_name", "feature_name"])


def add_menu_items(t: Tables, requests: DataFrame) -> DataFrame:
    """List products on menus by product and group name.

    Requests: request_id, restaurant_id, product_name, group_name, requested_at.  Names
    match exactly against all products and all (group_id, group_name) pairs on any menu.
    Checks: no product or group of that name -20003; more than one -20004; the product
    already on that restaurant's menu -20002.  Accepted: an available, open-ended entry
    from requested_at.
    """
    pnames = t.product.groupBy(F.col("name").alias("product_name")).agg(
        F.count_distinct("id").alias("p_n"), F.min("id").alias("product_id")
    )
    menu = t.restaurant.select(F.col("id").alias("rid"), F.explode("menu").alias("m"))
    gnames = (
        menu.select(F.col("m.group_id").alias("gid"), F.col("m.group_name").alias("group_name"))
        .filter(F.col("gid").isNotNull())
        .distinct()
        .groupBy("group_name")
        .agg(F.count_distinct("gid").alias("g_n"), F.min("gid").alias("group_id"))
    )
    listed = menu.select(F.col("rid").alias("restaurant_id"), F.col("m.product_id").alias("product_id")).distinct()
    listed = listed.withColumn("listed", F.lit(True))
    r = requests.join(pnames, "product_name", "left").join(gnames, "group_name", "left")
    r = r.join(listed, ["restaurant_id", "product_id"], "left")
    _, code = _first_failure(
        [
            (F.col("p_n").isNull() | F.col("g_n").isNull(), "not_found", -20003),
            ((F.col("p_n") > 1) | (F.col("g_n") > 1), "ambiguous_name", -20004),
            (F.col("listed").isNotNull(), "already_listed", -20002),
        ]
    )
    r = r.withColumn("code", code)
    ok = F.col("code").isNull()
    return r.select(
        "request_id",
        _outcome(F.col("code")).alias("outcome"),
        "code",
        F.when(ok, F.col("product_id")).cast("bigint").alias("product_id"),
        F.when(ok, F.col("group_id")).cast("bigint").alias("group_id"),
        F.when(ok, F.col("requested_at")).alias("from_date"),
    )


def add_feedback_images(t: Tables, requests: DataFrame, limit: int = 3) -> DataFrame:
    """Attach uploaded images to feedback, at most ``limit`` images per feedback.

    Requests: request_id, feedback_id, url, requested_at.  Unknown feedback -20001;
    otherwise accepted while the feedback's distinct images plus earlier accepted
    requests stay within the limit, else -20002.  Rejected requests use up nothing, so
    the k-th request of a feedback (in (requested_at, request_id) order) is accepted
    exactly when existing + k <= limit.
    """
    fb = (
        t.feedback.select(F.col("id").alias("feedback_id"), F.explode_outer("images").alias("img"))
        .groupBy("feedback_id")
        .agg(F.count_distinct("img.id").alias("existing"))
    )
    r = requests.join(fb, "feedback_id", "left")
    k = F.row_number().over(Window.partitionBy("feedback_id").orderBy("requested_at", "request_id"))
    r = r.withColumn("k", k)
    _, code = _first_failure(
        [
            (F.col("existing").isNull(), "unknown_feedback", -20001),
            (F.col("existing") + F.col("k") > limit, "image_limit", -20002),
        ]
    )
    r = r.withColumn("code", code)
    count_after = F.when(
        F.col("existing").isNotNull(), F.least(F.col("existing") + F.col("k"), F.greatest(F.col("existing"), F.lit(limit)))
    )
    return r.select(
        "request_id",
        _outcome(F.col("code")).alias("outcome"),
        "code",
        count_after.cast("int").alias("image_count"),
    )



# Rule names of each job's rejection codes (codes are unique within a job).
REJECT_RULES = {
    "finalize_payments": {-20402: "order_without_items", -20401: "already_invoiced"},
    "dispatch_orders": {-20001: "unknown_order", -20002: "pickup_order", -20004: "unpaid_order", -20003: "already_dispatched"},
    "subscribe_members": {-20002: "unknown_plan", -20001: "bad_amount"},
    "upgrade_memberships": {
        -20035: "already_upgraded",
        -20030: "no_current_period",
        -20031: "unknown_plan",
        -20033: "plan_not_dearer",
        -20032: "wrong_amount",
    },
    "add_features": {-20011: "missing_product_or_group"},
    "add_feature_groups": {-20010: "invalid_feature_group"},
    "import_products": {-20010: "invalid_product_import"},
    "add_menu_items": {-20003: "not_found", -20004: "ambiguous_name", -20002: "already_listed"},
    "add_feedback_images": {-20001: "unknown_feedback", -20002: "image_limit"},
}


def rejects(outcomes: DataFrame, job: str) -> DataFrame:
    """The rejected requests of a job's outcomes as (request_id, rule, code)."""
    names = REJECT_RULES[job]
    rule = F.lit(None).cast("string")
    for code, name in names.items():
        rule = F.when(F.col("code") == code, F.lit(name)).otherwise(rule)
    return outcomes.filter(F.col("outcome") == "rejected").select("request_id", rule.alias("rule"), "code").distinct()
