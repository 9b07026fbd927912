"""Applying job outputs to the tables: appended rows with new ids, rewritten columns.

Each function returns the new version of a table (or the rows to append) as a
DataFrame; callers write it to a new location.  New ids continue above the current
maximum and derive from a total order on the data, so recomputation gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.codes import daily_codes
from mealgrid.operators.ids import assign_ids
from mealgrid.operators.nested import append_children
from mealgrid.plans import catalogue, pricing, quality
from mealgrid.sources.tables import Tables


def apply_dispatches(t: Tables, outcomes: DataFrame) -> DataFrame:
    """food_order with a delivery for every accepted dispatch; delivery ids continue
    above the largest existing delivery id."""
    acc = outcomes.filter(F.col("outcome") == "accepted").select(
        F.col("request_id").alias("order_id"), "address_id", "vendor_id", "ordered_at", "estimated_arrive_at"
    )
    existing = t.food_order.select(F.col("delivery.id").alias("id")).filter(F.col("id").isNotNull())
    numbered = assign_ids(acc, existing, [F.col("ordered_at"), F.col("order_id")], name="delivery_id")
    d = numbered.select(
        F.col("order_id").alias("__oid"),
        F.struct(
            F.col("delivery_id").alias("id"), "address_id", "vendor_id", "ordered_at", "estimated_arrive_at"
        ).alias("__d"),
    )
    o = t.food_order
    return o.join(d, o["id"] == d["__oid"], "left").withColumn(
        "delivery", F.coalesce(F.col("delivery"), F.col("__d"))
    ).select(*o.columns)


def subscription_rows(t: Tables, requests: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new monthly_subscription rows, new payment rows) of accepted plan sales.

    Each month gets a subscription and a payment of the plan price, linked through
    payment_ids; both id series continue above the current maxima."""
    months = outcomes.filter(F.col("outcome") == "accepted").join(
        requests.select("request_id", "member_id", "payment_method_id", "requested_at"), "request_id"
    )
    order = [F.col("requested_at"), F.col("request_id"), F.col("month_index")]
    with_sub = assign_ids(months, t.monthly_subscription.select("id"), order, name="subscription_id")
    with_pay = assign_ids(with_sub, t.payment.select("id"), order, name="payment_id")
    subs = with_pay.select(
        F.col("subscription_id").alias("id"),
        "membership_id",
        "member_id",
        "from_date",
        "thru_date",
        F.array("payment_id").alias("payment_ids"),
    )
    coded = daily_codes(
        with_pay.select("payment_id", "payment_method_id", F.col("requested_at").alias("paid_at"), "amount", "payment_method_data"),
        "paid_at",
        "payment_id",
        "REF",
        "yyyyMMdd",
        existing=t.payment.select("paid_at"),
    )
    pays = coded.select(
        F.col("payment_id").alias("id"),
        "payment_method_id",
        "paid_at",
        F.col("code").alias("ref_no"),
        "amount",
        "payment_method_data",
        F.lit(None).cast(t.payment.schema["invoice"].dataType).alias("invoice"),
    )
    return subs, pays


def add_discounts(t: Tables, allocations: DataFrame) -> DataFrame:
    """food_order with a discount for each allocated voucher: on the order, or on the line
    that the product or add-on belongs to.  Ids continue above the largest adjustment id."""
    values = pricing.rules(t).select("rule_id", F.col("r_amount").alias("amount"), F.col("r_pct").alias("percentage"))
    existing = t.food_order.select(F.explode("adjustments.id").alias("id"))
    order = [F.col(c) for c in ("order_id", "order_item_id", "product_feature_id")]
    numbered = assign_ids(allocations.join(values, "rule_id"), existing, order)
    child = F.struct("id", "order_item_id", F.lit(1).alias("adjustment_type"), "amount", "percentage").alias("child")
    return append_children(t.food_order, "id", numbered.select("order_id", child), "order_id", "adjustments", "id")


def replace_adjustments(t: Tables, orders: DataFrame, adjustments: DataFrame) -> DataFrame:
    """food_order in which ``orders`` (order_id) have ``adjustments`` instead of their own.

    Ids continue above the largest adjustment id, in order of ``key``."""
    existing = t.food_order.select(F.explode("adjustments.id").alias("id"))
    order = [F.col(c) for c in ("order_id", "key", "order_item_id")]
    numbered = assign_ids(adjustments, existing, order)
    entry = F.struct("id", "order_item_id", "adjustment_type", "amount", "percentage")
    new = numbered.groupBy("order_id").agg(F.array_sort(F.collect_list(entry)).alias("__new"))
    changed = orders.join(new, "order_id", "left").select(F.col("order_id").alias("__o"), F.coalesce("__new", F.array()).alias("__new"))
    joined = t.food_order.join(changed, F.col("id") == F.col("__o"), "left")
    return joined.withColumn("adjustments", F.coalesce("__new", "adjustments")).select(*t.food_order.columns)


def set_prices(t: Tables, prices: DataFrame) -> DataFrame:
    """order_item with new unit prices of lines and of their add-ons.

    ``prices`` is (order_item_id, base_price, addon_prices), the last a map by feature."""
    new = prices.select(F.col("order_item_id").alias("__i"), "base_price", "addon_prices")
    price = lambda f: F.coalesce(F.try_element_at("addon_prices", f["product_feature_id"]), f["unit_price"])
    features = F.transform("features", lambda f: f.withField("unit_price", price(f)))
    return t.order_item.join(new, F.col("id") == F.col("__i"), "left").withColumns(
        {"unit_price": F.coalesce("base_price", "unit_price"), "features": F.when(F.col("addon_prices").isNull(), F.col("features")).otherwise(features)}
    ).select(*t.order_item.columns)


def redeem_grants(t: Tables, allocations: DataFrame, invoice_of_order: DataFrame) -> DataFrame:
    """voucher with each allocated grant redeemed by its order's invoice.

    ``invoice_of_order`` is (order_id, invoice_id) with one row an order; a grant whose order
    is not in it is left as it is.
    """
    used = allocations.join(invoice_of_order, "order_id").groupBy(F.col("voucher_id").alias("__v")).agg(
        F.map_from_entries(F.collect_list(F.struct("distribution_id", "invoice_id"))).alias("__used")
    )
    redeem = lambda g: g.withField("redeemed_invoice_id", F.coalesce(g["redeemed_invoice_id"], F.try_element_at("__used", g["distribution_id"])))
    grants = F.when(F.col("__used").isNull(), F.col("grants")).otherwise(F.transform("grants", redeem))
    return t.voucher.join(used, F.col("id") == F.col("__v"), "left").withColumn("grants", grants).drop("__v", "__used")


def add_feedback_images(t: Tables, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """feedback with each accepted image appended (upload time = request time); image ids
    continue above the largest existing image id."""
    acc = outcomes.filter(F.col("outcome") == "accepted").join(requests, "request_id")
    existing = t.feedback.select(F.explode("images").alias("i")).select(F.col("i.id").alias("id"))
    numbered = assign_ids(acc, existing, [F.col("requested_at"), F.col("request_id")], name="image_id")
    children = numbered.select(
        "feedback_id",
        F.struct(F.col("image_id").alias("id"), F.col("url").alias("image_url"), F.col("requested_at").alias("uploaded_at")).alias(
            "child"
        ),
    )
    return append_children(t.feedback, "id", children, "feedback_id", "images", "uploaded_at")


def add_menu_entries(t: Tables, entries: DataFrame) -> DataFrame:
    """restaurant with menu entries (restaurant_id, product_id, group_id, from_date)
    appended as available and open-ended; the group name is taken from the menus."""
    names = (
        t.restaurant.select(F.explode("menu").alias("m"))
        .select(F.col("m.group_id").alias("group_id"), F.col("m.group_name").alias("group_name"))
        .filter(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(F.min("group_name").alias("group_name"))
    )
    children = entries.join(names, "group_id", "left").select(
        "restaurant_id",
        F.struct(
            "product_id",
            "group_id",
            "group_name",
            F.lit(False).alias("is_unavailable"),
            "from_date",
            F.lit(None).cast("timestamp_ntz").alias("thru_date"),
        ).alias("child"),
    )
    return append_children(t.restaurant, "id", children, "restaurant_id", "menu", "product_id")


def accepted_menu_items(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Menu entries of accepted add_menu_items requests."""
    return outcomes.filter(F.col("outcome") == "accepted").join(requests.select("request_id", "restaurant_id"), "request_id").select(
        "restaurant_id", "product_id", "group_id", "from_date"
    )


def _category_attributes(t: Tables) -> DataFrame:
    """Name and parent (lowest id) of each category, from all of its entries."""
    entries = t.product.select(F.explode("categories").alias("c")).select("c.*")
    return entries.groupBy("category_id").agg(
        F.min("name").alias("name"),
        F.min_by(F.struct("parent_id", "parent_name"), F.col("parent_id")).alias("p"),
    )


def _category_entries(t: Tables, links: DataFrame, primary: bool) -> DataFrame:
    """(product_id, child): open category entries for ``links`` (product_id, category_id)."""
    since = t.product.select(F.col("id").alias("product_id"), F.col("introduction_date").alias("from_date"))
    return links.select("product_id", "category_id").join(_category_attributes(t), "category_id").join(since, "product_id").select(
        "product_id",
        F.struct(
            "category_id",
            "name",
            F.col("p.parent_id").alias("parent_id"),
            F.col("p.parent_name").alias("parent_name"),
            "from_date",
            F.lit(None).cast("timestamp_ntz").alias("thru_date"),
            F.lit(primary).alias("is_primary"),
        ).alias("child"),
    )


def add_ancestor_links(t: Tables) -> DataFrame:
    """product with a non-primary category link appended for every missing ancestor of
    its primary categories (names and parents taken from the existing entries)."""
    new = _category_entries(t, catalogue.propagate_category_ancestors(t), primary=False)
    return append_children(t.product, "id", new, "product_id", "categories", "category_id")


def set_category_parents(t: Tables, parents: DataFrame) -> DataFrame:
    """product whose category entries name the parents of ``parents`` (category_id,
    owner_id, new_parent_id), as ``catalogue.link_category_parents`` gives them."""
    names = _category_attributes(t).select(F.col("category_id").alias("new_parent_id"), F.col("name").alias("new_parent_name"))
    links = t.product.select(F.col("id").alias("__id"), F.col("created_by_id").alias("owner_id"), F.explode("categories.category_id").alias("category_id"))
    moved = (
        links.join(parents.join(names, "new_parent_id", "left"), ["owner_id", "category_id"])
        .groupBy("__id", "category_id")
        .agg(F.min(F.struct("new_parent_id", "new_parent_name")).alias("p"))
        .groupBy("__id")
        .agg(F.map_from_entries(F.collect_list(F.struct("category_id", "p"))).alias("__moved"))
    )

    def entry(c: Column) -> Column:
        new = F.try_element_at("__moved", c["category_id"])
        return F.when(new.isNull(), c).otherwise(c.withField("parent_id", new["new_parent_id"]).withField("parent_name", new["new_parent_name"]))

    joined = t.product.join(moved, F.col("id") == F.col("__id"), "left")
    changed = F.when(F.col("__moved").isNull(), F.col("categories")).otherwise(F.transform("categories", entry))
    return joined.withColumn("categories", changed).select(*t.product.columns)


def add_template_groups(t: Tables, groups: DataFrame, links: DataFrame) -> DataFrame:
    """product with the template ``groups`` that it lacks, each holding the features that
    ``links`` (product_id, group_name, feature_id) gives it; group ids continue above the
    largest existing one."""
    have = t.product.select(F.col("id").alias("product_id"), F.explode("feature_groups.name").alias("group_name"))
    missing = groups.groupBy("product_id", "group_name").agg(F.min(F.struct("min", "max")).alias("m")).join(have, ["product_id", "group_name"], "left_anti")
    numbered = assign_ids(missing, _group_ids(t), [F.col("product_id"), F.col("group_name")], name="group_id")
    known = catalogue.owned_features(t).groupBy("feature_id").agg(F.min("name").alias("name"), F.min("code").alias("code"))
    held = links.join(known, "feature_id").groupBy("product_id", "group_name").agg(
        F.array_sort(F.collect_list(F.struct("feature_id", "name", "code"))).alias("features")
    )
    element = t.product.schema["feature_groups"].dataType.elementType
    features = F.coalesce(F.col("features"), F.array().cast(element["features"].dataType))
    children = numbered.join(held, ["product_id", "group_name"], "left").select(
        "product_id", F.struct("group_id", F.col("group_name").alias("name"), "m.min", "m.max", features.alias("features")).cast(element).alias("child")
    )
    return append_children(t.product, "id", children, "product_id", "feature_groups", "group_id")


def attach_groups(t: Tables, attachments: DataFrame) -> DataFrame:
    """product with the existing groups of ``attachments`` (product_id, group_id) attached."""
    groups = t.product.select(F.explode("feature_groups").alias("g")).groupBy(F.col("g.group_id").alias("group_id")).agg(F.max("g").alias("child"))
    children = attachments.select("product_id", "group_id").distinct().join(groups, "group_id")
    return append_children(t.product, "id", children, "product_id", "feature_groups", "group_id")


def set_primary_categories(t: Tables, classes: DataFrame) -> DataFrame:
    """product where the category of ``classes`` (product_id, category_id; the lowest of
    several) is the only primary one; it is appended where the product lacks it."""
    chosen = classes.groupBy("product_id").agg(F.min("category_id").alias("category_id"))
    entries = _category_entries(t, chosen, primary=True).select(F.col("product_id").alias("__id"), F.col("child").alias("__new"))
    listed = F.coalesce(F.col("categories"), F.array())
    is_new = lambda c: c["category_id"].eqNullSafe(F.col("__new.category_id"))
    marked = F.transform(listed, lambda c: c.withField("is_primary", is_new(c)))
    changed = F.when(F.exists(listed, is_new), marked).otherwise(F.concat(marked, F.array("__new")))
    joined = t.product.join(entries, F.col("id") == F.col("__id"), "left")
    return joined.withColumn("categories", F.when(F.col("__id").isNull(), F.col("categories")).otherwise(changed)).select(*t.product.columns)


def recode_tables(t: Tables) -> dict[str, DataFrame]:
    """payment, price_component and feedback (replays removed) with recomputed codes."""
    codes = quality.assign_daily_codes(t)

    def recode(name: str, df: DataFrame, col: str) -> DataFrame:
        c = codes.filter(F.col("table_name") == name).select(F.col("row_id").alias("__rid"), F.col("code").alias("__code"))
        return df.join(c, df["id"] == c["__rid"], "left").withColumn(col, F.col("__code")).select(*df.columns)

    return {
        "payment": recode("payment", t.payment.dropDuplicates(["id"]), "ref_no"),
        "price_component": recode("price_component", t.price_component, "code"),
        "feedback": recode("feedback", t.feedback.dropDuplicates(["id"]), "code"),
    }


def apply_product_updates(t: Tables, updates: DataFrame) -> DataFrame:
    """product with name and description replaced by the update rows (product_id, name,
    description); the latest update per product (by changed_at) wins."""
    last = updates.groupBy("product_id").agg(F.max_by(F.struct("name", "description"), F.col("changed_at")).alias("u"))
    p = t.product
    return p.join(last, p["id"] == last["product_id"], "left").select(
        *[
            F.coalesce(F.col("u.name"), F.col("name")).alias("name")
            if c == "name"
            else F.coalesce(F.col("u.description"), F.col("description")).alias("description")
            if c == "description"
            else F.col(c)
            for c in p.columns
        ]
    )


def rewrite_subscriptions(t: Tables) -> DataFrame:
    """monthly_subscription with overlapping periods shifted (see chain_subscriptions)."""
    chained = quality.chain_subscriptions(t).select(
        F.col("subscription_id").alias("__sid"), F.col("from_date").alias("__f"), F.col("thru_date").alias("__t")
    )
    s = t.monthly_subscription
    return s.join(chained, s["id"] == chained["__sid"], "left").withColumn("from_date", F.coalesce("__f", "from_date")).withColumn(
        "thru_date", F.coalesce("__t", "thru_date")
    ).select(*s.columns)


def write_table(df: DataFrame, path: str) -> None:
    """Write a job result (violations, rejects, rewritten tables) to a new location."""
    df.write.mode("overwrite").parquet(path)


__all__ = [
    "accepted_menu_items",
    "add_ancestor_links",
    "add_feedback_images",
    "add_menu_entries",
    "add_template_groups",
    "apply_dispatches",
    "apply_product_updates",
    "attach_groups",
    "recode_tables",
    "rewrite_subscriptions",
    "set_category_parents",
    "set_primary_categories",
    "subscription_rows",
    "write_table",
]


def voucher_rows(t: Tables, requests: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new voucher rows, new price_component rows) of create_vouchers.

    One voucher per request and one discount rule per condition; a band condition
    points at the reused band or at one new band per distinct bounds, whose id
    continues above the largest existing band id."""
    req = requests.select(
        "request_id",
        "created_by_id",
        *[F.col(c) if c in requests.columns else F.lit(None).cast("string").alias(c) for c in ("name", "description")],
    )
    vouchers = assign_ids(req, t.voucher.select("id"), [F.col("request_id")], name="voucher_id")
    conds = outcomes.join(vouchers.select("request_id", "voucher_id", "created_by_id"), "request_id")
    existing = (
        t.price_component.filter(F.col("order_value").isNotNull())
        .groupBy(F.col("order_value.from_amount").alias("lo"), F.col("order_value.thru_amount").alias("hi"))
        .agg(F.min("order_value.id").alias("band_id"))
    )
    wanted = conds.filter(F.col("band_reused").isNotNull()).select(
        F.col("order_value_from").alias("lo"), F.col("order_value_thru").alias("hi")
    ).distinct()
    fresh = wanted.join(existing, wanted["lo"].eqNullSafe(existing["lo"]) & wanted["hi"].eqNullSafe(existing["hi"]), "left_anti")
    band_ids = t.price_component.select(F.col("order_value.id").alias("id")).filter(F.col("id").isNotNull())
    new_bands = assign_ids(fresh, band_ids, [F.col("lo").asc_nulls_first(), F.col("hi").asc_nulls_first()], name="band_id")
    bands = existing.unionByName(new_bands)
    with_band = conds.join(
        bands, conds["order_value_from"].eqNullSafe(bands["lo"]) & conds["order_value_thru"].eqNullSafe(bands["hi"]) & F.col("band_reused").isNotNull(), "left"
    )
    rules = assign_ids(
        with_band, t.price_component.select("id"), [F.col("request_id"), F.col("condition_index")], name="rule_id"
    )
    pc = t.price_component
    rule_rows = rules.select(
        F.col("rule_id").alias("id"),
        F.lit(None).cast("string").alias("code"),
        F.col("price_type").cast("int"),
        "from_date",
        "thru_date",
        F.lit("voucher discount").alias("description"),
        "amount",
        "percentage",
        *[F.lit(None).cast(pc.schema[c].dataType).alias(c) for c in ("product_id", "product_feature_id", "product_category_id", "quantity_break")],
        F.when(
            F.col("band_id").isNotNull(),
            F.struct(F.col("band_id").alias("id"), F.col("order_value_from").alias("from_amount"), F.col("order_value_thru").alias("thru_amount")),
        ).alias("order_value"),
        F.lit(None).cast("bigint").alias("restaurant_id"),
        "membership_id",
        "voucher_id",
        F.lit(None).cast("bigint").alias("vendor_id"),
        "created_by_id",
    )
    first = outcomes.groupBy("request_id").agg(F.min("from_date").alias("from_date"), F.min("thru_date").alias("thru_date"))
    voucher_out = vouchers.join(first, "request_id").select(
        F.col("voucher_id").alias("id"),
        F.coalesce("name", F.concat(F.lit("VOUCHER"), F.col("voucher_id").cast("string"))).alias("name"),
        F.coalesce("description", F.lit("voucher")).alias("description"),
        F.lit(None).cast("int").alias("usage_limit"),
        "from_date",
        "thru_date",
        "created_by_id",
        F.array().cast(t.voucher.schema["grants"].dataType).alias("grants"),
    )
    return voucher_out, rule_rows.select(*pc.columns)


def _new_feature_structs(rows: DataFrame, existing_ids: DataFrame, order: list[str]) -> DataFrame:
    """Features numbered in the order of some columns, the first of which is an id."""
    return assign_ids(rows, existing_ids, [F.col(c) for c in order], name="feature_id")


def _feature_ids(t: Tables) -> DataFrame:
    return (
        t.product.select(F.explode("feature_groups").alias("g"))
        .select(F.explode("g.features").alias("f"))
        .select(F.col("f.feature_id").alias("id"))
    )


def _group_ids(t: Tables) -> DataFrame:
    return t.product.select(F.explode("feature_groups").alias("g")).select(F.col("g.group_id").alias("id"))


def import_product_rows(t: Tables, requests: DataFrame, features: DataFrame) -> DataFrame:
    """New product rows of import_products: ``requests`` need request_id, product_code,
    name, description, owner_id and introduction_date; ``features`` is the job's output
    (one row per created feature).  Product, group and feature ids continue above the
    current maxima."""
    prods = requests.join(features.select("request_id").distinct(), "request_id")
    prods = assign_ids(prods, t.product.select("id"), [F.col("request_id")], name="product_id")
    groups = features.select("request_id", "group_name", "min", "max").distinct()
    groups = assign_ids(groups, _group_ids(t), [F.col("request_id"), F.col("group_name")], name="group_id")
    feats = _new_feature_structs(features, _feature_ids(t), ["request_id", "group_name", "feature_name"])
    nested = (
        feats.join(groups, ["request_id", "group_name", "min", "max"])
        .groupBy("request_id", "group_id", "group_name", "min", "max")
        .agg(F.array_sort(F.collect_list(F.struct("feature_id", F.col("feature_name").alias("name"), F.col("feature_code").alias("code")))).alias("features"))
        .groupBy("request_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct(F.col("group_id"), F.col("group_name").alias("name"), "min", "max", "features"))
            ).alias("feature_groups")
        )
    )
    p = t.product
    return prods.join(nested, "request_id").select(
        F.col("product_id").alias("id"),
        F.col("product_code").alias("code"),
        "name",
        "description",
        F.col("introduction_date"),
        F.lit(None).cast("string").alias("image_url"),
        F.col("owner_id").alias("created_by_id"),
        F.array().cast(p.schema["categories"].dataType).alias("categories"),
        F.col("feature_groups").cast(p.schema["feature_groups"].dataType),
    )


def add_features_to_groups(t: Tables, outcomes: DataFrame) -> DataFrame:
    """product with every accepted add_features feature appended to its target group;
    feature ids continue above the largest existing feature id."""
    acc = outcomes.filter(F.col("outcome") == "accepted").select(
        F.col("request_id").alias("product_id"), "group_name", "feature_name", "feature_code"
    )
    feats = _new_feature_structs(acc, _feature_ids(t), ["product_id", "feature_name"])
    per = feats.groupBy("product_id", "group_name").agg(
        F.array_sort(F.collect_list(F.struct("feature_id", F.col("feature_name").alias("name"), F.col("feature_code").alias("code")))).alias("new")
    ).groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("group_name", "new"))).alias("__adds"))
    p = t.product
    joined = p.join(per, p["id"] == per["product_id"], "left")
    updated = F.transform(
        "feature_groups",
        lambda g: g.withField(
            "features",
            F.concat(g["features"], F.coalesce(F.try_element_at(F.col("__adds"), g["name"]), F.array().cast(p.schema["feature_groups"].dataType.elementType["features"].dataType))),
        ),
    )
    return joined.withColumn("feature_groups", F.when(F.col("__adds").isNotNull(), updated).otherwise(F.col("feature_groups"))).select(*p.columns)


def add_groups_to_products(t: Tables, features: DataFrame) -> DataFrame:
    """product with each add_feature_groups group (and its features) attached; group and
    feature ids continue above the maxima."""
    groups = features.select(F.col("request_id").alias("product_id"), "group_name", "min", "max").distinct()
    groups = assign_ids(groups, _group_ids(t), [F.col("product_id"), F.col("group_name")], name="group_id")
    feats = _new_feature_structs(
        features.withColumnRenamed("request_id", "product_id"), _feature_ids(t), ["product_id", "position"]
    )
    element = t.product.schema["feature_groups"].dataType.elementType
    children = (
        feats.join(groups, ["product_id", "group_name", "min", "max"])
        .groupBy("product_id", "group_id", "group_name", "min", "max")
        .agg(F.array_sort(F.collect_list(F.struct("feature_id", F.col("feature_name").alias("name"), F.col("feature_code").alias("code")))).alias("features"))
        .select("product_id", F.struct("group_id", F.col("group_name").alias("name"), "min", "max", "features").cast(element).alias("child"))
    )
    return append_children(t.product, "id", children, "product_id", "feature_groups", "group_id")
