"""Lookups and list views over the marketplace tables.

Each function returns one DataFrame for all entities; optional arguments only filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.functions.dates import timestamp_value
from mealgrid.functions.members import member_locations
from mealgrid.functions.money import MONEY, exact_avg, money, zero_money
from mealgrid.functions.orders import distinct_feedback, distinct_lines, invoices, order_invoice_totals
from mealgrid.sources.tables import Tables, table_query



@table_query
def order_overview(t: Tables, username: str | None = None) -> DataFrame:
    """Per order (and invoice): customer, date and time text, paid status and type label.

    Orders of unknown members drop out; an order with two invoices gives two rows.
    """
    members = t.members.select(F.col("id").alias("member_id"), F.col("username").alias("cust_name"))
    if username is not None:
        members = members.filter(F.col("cust_name") == username)
    inv = invoices(t).select("order_id", "invoice_id", "amount")
    orders = t.food_order.select(F.col("id").alias("order_id"), "member_id", "ordered_at", "order_type")
    joined = orders.join(members, "member_id").join(inv, "order_id", "left")
    return joined.select(
        "order_id",
        "invoice_id",
        "cust_name",
        F.upper(F.date_format("ordered_at", "dd-MMM-yyyy")).alias("order_date"),
        F.concat(F.lit(" "), F.date_format("ordered_at", "hh:mm a")).alias("order_time"),
        F.when(F.col("invoice_id").isNotNull(), "PAID").otherwise("UNPAID").alias("status"),
        F.coalesce(F.col("amount"), zero_money()).cast(MONEY).alias("revenue"),
        F.when(F.col("order_type") == 2, "Self-Pickup")
        .when(F.col("order_type") == 1, "Delivery")
        .otherwise("Pending Dispatch")
        .alias("order_type"),
    )


def _orders_with_revenue(t: Tables) -> DataFrame:
    """Orders at order grain with their summed invoice amount (0 if unpaid)."""
    return (
        t.food_order.select(F.col("id").alias("order_id"), "member_id", "ordered_at")
        .join(order_invoice_totals(t).select("order_id", "invoiced"), "order_id", "left")
        .withColumn("invoiced", F.coalesce("invoiced", F.lit(0)))
    )


@table_query
def city_orders(t: Tables, state: str | None = None) -> DataFrame:
    """Per (state, city) of the member's first address: orders, invoiced revenue, average.

    Orders are first reduced to one row per member (partial aggregation absorbs hot
    members), so the join to member locations runs at member grain.
    """
    per_member = _orders_with_revenue(t).groupBy("member_id").agg(
        F.count("*").alias("orders"), F.sum("invoiced").alias("revenue")
    )
    locs = member_locations(t)
    if state is not None:
        locs = locs.filter(F.upper(F.trim("state")) == state.strip().upper())
    agg = per_member.join(locs, "member_id").groupBy("state", "city").agg(
        F.sum("orders").alias("total_orders"), F.sum("revenue").alias("revenue")
    )
    return agg.select(
        "state",
        "city",
        F.col("total_orders").cast("bigint"),
        money(F.col("revenue")).alias("total_revenue"),
        money(F.try_divide(F.col("revenue").cast("decimal(38,10)"), F.col("total_orders"))).alias(
            "avg_order_value"
        ),
    )


def _voucher_counts(t: Tables) -> DataFrame:
    redeemed = F.size(F.filter("grants", lambda g: g["redeemed_invoice_id"].isNotNull()))
    return t.voucher.select(
        F.col("id").alias("voucher_id"),
        "name",
        "from_date",
        "thru_date",
        "usage_limit",
        F.size("grants").cast("bigint").alias("distributed"),
        redeemed.cast("bigint").alias("redeemed"),
    ).withColumn(
        "remaining",
        F.when(F.col("usage_limit").isNotNull(), F.col("usage_limit") - F.col("redeemed")).cast("bigint"),
    )


@table_query
def voucher_statistics(t: Tables) -> DataFrame:
    """Per voucher, unused ones included: grants, redeemed grants, uses left (not floored)."""
    return _voucher_counts(t)


@table_query
def vouchers_valid_at(t: Tables, ts: dt.datetime | str) -> DataFrame:
    """voucher_statistics rows of vouchers whose inclusive validity covers ``ts``.

    An open-ended voucher (NULL thru_date) is valid from its start onwards.
    """
    at = timestamp_value(ts)
    return (
        _voucher_counts(t)
        .filter((F.col("from_date") <= at) & (F.col("thru_date").isNull() | (at <= F.col("thru_date"))))
        .select("voucher_id", "name", "usage_limit", "distributed", "redeemed", "remaining")
    )


PRICE_TYPE_NAMES = {1: "BASE", 2: "DISCOUNT", 3: "SURCHARGE"}


@table_query
def price_preview(t: Tables, as_of: dt.datetime | str, price_type: int | None = None) -> DataFrame:
    """Per price rule: type name, status at ``as_of``, seconds left, scope and value text."""
    at = timestamp_value(as_of)
    rules = t.price_component
    if price_type is not None:
        rules = rules.filter(F.col("price_type") == price_type)
    type_name = F.lit(None).cast("string")
    for code, name in sorted(PRICE_TYPE_NAMES.items(), reverse=True):
        type_name = F.when(F.col("price_type") == code, name).otherwise(type_name)
    status = (
        F.when(at < F.col("from_date"), "Not active")
        .when(at > F.col("thru_date"), "Expired")
        .otherwise("Active")
    )
    seconds_left = F.when(
        (status == "Active") & F.col("thru_date").isNotNull(),
        F.timestamp_diff("SECOND", at, F.col("thru_date")),
    )

    def band(label: str, lo, hi):
        text = F.concat(F.lit(f"{label}: More than "), lo.cast("string"))
        return F.when(
            lo.isNotNull() | hi.isNotNull(),
            F.concat(text, F.coalesce(F.concat(F.lit(" to "), hi.cast("string")), F.lit(""))),
        )

    def scoped(label: str, c: str):
        return F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{label}: "), F.col(c).cast("string")))

    scope = F.concat_ws(
        ", ",
        scoped("Product", "product_id"),
        scoped("Product Feature", "product_feature_id"),
        scoped("Category", "product_category_id"),
        F.when(
            F.col("quantity_break").isNotNull(),
            band("Quantity", F.col("quantity_break.from_quantity"), F.col("quantity_break.thru_quantity")),
        ),
        F.when(
            F.col("order_value").isNotNull(),
            band("Order Value", F.col("order_value.from_amount"), F.col("order_value.thru_amount")),
        ),
        scoped("Restaurant", "restaurant_id"),
        scoped("Membership", "membership_id"),
        scoped("Voucher", "voucher_id"),
        scoped("Vendor", "vendor_id"),
    )
    value_text = F.when(
        F.col("percentage").isNotNull(),
        F.concat((F.col("percentage") * 100).cast("decimal(10,2)").cast("string"), F.lit("%")),
    ).when(F.col("amount").isNotNull(), F.concat(F.lit("$"), F.format_number("amount", 2)))
    return rules.select(
        F.col("id").alias("rule_id"),
        type_name.alias("type_name"),
        status.alias("status"),
        seconds_left.cast("bigint").alias("seconds_left"),
        scope.alias("scope"),
        value_text.alias("value_text"),
    )


def product_groups(t: Tables) -> DataFrame:
    """One row per (product, attached feature group) with the product's owner and code."""
    return (
        t.product.select(
            F.col("id").alias("product_id"),
            F.col("code").alias("product_code"),
            F.col("created_by_id").alias("owner_id"),
            F.explode("feature_groups").alias("g"),
        )
        .select(
            "product_id",
            "product_code",
            "owner_id",
            F.col("g.group_id").alias("group_id"),
            F.col("g.name").alias("group_name"),
            F.col("g.min").alias("min"),
            F.col("g.max").alias("max"),
            F.col("g.features").alias("features"),
        )
    )


@table_query
def feature_hierarchy(t: Tables, product_code: str | None = None) -> DataFrame:
    """Per (product, group) with features: min, max and sorted, comma-joined feature names."""
    groups = product_groups(t)
    if product_code is not None:
        groups = groups.filter(F.col("product_code") == product_code)
    names = F.array_sort(F.array_distinct(F.filter(F.transform("features", lambda f: f["name"]), lambda n: n.isNotNull())))
    return (
        groups.filter(F.size(names) > 0)
        .select(
            "product_id",
            "product_code",
            "group_id",
            "group_name",
            "min",
            "max",
            F.array_join(names, ", ").alias("features"),
        )
        .dropDuplicates(["product_id", "group_id"])
    )


def category_links(t: Tables) -> DataFrame:
    """One row per product.categories entry, with the product's name and owner."""
    return t.product.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("created_by_id").alias("owner_id"),
        F.explode("categories").alias("c"),
    ).select(
        "product_id",
        "product_name",
        "owner_id",
        F.col("c.category_id").alias("category_id"),
        F.col("c.name").alias("category_name"),
        F.col("c.parent_id").alias("parent_id"),
        F.col("c.parent_name").alias("parent_name"),
        F.col("c.from_date").alias("from_date"),
        F.col("c.thru_date").alias("thru_date"),
        F.col("c.is_primary").alias("is_primary"),
    )


def open_links(t: Tables, as_of) -> DataFrame:
    """Category links with a NULL thru_date or one after ``as_of``; from_date is ignored."""
    at = timestamp_value(as_of)
    return category_links(t).filter(F.col("thru_date").isNull() | (F.col("thru_date") > at))


@table_query
def category_hierarchy(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Category-to-product links still open at ``as_of`` with parent name and primary flag."""
    return open_links(t, as_of).select(
        "category_id", "category_name", "parent_name", "product_id", "product_name", "is_primary"
    )


def menu_entries(t: Tables) -> DataFrame:
    """One row per restaurant.menu entry, with the restaurant's owner."""
    return t.restaurant.select(
        F.col("id").alias("restaurant_id"),
        F.col("created_by_id").alias("owner_id"),
        "is_temporarily_closed",
        F.explode("menu").alias("m"),
    ).select(
        "restaurant_id",
        "owner_id",
        "is_temporarily_closed",
        F.col("m.product_id").alias("product_id"),
        F.col("m.group_id").alias("group_id"),
        F.col("m.group_name").alias("group_name"),
        F.col("m.is_unavailable").alias("is_unavailable"),
        F.col("m.from_date").alias("from_date"),
        F.col("m.thru_date").alias("thru_date"),
    )


@table_query
def menu_availability(t: Tables) -> DataFrame:
    """Per (restaurant, menu group name): total and available menu entries."""
    return (
        menu_entries(t)
        .filter(F.col("group_name").isNotNull())
        .groupBy("restaurant_id", "group_name")
        .agg(
            F.count("*").alias("total_items"),
            F.count_if(F.col("is_unavailable") == F.lit(False)).alias("available_items"),
        )
    )


def item_feedback(t: Tables) -> DataFrame:
    """Distinct item-level feedback joined to its line's product."""
    fb = distinct_feedback(t).filter(F.col("order_item_id").isNotNull()).select(
        F.col("id").alias("feedback_id"), "order_item_id", "rating", "status"
    )
    lines = distinct_lines(t).select(F.col("id").alias("order_item_id"), "product_id")
    return fb.join(lines, "order_item_id")


@table_query
def product_feedback(t: Tables) -> DataFrame:
    """Per product, unreviewed included: item feedback count, mean rating, reported count."""
    per_product = item_feedback(t).groupBy("product_id").agg(
        F.count("*").alias("feedback_count"),
        exact_avg(F.col("rating")).alias("avg_rating"),
        F.count_if(F.col("status") == "REPORTED").alias("reported_count"),
    )
    return (
        t.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
        .join(per_product, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce("feedback_count", F.lit(0)).cast("bigint").alias("feedback_count"),
            "avg_rating",
            F.coalesce("reported_count", F.lit(0)).cast("bigint").alias("reported_count"),
        )
    )


@table_query
def membership_status(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Per member who ever subscribed: latest expiry, 'Expired' if before ``as_of``."""
    at = timestamp_value(as_of)
    latest = t.monthly_subscription.groupBy("member_id").agg(F.max("thru_date").alias("latest_expiry"))
    names = t.members.select(F.col("id").alias("member_id"), "username")
    return latest.join(names, "member_id", "left").select(
        "member_id",
        "username",
        "latest_expiry",
        F.when(F.col("latest_expiry") < at, "Expired").otherwise("Active").alias("status"),
    )


@table_query
def upcoming_expirations(t: Tables, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Subscription periods ending within [as_of, as_of + days], with username and email."""
    at = timestamp_value(as_of)
    end = at + F.make_dt_interval(F.lit(days))
    subs = t.monthly_subscription.filter((F.col("thru_date") >= at) & (F.col("thru_date") <= end))
    members = t.members.select(F.col("id").alias("member_id"), "username", "email")
    return subs.join(members, "member_id").select(
        F.col("id").alias("subscription_id"), "member_id", "username", "email", "thru_date"
    )


@table_query
def subscription_history(t: Tables, member_id: int | None = None) -> DataFrame:
    """All subscription periods with plan names and the number of linked payments.

    The plan table is a constant-size lookup, so it is broadcast.
    """
    subs = t.monthly_subscription
    if member_id is not None:
        subs = subs.filter(F.col("member_id") == member_id)
    plans = F.broadcast(t.membership.select(F.col("id").alias("membership_id"), F.col("name").alias("plan_name")))
    return subs.join(plans, "membership_id").select(
        F.col("id").alias("subscription_id"),
        "member_id",
        "plan_name",
        "from_date",
        "thru_date",
        F.size(F.array_distinct(F.filter("payment_ids", lambda p: p.isNotNull()))).cast("int").alias("payment_count"),
    )


@table_query
def latest_orders(t: Tables, n: int = 1) -> DataFrame:
    """The ``n`` orders with the highest ids, rank 1 for the highest (a top-n report)."""
    top = t.food_order.select(
        F.col("id").alias("order_id"), "member_id", "restaurant_id", "ordered_at"
    ).orderBy(F.col("order_id").desc()).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    rank = F.row_number().over(Window.orderBy(F.col("order_id").desc()))
    return top.select(rank.cast("int").alias("rank"), "order_id", "member_id", "restaurant_id", "ordered_at")


@table_query
def orderable_menu(t: Tables, at: dt.datetime | str, restaurant_id: int | None = None) -> DataFrame:
    """Per restaurant, menu products introduced strictly before ``at``, with groups and features.

    Availability and menu dates are ignored; products without features drop out.
    """
    when = timestamp_value(at)
    menu = menu_entries(t).select("restaurant_id", "product_id").distinct()
    if restaurant_id is not None:
        menu = menu.filter(F.col("restaurant_id") == restaurant_id)
    products = (
        t.product.filter(F.col("introduction_date") < when)
        .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.explode("feature_groups").alias("g"))
        .select("product_id", "product_name", "g.group_id", F.col("g.name").alias("group_name"), F.explode("g.features").alias("f"))
        .select(
            "product_id",
            "product_name",
            "group_id",
            "group_name",
            F.col("f.feature_id").alias("feature_id"),
            F.col("f.name").alias("feature_name"),
        )
        .dropDuplicates(["product_id", "group_id", "feature_id"])
    )
    return menu.join(products, "product_id").select(
        "restaurant_id", "product_id", "product_name", "group_id", "group_name", "feature_id", "feature_name"
    )


@table_query
def resolve_restaurants(t: Tables, code: str | None = None, owner: int | None = None) -> DataFrame:
    """Restaurants with their owner's username, matched by code or owner id (all if neither)."""
    r = t.restaurant
    if code is not None or owner is not None:
        cond = F.lit(False)
        if code is not None:
            cond = cond | (F.col("code") == code)
        if owner is not None:
            cond = cond | (F.col("created_by_id") == owner)
        r = r.filter(cond)
    names = t.members.select(F.col("id").alias("owner_id"), F.col("username").alias("manager_name"))
    return r.select(
        F.col("id").alias("restaurant_id"), "code", "name", F.col("created_by_id").alias("owner_id")
    ).join(names, "owner_id", "left").select("restaurant_id", "code", "name", "owner_id", "manager_name")


@table_query
def table_counts(t: Tables) -> DataFrame:
    """Load census: one record count per catalogue and activity entity."""

    def count(name: str, df: DataFrame, *cols: str) -> DataFrame:
        return df.select(*cols).distinct().agg(F.count("*").alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count"
        )

    menu = t.restaurant.select(F.col("id").alias("rid"), F.explode("menu").alias("m")).select("rid", "m.product_id")
    groups = t.product.select(F.col("id").alias("pid"), F.explode("feature_groups").alias("g"))
    features = groups.select(F.explode("g.features").alias("f")).select("f.feature_id")
    cats = t.product.select(F.explode("categories").alias("c")).select("c.category_id")
    parts = [
        count("restaurant", t.restaurant, "id"),
        count("product", t.product, "id"),
        count("members", t.members, "id"),
        count("food_order", t.food_order, "id"),
        count("price_component", t.price_component, "id"),
        count("voucher", t.voucher, "id"),
        count("menu_item", menu, "rid", "product_id"),
        count("product_feature", features, "feature_id"),
        count("product_feature_group", groups.select("g.group_id"), "group_id"),
        count("product_category", cats, "category_id"),
        count("product_attribute", groups.select("pid", "g.group_id"), "pid", "group_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

INVOICES_CTE = """invoices AS (
    SELECT DISTINCT ON (invoice.id) invoice.id AS invoice_id, id AS payment_id,
           invoice.order_id AS order_id, invoice.invoiced_at AS invoiced_at, invoice.amount AS amount
    FROM payment WHERE invoice IS NOT NULL
)"""

CITY_ORDERS_SQL = f"""
WITH {INVOICES_CTE},
loc AS (
    SELECT id AS member_id, list_sort(addresses, 'ASC')[1] AS a FROM members WHERE len(addresses) > 0
),
per_order AS (
    SELECT o.id, o.member_id, coalesce(sum(i.amount), 0) AS rev
    FROM food_order o LEFT JOIN invoices i ON i.order_id = o.id GROUP BY o.id, o.member_id
)
SELECT l.a.state AS state, l.a.city AS city, count(*)::BIGINT AS total_orders,
       sum(p.rev)::DECIMAL(18,2) AS total_revenue,
       round(sum(p.rev) / count(*), 2)::DECIMAL(18,2) AS avg_order_value
FROM per_order p JOIN loc l ON l.member_id = p.member_id
GROUP BY 1, 2
"""

ORDER_OVERVIEW_SQL = f"""
WITH {INVOICES_CTE}
SELECT o.id AS order_id, i.invoice_id, m.username AS cust_name,
       upper(strftime(o.ordered_at, '%d-%b-%Y')) AS order_date,
       ' ' || strftime(o.ordered_at, '%I:%M %p') AS order_time,
       CASE WHEN i.invoice_id IS NOT NULL THEN 'PAID' ELSE 'UNPAID' END AS status,
       coalesce(i.amount, 0)::DECIMAL(18,2) AS revenue,
       CASE WHEN o.order_type = 2 THEN 'Self-Pickup' WHEN o.order_type = 1 THEN 'Delivery'
            ELSE 'Pending Dispatch' END AS order_type
FROM food_order o JOIN members m ON m.id = o.member_id
LEFT JOIN invoices i ON i.order_id = o.id
"""

VOUCHER_STATISTICS_SQL = """
SELECT id AS voucher_id, name, from_date, thru_date, usage_limit,
       len(grants)::BIGINT AS distributed,
       len(list_filter(grants, lambda g: g.redeemed_invoice_id IS NOT NULL))::BIGINT AS redeemed,
       (usage_limit - len(list_filter(grants, lambda g: g.redeemed_invoice_id IS NOT NULL)))::BIGINT AS remaining
FROM voucher
"""

MENU_AVAILABILITY_SQL = """
SELECT r.id AS restaurant_id, m.group_name, count(*)::BIGINT AS total_items,
       count(*) FILTER (WHERE m.is_unavailable = false)::BIGINT AS available_items
FROM restaurant r, unnest(r.menu) AS u(m)
WHERE m.group_name IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_FEEDBACK_SQL = """
WITH fb AS (SELECT DISTINCT ON (id) * FROM feedback WHERE order_item_id IS NOT NULL),
li AS (SELECT DISTINCT ON (id) id, product_id FROM order_item),
per AS (
    SELECT li.product_id, count(*) AS n, sum(fb.rating) AS s, count(fb.rating) AS c,
           count(*) FILTER (WHERE fb.status = 'REPORTED') AS rep
    FROM fb JOIN li ON li.id = fb.order_item_id GROUP BY 1
)
SELECT p.id AS product_id, p.name AS product_name, coalesce(per.n, 0)::BIGINT AS feedback_count,
       round(per.s::DECIMAL(38,10) / per.c, 2)::DECIMAL(10,2) AS avg_rating,
       coalesce(per.rep, 0)::BIGINT AS reported_count
FROM product p LEFT JOIN per ON per.product_id = p.id
"""

SUBSCRIPTION_HISTORY_SQL = """
SELECT s.id AS subscription_id, s.member_id, m.name AS plan_name, s.from_date, s.thru_date,
       len(list_distinct(s.payment_ids))::INT AS payment_count
FROM monthly_subscription s JOIN membership m ON m.id = s.membership_id
"""

TABLE_COUNTS_SQL = """
SELECT 'restaurant' AS table_name, count(DISTINCT id)::BIGINT AS record_count FROM restaurant
UNION ALL SELECT 'product', count(DISTINCT id) FROM product
UNION ALL SELECT 'members', count(DISTINCT id) FROM members
UNION ALL SELECT 'food_order', count(DISTINCT id) FROM food_order
UNION ALL SELECT 'price_component', count(DISTINCT id) FROM price_component
UNION ALL SELECT 'voucher', count(DISTINCT id) FROM voucher
UNION ALL SELECT 'menu_item', count(*) FROM (SELECT DISTINCT r.id, m.product_id FROM restaurant r, unnest(r.menu) u(m))
UNION ALL SELECT 'product_feature', count(*) FROM (
    SELECT DISTINCT f.feature_id FROM product p, unnest(p.feature_groups) g(g), unnest(g.features) h(f))
UNION ALL SELECT 'product_feature_group', count(*) FROM (SELECT DISTINCT g.group_id FROM product p, unnest(p.feature_groups) u(g))
UNION ALL SELECT 'product_category', count(*) FROM (SELECT DISTINCT c.category_id FROM product p, unnest(p.categories) u(c))
UNION ALL SELECT 'product_attribute', count(*) FROM (SELECT DISTINCT p.id, g.group_id FROM product p, unnest(p.feature_groups) u(g))
"""

FEATURE_HIERARCHY_SQL = """
WITH g AS (
    SELECT p.id AS product_id, p.code AS product_code, g.group_id, g.name AS group_name, g.min, g.max,
           list_sort(list_distinct(list_filter(list_transform(g.features, lambda f: f.name), lambda n: n IS NOT NULL))) AS names
    FROM product p, unnest(p.feature_groups) u(g)
)
SELECT DISTINCT ON (product_id, group_id) product_id, product_code, group_id, group_name, min, max,
       array_to_string(names, ', ') AS features
FROM g WHERE len(names) > 0
"""

RESOLVE_RESTAURANTS_SQL = """
SELECT r.id AS restaurant_id, r.code, r.name, r.created_by_id AS owner_id, m.username AS manager_name
FROM restaurant r LEFT JOIN members m ON m.id = r.created_by_id
"""

LATEST_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY id DESC)::INT AS rank, id AS order_id, member_id, restaurant_id, ordered_at
FROM food_order ORDER BY id DESC LIMIT {n}
"""

MEMBERSHIP_STATUS_SQL = """
SELECT s.member_id, m.username, max(s.thru_date) AS latest_expiry,
       CASE WHEN max(s.thru_date) < TIMESTAMP '{as_of}' THEN 'Expired' ELSE 'Active' END AS status
FROM monthly_subscription s LEFT JOIN members m ON m.id = s.member_id
GROUP BY s.member_id, m.username
"""

UPCOMING_EXPIRATIONS_SQL = """
SELECT s.id AS subscription_id, s.member_id, m.username, m.email, s.thru_date
FROM monthly_subscription s JOIN members m ON m.id = s.member_id
WHERE s.thru_date BETWEEN TIMESTAMP '{as_of}' AND TIMESTAMP '{as_of}' + INTERVAL {days} DAY
"""

CATEGORY_HIERARCHY_SQL = """
SELECT c.category_id, c.name AS category_name, c.parent_name, p.id AS product_id, p.name AS product_name, c.is_primary
FROM product p, unnest(p.categories) u(c)
WHERE c.thru_date IS NULL OR c.thru_date > TIMESTAMP '{as_of}'
"""

VOUCHERS_VALID_AT_SQL = """
SELECT id AS voucher_id, name, usage_limit, len(grants)::BIGINT AS distributed,
       len(list_filter(grants, lambda g: g.redeemed_invoice_id IS NOT NULL))::BIGINT AS redeemed,
       (usage_limit - len(list_filter(grants, lambda g: g.redeemed_invoice_id IS NOT NULL)))::BIGINT AS remaining
FROM voucher
WHERE from_date <= TIMESTAMP '{ts}' AND (thru_date IS NULL OR TIMESTAMP '{ts}' <= thru_date)
"""

PRICE_PREVIEW_SQL = """
SELECT id AS rule_id,
       CASE price_type WHEN 1 THEN 'BASE' WHEN 2 THEN 'DISCOUNT' WHEN 3 THEN 'SURCHARGE' END AS type_name,
       CASE WHEN TIMESTAMP '{as_of}' < from_date THEN 'Not active' WHEN TIMESTAMP '{as_of}' > thru_date THEN 'Expired'
            ELSE 'Active' END AS status,
       CASE WHEN NOT (TIMESTAMP '{as_of}' < from_date) AND thru_date IS NOT NULL AND NOT (TIMESTAMP '{as_of}' > thru_date)
            THEN date_diff('second', TIMESTAMP '{as_of}', thru_date) END::BIGINT AS seconds_left,
       concat_ws(', ',
           'Product: ' || product_id, 'Product Feature: ' || product_feature_id, 'Category: ' || product_category_id,
           CASE WHEN quantity_break IS NOT NULL THEN 'Quantity: More than ' || quantity_break.from_quantity
                || coalesce(' to ' || quantity_break.thru_quantity, '') END,
           CASE WHEN order_value IS NOT NULL THEN 'Order Value: More than ' || order_value.from_amount
                || coalesce(' to ' || order_value.thru_amount, '') END,
           'Restaurant: ' || restaurant_id, 'Membership: ' || membership_id, 'Voucher: ' || voucher_id, 'Vendor: ' || vendor_id
       ) AS scope,
       CASE WHEN percentage IS NOT NULL THEN printf('%.2f', percentage * 100) || '%'
            WHEN amount IS NOT NULL THEN '$' || format('{{:,.2f}}', amount) END AS value_text
FROM price_component
"""

ORDERABLE_MENU_SQL = """
WITH menu AS (SELECT DISTINCT r.id AS restaurant_id, m.product_id FROM restaurant r, unnest(r.menu) u(m)),
pf AS (
    SELECT DISTINCT ON (p.id, g.group_id, f.feature_id) p.id AS product_id, p.name AS product_name, g.group_id,
           g.name AS group_name, f.feature_id, f.name AS feature_name
    FROM product p, unnest(p.feature_groups) u(g), unnest(g.features) w(f)
    WHERE p.introduction_date < TIMESTAMP '{at}'
)
SELECT menu.restaurant_id, pf.product_id, pf.product_name, pf.group_id, pf.group_name, pf.feature_id, pf.feature_name
FROM menu JOIN pf ON pf.product_id = menu.product_id
"""
