"""Menu reports: revenue and feedback per menu group and product name, and leaders.

A menu product's sales and feedback are counted from its lines in all orders, at any
restaurant, and menu entries with equal (group name, product name) merge into one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.functions.money import MONEY, mean, money
from mealgrid.functions.dates import timestamp_value
from mealgrid.functions.orders import distinct_lines, line_value
from mealgrid.plans.views import item_feedback, menu_entries
from mealgrid.sources.tables import Tables, table_query


def _named_menu(t: Tables, restaurant_id: int | None) -> DataFrame:
    """Distinct (restaurant, group name, product) menu entries with product names."""
    menu = menu_entries(t).select("restaurant_id", "group_name", "product_id").distinct()
    if restaurant_id is not None:
        menu = menu.filter(F.col("restaurant_id") == restaurant_id)
    names = t.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return menu.join(names, "product_id")


def _menu_item_sales(t: Tables, restaurant_id: int | None) -> DataFrame:
    sales = distinct_lines(t).groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(line_value()).alias("revenue")
    )
    return (
        _named_menu(t, restaurant_id)
        .join(sales, "product_id", "left")
        .groupBy("restaurant_id", "group_name", "product_name")
        .agg(
            F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity"),
            F.sum(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        )
    )


@table_query
def menu_revenue(t: Tables, restaurant_id: int | None = None) -> DataFrame:
    """Quantity and value sold per (restaurant, menu group, product name), unsold as zero,
    with group ('group') and restaurant ('restaurant') subtotal rows.  Add-ons excluded."""
    items = _menu_item_sales(t, restaurant_id)
    rolled = items.rollup("restaurant_id", "group_name", "product_name").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "item").when(F.col("gid") == 1, "group").when(F.col("gid") == 3, "restaurant")
    return rolled.select(
        "restaurant_id",
        level.alias("level"),
        "group_name",
        "product_name",
        F.col("quantity").cast("bigint"),
        F.coalesce(money(F.col("revenue")), F.lit(0).cast(MONEY)).alias("revenue"),
    ).filter(F.col("level").isNotNull())


@table_query
def top_menu_item(t: Tables, restaurant_id: int | None = None) -> DataFrame:
    """Per restaurant, the menu item with the highest positive revenue (ties: group name,
    NULL first, then product name)."""
    items = _menu_item_sales(t, restaurant_id).filter(F.col("revenue") > 0)
    w = Window.partitionBy("restaurant_id").orderBy(
        F.col("revenue").desc(), F.col("group_name").asc_nulls_first(), F.col("product_name").asc_nulls_first()
    )
    return (
        items.withColumn("r", F.row_number().over(w))
        .filter("r = 1")
        .select(
            "restaurant_id",
            "group_name",
            "product_name",
            F.col("quantity").cast("bigint"),
            money(F.col("revenue")).alias("revenue"),
        )
    )


def _menu_feedback_rows(t: Tables, restaurant_id: int | None) -> DataFrame:
    per_product = item_feedback(t).groupBy("product_id").agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )
    return (
        _named_menu(t, restaurant_id)
        .join(per_product, "product_id", "left")
        .groupBy("restaurant_id", "group_name", "product_name")
        .agg(
            F.sum(F.coalesce("n", F.lit(0))).alias("feedback_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum(F.coalesce("rating_n", F.lit(0))).alias("rating_n"),
        )
        .select(
            "restaurant_id",
            "group_name",
            "product_name",
            F.col("feedback_count").cast("bigint"),
            mean(F.col("rating_sum"), F.col("rating_n")).alias("avg_rating"),
        )
    )


@table_query
def menu_feedback(t: Tables, restaurant_id: int | None = None) -> DataFrame:
    """Feedback count and mean rating per (restaurant, menu group, product name),
    unreviewed items included with 0 and NULL."""
    return _menu_feedback_rows(t, restaurant_id)


@table_query
def feedback_leaders(t: Tables, restaurant_id: int | None = None) -> DataFrame:
    """Per restaurant, every menu item tied for most feedback and every item tied for the
    best mean rating (NULL never wins)."""
    rows = _menu_feedback_rows(t, restaurant_id)
    w = Window.partitionBy("restaurant_id")
    most = rows.withColumn("top", F.max("feedback_count").over(w)).filter(
        F.col("feedback_count") == F.col("top")
    ).select(
        "restaurant_id",
        F.lit("most_feedback").alias("award"),
        "group_name",
        "product_name",
        F.col("feedback_count").cast("decimal(20,2)").alias("value"),
    )
    best = rows.withColumn("top", F.max("avg_rating").over(w)).filter(
        F.col("avg_rating").isNotNull() & (F.col("avg_rating") == F.col("top"))
    ).select(
        "restaurant_id",
        F.lit("best_rating").alias("award"),
        "group_name",
        "product_name",
        F.col("avg_rating").cast("decimal(20,2)").alias("value"),
    )
    return most.unionByName(best)


@table_query
def menu_price_snapshot(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Per distinct (restaurant, product) menu pair at ``as_of``: the product's base price
    and whether it can be ordered (available open entry, restaurant open, product
    introduced, price set)."""
    at = timestamp_value(as_of)
    entries = menu_entries(t)
    pairs = entries.groupBy("restaurant_id", "product_id").agg(
        F.max(
            (
                (F.col("is_unavailable") == F.lit(False))
                & (F.col("from_date") <= at)
                & (F.col("thru_date").isNull() | (at < F.col("thru_date")))
            ).cast("int")
        ).alias("open_entry"),
        F.max(F.col("is_temporarily_closed").cast("int")).alias("closed"),
    )
    rules = t.price_component.filter(
        (F.col("price_type") == 1)
        & F.col("amount").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("product_feature_id").isNull()
        & F.col("product_category_id").isNull()
        & F.col("quantity_break").isNull()
        & F.col("order_value").isNull()
        & F.col("restaurant_id").isNull()
        & F.col("membership_id").isNull()
        & F.col("voucher_id").isNull()
        & F.col("vendor_id").isNull()
        & (F.col("from_date") <= at)
        & (F.col("thru_date").isNull() | (at < F.col("thru_date")))
    )
    price = rules.groupBy("product_id").agg(
        F.min_by("amount", F.struct("from_date", "id")).alias("base_price")
    )
    introduced = t.product.select(F.col("id").alias("product_id"), (F.col("introduction_date") < at).alias("introduced"))
    return (
        pairs.join(price, "product_id", "left")
        .join(introduced, "product_id", "left")
        .select(
            "restaurant_id",
            "product_id",
            "base_price",
            (
                (F.col("open_entry") == 1)
                & (F.col("closed") == 0)
                & F.coalesce(F.col("introduced"), F.lit(False))
                & F.col("base_price").isNotNull()
            ).alias("orderable"),
        )
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

MENU_FEEDBACK_SQL = """
WITH fb AS (SELECT DISTINCT ON (id) * FROM feedback WHERE order_item_id IS NOT NULL),
li AS (SELECT DISTINCT ON (id) id, product_id FROM order_item),
per AS (SELECT li.product_id, count(*) AS n, sum(fb.rating) AS s, count(fb.rating) AS c
        FROM fb JOIN li ON li.id = fb.order_item_id GROUP BY 1),
menu AS (SELECT DISTINCT r.id AS restaurant_id, m.group_name, m.product_id FROM restaurant r, unnest(r.menu) u(m))
SELECT menu.restaurant_id, menu.group_name, p.name AS product_name,
       coalesce(sum(per.n), 0)::BIGINT AS feedback_count,
       round(sum(per.s)::DECIMAL(38,10) / nullif(sum(coalesce(per.c, 0)), 0), 2)::DECIMAL(10,2) AS avg_rating
FROM menu JOIN product p ON p.id = menu.product_id LEFT JOIN per ON per.product_id = menu.product_id
GROUP BY 1, 2, 3
"""

MENU_ITEM_SALES_CTE = """sales AS (
    SELECT product_id, sum(quantity) AS q, sum(quantity * coalesce(unit_price, 0)) AS v
    FROM (SELECT DISTINCT ON (id) * FROM order_item) GROUP BY 1
),
menu AS (SELECT DISTINCT r.id AS restaurant_id, m.group_name, m.product_id FROM restaurant r, unnest(r.menu) u(m)),
items AS (
    SELECT menu.restaurant_id, menu.group_name, p.name AS product_name,
           sum(coalesce(sales.q, 0)) AS quantity, sum(coalesce(sales.v, 0)) AS revenue
    FROM menu JOIN product p ON p.id = menu.product_id LEFT JOIN sales ON sales.product_id = menu.product_id
    GROUP BY 1, 2, 3
)"""

MENU_REVENUE_SQL = f"""
WITH {MENU_ITEM_SALES_CTE}
SELECT restaurant_id,
       CASE grouping(restaurant_id, group_name, product_name) WHEN 0 THEN 'item' WHEN 1 THEN 'group' ELSE 'restaurant' END AS level,
       group_name, product_name, sum(quantity)::BIGINT AS quantity, sum(revenue)::DECIMAL(18,2) AS revenue
FROM items
GROUP BY GROUPING SETS ((restaurant_id, group_name, product_name), (restaurant_id, group_name), (restaurant_id))
"""

TOP_MENU_ITEM_SQL = f"""
WITH {MENU_ITEM_SALES_CTE}
SELECT restaurant_id, group_name, product_name, quantity::BIGINT AS quantity, revenue::DECIMAL(18,2) AS revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id
                                 ORDER BY revenue DESC, group_name ASC NULLS FIRST, product_name ASC NULLS FIRST) AS r
    FROM items WHERE revenue > 0
) WHERE r = 1
"""

FEEDBACK_LEADERS_SQL = f"""
WITH rows AS ({MENU_FEEDBACK_SQL})
SELECT restaurant_id, 'most_feedback' AS award, group_name, product_name, feedback_count::DECIMAL(20,2) AS value
FROM (SELECT *, max(feedback_count) OVER (PARTITION BY restaurant_id) AS top FROM rows) WHERE feedback_count = top
UNION ALL
SELECT restaurant_id, 'best_rating', group_name, product_name, avg_rating::DECIMAL(20,2)
FROM (SELECT *, max(avg_rating) OVER (PARTITION BY restaurant_id) AS top FROM rows)
WHERE avg_rating IS NOT NULL AND avg_rating = top
"""

MENU_PRICE_SNAPSHOT_SQL = """
WITH e AS (SELECT r.id AS restaurant_id, r.is_temporarily_closed AS closed, u.m.product_id AS product_id,
                  u.m.is_unavailable AS is_unavailable, u.m.from_date AS from_date, u.m.thru_date AS thru_date
           FROM restaurant r, unnest(r.menu) u(m)),
pairs AS (
    SELECT restaurant_id, product_id,
           bool_or(is_unavailable = false AND from_date <= TIMESTAMP '{as_of}'
                   AND (thru_date IS NULL OR TIMESTAMP '{as_of}' < thru_date)) AS open_entry,
           bool_or(closed) AS closed
    FROM e GROUP BY 1, 2
),
price AS (
    SELECT product_id, arg_min(amount, (from_date, id)) AS base_price FROM price_component
    WHERE price_type = 1 AND amount IS NOT NULL AND product_id IS NOT NULL AND product_feature_id IS NULL
      AND product_category_id IS NULL AND quantity_break IS NULL AND order_value IS NULL AND restaurant_id IS NULL
      AND membership_id IS NULL AND voucher_id IS NULL AND vendor_id IS NULL
      AND from_date <= TIMESTAMP '{as_of}' AND (thru_date IS NULL OR TIMESTAMP '{as_of}' < thru_date)
    GROUP BY 1
)
SELECT pairs.restaurant_id, pairs.product_id, price.base_price,
       coalesce(pairs.open_entry AND NOT pairs.closed AND p.introduction_date < TIMESTAMP '{as_of}'
                AND price.base_price IS NOT NULL, false) AS orderable
FROM pairs LEFT JOIN price ON price.product_id = pairs.product_id LEFT JOIN product p ON p.id = pairs.product_id
"""
