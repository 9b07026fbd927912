"""Category revenue reports per restaurant over the owner's products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.money import MONEY, money
from mealgrid.plans.ownership import owner_lines
from mealgrid.plans.views import category_links, open_links
from mealgrid.sources.tables import Tables, table_query


def _product_sales(t: Tables, restaurant_id: int | None) -> DataFrame:
    """Per (restaurant, owner's product) sold: quantity, distinct orders, line + add-on value."""
    lines = owner_lines(t)
    if restaurant_id is not None:
        lines = lines.filter(F.col("restaurant_id") == restaurant_id)
    return lines.groupBy("restaurant_id", "product_id", "product_name").agg(
        F.sum("quantity").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("line_value") + F.col("addon_value")).alias("revenue"),
    )


def _links(t: Tables, as_of) -> DataFrame:
    """Open (product, category) links with the category's name and parent.

    A category's name and parent come from all of its entries (lowest parent id when
    entries disagree), so one category never splits into two rows."""
    links = open_links(t, as_of).select("product_id", "category_id").distinct()
    attrs = category_links(t).groupBy("category_id").agg(
        F.min("category_name").alias("category_name"),
        F.min_by(F.struct("parent_id", "parent_name"), F.col("parent_id")).alias("p"),
    ).select("category_id", "category_name", F.col("p.parent_id").alias("parent_id"), F.col("p.parent_name").alias("parent_name"))
    return links.join(attrs, "category_id")


def _category_rows(t: Tables, as_of, restaurant_id: int | None) -> DataFrame:
    sales = _product_sales(t, restaurant_id)
    per_cat = sales.join(_links(t, as_of), "product_id").groupBy(
        "restaurant_id", "category_id", "category_name", "parent_id", "parent_name"
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("product_id").alias("products"),
        F.sum("orders").alias("child_orders"),
    )
    with_lines = (
        t.food_order.select(F.col("id").alias("order_id"), "restaurant_id")
        .join(t.order_item.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("restaurant_id")
        .agg(F.count("*").alias("root_orders"))
    )
    return (
        per_cat.join(with_lines, "restaurant_id", "left")
        .withColumn("is_root", F.col("parent_id").isNull())
        .filter(F.col("revenue") > 0)
        .select(
            "restaurant_id",
            "category_id",
            "category_name",
            F.when(~F.col("is_root"), F.col("parent_name")).alias("parent_name"),
            "is_root",
            money(F.col("revenue")).alias("revenue"),
            F.when(F.col("is_root"), F.coalesce("root_orders", F.lit(0)))
            .otherwise(F.col("child_orders"))
            .cast("bigint")
            .alias("order_count"),
            F.col("products").cast("bigint"),
        )
    )


@table_query
def category_revenue(t: Tables, as_of: dt.datetime | str, restaurant_id: int | None = None) -> DataFrame:
    """Per restaurant and owner's category with revenue: line plus add-on revenue, orders
    and products.

    A root's order count is all the restaurant's orders having a line; a child's is the
    sum of its products' order counts.  Callers sort roots first.
    """
    return _category_rows(t, as_of, restaurant_id)


@table_query
def category_products(t: Tables, as_of: dt.datetime | str, restaurant_id: int | None = None) -> DataFrame:
    """Per restaurant, non-root category and owner's product: quantity, orders, revenue."""
    links = _links(t, as_of).filter(F.col("parent_id").isNotNull())
    return _product_sales(t, restaurant_id).join(links, "product_id").select(
        "restaurant_id",
        "category_id",
        "product_id",
        "product_name",
        F.col("quantity").cast("bigint"),
        F.col("orders").cast("bigint"),
        money(F.col("revenue")).alias("revenue"),
    )


@table_query
def category_summary(t: Tables, as_of: dt.datetime | str, restaurant_id: int | None = None) -> DataFrame:
    """Per restaurant: all its orders and the count and revenue of its non-root
    categories with revenue (revenue filed only under a root is not included)."""
    cats = (
        _category_rows(t, as_of, restaurant_id)
        .filter(~F.col("is_root"))
        .groupBy("restaurant_id")
        .agg(F.count("*").alias("categories"), F.sum("revenue").alias("category_revenue"))
    )
    orders = t.food_order.groupBy("restaurant_id").agg(F.count_distinct("id").alias("all_orders"))
    rest = t.restaurant.select(F.col("id").alias("restaurant_id"))
    if restaurant_id is not None:
        rest = rest.filter(F.col("restaurant_id") == restaurant_id)
    return (
        rest.join(orders, "restaurant_id", "left")
        .join(cats, "restaurant_id", "left")
        .select(
            "restaurant_id",
            F.coalesce("all_orders", F.lit(0)).cast("bigint").alias("all_orders"),
            F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
            F.coalesce(money(F.col("category_revenue")), F.lit(0).cast(MONEY)).alias("category_revenue"),
        )
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

CATEGORY_ROWS_CTE = """li AS (
    SELECT DISTINCT ON (id) id, order_id, product_id, quantity,
           quantity * coalesce(unit_price, 0)
           + coalesce(list_sum(list_transform(features, lambda f: f.quantity * coalesce(f.unit_price, 0))), 0) AS v
    FROM order_item
),
sales AS (
    SELECT o.restaurant_id, li.product_id, any_value(p.name) AS product_name, sum(li.quantity) AS quantity,
           count(DISTINCT li.order_id) AS orders, sum(li.v) AS revenue
    FROM li JOIN food_order o ON o.id = li.order_id JOIN restaurant r ON r.id = o.restaurant_id
    JOIN product p ON p.id = li.product_id WHERE p.created_by_id = r.created_by_id GROUP BY 1, 2
),
entries AS (SELECT p.id AS product_id, u.c.category_id AS category_id, u.c.name AS name, u.c.parent_id AS parent_id,
                   u.c.parent_name AS parent_name, u.c.thru_date AS thru_date FROM product p, unnest(p.categories) u(c)),
attrs AS (SELECT category_id, min(name) AS category_name, arg_min(parent_id, parent_id) AS parent_id,
                 arg_min(parent_name, parent_id) AS parent_name FROM entries GROUP BY 1),
links AS (SELECT DISTINCT product_id, category_id FROM entries WHERE thru_date IS NULL OR thru_date > TIMESTAMP '{as_of}'),
cats AS (
    SELECT s.restaurant_id, l.category_id, any_value(a.category_name) AS category_name, any_value(a.parent_id) AS parent_id,
           any_value(a.parent_name) AS parent_name, sum(s.revenue) AS revenue, count(DISTINCT s.product_id) AS products,
           sum(s.orders) AS child_orders
    FROM sales s JOIN links l ON l.product_id = s.product_id JOIN attrs a ON a.category_id = l.category_id GROUP BY 1, 2
),
root_orders AS (
    SELECT restaurant_id, count(*) AS n FROM food_order
    WHERE id IN (SELECT order_id FROM order_item) GROUP BY 1
),
rows AS (
    SELECT c.restaurant_id, c.category_id, c.category_name,
           CASE WHEN c.parent_id IS NOT NULL THEN c.parent_name END AS parent_name, c.parent_id IS NULL AS is_root,
           c.revenue::DECIMAL(18,2) AS revenue,
           (CASE WHEN c.parent_id IS NULL THEN coalesce(ro.n, 0) ELSE c.child_orders END)::BIGINT AS order_count,
           c.products::BIGINT AS products
    FROM cats c LEFT JOIN root_orders ro ON ro.restaurant_id = c.restaurant_id WHERE c.revenue > 0
)"""

CATEGORY_REVENUE_SQL = f"""
WITH {CATEGORY_ROWS_CTE}
SELECT * FROM rows
"""

CATEGORY_PRODUCTS_SQL = f"""
WITH {CATEGORY_ROWS_CTE}
SELECT s.restaurant_id, l.category_id, s.product_id, s.product_name, s.quantity::BIGINT AS quantity, s.orders::BIGINT AS orders,
       s.revenue::DECIMAL(18,2) AS revenue
FROM sales s JOIN links l ON l.product_id = s.product_id JOIN attrs a ON a.category_id = l.category_id
WHERE a.parent_id IS NOT NULL
"""

CATEGORY_SUMMARY_SQL = f"""
WITH {CATEGORY_ROWS_CTE},
c AS (SELECT restaurant_id, count(*) AS n, sum(revenue) AS r FROM rows WHERE NOT is_root GROUP BY 1),
allo AS (SELECT restaurant_id, count(DISTINCT id) AS n FROM food_order GROUP BY 1)
SELECT r.id AS restaurant_id, coalesce(allo.n, 0)::BIGINT AS all_orders, coalesce(c.n, 0)::BIGINT AS categories,
       coalesce(c.r, 0)::DECIMAL(18,2) AS category_revenue
FROM restaurant r LEFT JOIN allo ON allo.restaurant_id = r.id LEFT JOIN c ON c.restaurant_id = r.id
"""
