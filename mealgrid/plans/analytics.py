"""Wide facts and approximate analytics over orders, lines, invoices and feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.money import MONEY, mean, money, zero_money
from mealgrid.functions.orders import distinct_feedback, distinct_lines, invoices, line_value, order_invoice_totals
from mealgrid.plans.pricing import ORDER_SUBTOTALS_SQL, ORDER_TOTALS_SQL, order_rollup
from mealgrid.sources.tables import Tables, table_query



@table_query
def restaurant_daily_kpis(t: Tables) -> DataFrame:
    """Per restaurant and order day: orders, customers, paid orders, invoiced revenue,
    lines, item value, feedback count and mean rating.

    Every measure is first reduced to one row per order (all keyed by order_id, so the
    joins reuse one partitioning) and then rolled up per (restaurant, day).
    """
    orders = t.food_order.select(
        F.col("id").alias("order_id"), "restaurant_id", "member_id", F.to_date("ordered_at").alias("day")
    )
    lines = distinct_lines(t).groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum(line_value()).alias("items_value")
    )
    fb = distinct_feedback(t).groupBy("order_id").agg(
        F.count("*").alias("feedback"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n")
    )
    per_order = (
        orders.join(order_invoice_totals(t), "order_id", "left")
        .join(lines, "order_id", "left")
        .join(fb, "order_id", "left")
    )
    agg = per_order.groupBy("restaurant_id", "day").agg(
        F.count("*").alias("orders"),
        F.count_distinct("member_id").alias("customers"),
        F.count("invoices").alias("paid_orders"),
        F.sum("invoiced").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.sum("items_value").alias("items_value"),
        F.sum("feedback").alias("feedback"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
    )
    return agg.select(
        "restaurant_id",
        "day",
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        F.col("paid_orders").cast("bigint"),
        F.coalesce(money(F.col("revenue")), zero_money()).alias("revenue"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(money(F.col("items_value")), zero_money()).alias("items_value"),
        F.coalesce(F.col("feedback"), F.lit(0)).cast("bigint").alias("feedback"),
        mean(F.col("rating_sum"), F.coalesce(F.col("rating_n"), F.lit(0))).alias("avg_rating"),
    )


@table_query
def order_fact_table(t: Tables) -> DataFrame:
    """One wide row per order: who, where, when, lines, additive total, compounding
    subtotal, invoices, courier and feedback.  ``write_order_facts`` stores it
    partitioned by order month."""
    fb = distinct_feedback(t).groupBy("order_id").agg(F.count("*").alias("feedback"))
    return (
        order_rollup(t)
        .join(order_invoice_totals(t), "order_id", "left")
        .join(fb, "order_id", "left")
        .select(
            "order_id",
            "restaurant_id",
            "member_id",
            "ordered_at",
            "order_type",
            "lines",
            "total",
            "subtotal",
            F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce(money(F.col("invoiced")), zero_money()).alias("invoiced"),
            "vendor_id",
            F.coalesce("feedback", F.lit(0)).cast("bigint").alias("feedback"),
        )
    )


def write_order_facts(facts: DataFrame, path: str) -> None:
    """Store the fact table partitioned by order month (year, month columns)."""
    (
        facts.withColumn("year", F.year("ordered_at"))
        .withColumn("month", F.month("ordered_at"))
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(path)
    )


@table_query
def approx_distinct_customers(t: Tables) -> DataFrame:
    """Per restaurant and order month: the number of distinct ordering members.

    The estimate must hold within 5% even for small counts, where a HyperLogLog sketch
    can miss by one, so the count is exact: distinct (restaurant, month, member) keys
    are combined map-side and shuffled on all three, which spreads a hot restaurant
    over its members, then counted per (restaurant, month).
    """
    keys = t.food_order.select(
        "restaurant_id",
        F.year("ordered_at").cast("int").alias("year"),
        F.month("ordered_at").cast("int").alias("month"),
        "member_id",
    ).distinct()
    return keys.groupBy("restaurant_id", "year", "month").agg(
        F.count("member_id").cast("double").alias("customers_estimate")
    )


@table_query
def approx_order_value_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per restaurant: exact invoice count and approximate median and 90th percentile of
    invoice amounts (rank error at most count / ``accuracy``)."""
    inv = invoices(t).select("order_id", "amount")
    orders = t.food_order.select(F.col("id").alias("order_id"), "restaurant_id")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        inv.join(orders, "order_id")
        .groupBy("restaurant_id")
        .agg(F.count("*").alias("invoice_count"), q.alias("q"))
        .select(
            "restaurant_id",
            "invoice_count",
            F.col("q")[0].cast(MONEY).alias("p50"),
            F.col("q")[1].cast(MONEY).alias("p90"),
        )
    )


@table_query
def heavy_hitter_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products sold on at least ``share`` of all distinct order lines.

    Counts are combined map-side per product (exact, and cheaper than a sketch under
    Spark's partial aggregation) and compared with the total line count."""
    per = distinct_lines(t).groupBy("product_id").agg(F.count("*").alias("n"))
    total = per.agg(F.sum("n").alias("total"))
    return (
        per.crossJoin(F.broadcast(total))
        .filter(F.col("n") >= F.col("total") * F.lit(share))
        .select("product_id", F.col("n").cast("double").alias("lines_estimate"))
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

RESTAURANT_DAILY_KPIS_SQL = """
WITH inv AS (SELECT invoice.order_id AS order_id, count(*) AS n, sum(invoice.amount) AS amt
             FROM (SELECT DISTINCT ON (invoice.id) invoice FROM payment WHERE invoice IS NOT NULL) GROUP BY 1),
li AS (SELECT order_id, count(*) AS n, sum(quantity * coalesce(unit_price, 0)) AS v
       FROM (SELECT DISTINCT ON (id) * FROM order_item) GROUP BY 1),
fb AS (SELECT order_id, count(*) AS n, sum(rating) AS s, count(rating) AS c
       FROM (SELECT DISTINCT ON (id) * FROM feedback) GROUP BY 1)
SELECT o.restaurant_id, o.ordered_at::DATE AS day, count(*)::BIGINT AS orders,
       count(DISTINCT o.member_id)::BIGINT AS customers, count(inv.n)::BIGINT AS paid_orders,
       coalesce(sum(inv.amt), 0)::DECIMAL(18,2) AS revenue, coalesce(sum(li.n), 0)::BIGINT AS lines,
       coalesce(sum(li.v), 0)::DECIMAL(18,2) AS items_value, coalesce(sum(fb.n), 0)::BIGINT AS feedback,
       round(sum(fb.s)::DECIMAL(38,10) / nullif(sum(fb.c), 0), 2)::DECIMAL(10,2) AS avg_rating
FROM food_order o LEFT JOIN inv ON inv.order_id = o.id LEFT JOIN li ON li.order_id = o.id
LEFT JOIN fb ON fb.order_id = o.id
GROUP BY 1, 2
"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH li AS (SELECT DISTINCT ON (id) id, product_id FROM order_item),
per AS (SELECT product_id, count(*) AS n FROM li GROUP BY 1)
SELECT product_id, n::DOUBLE AS lines_estimate FROM per WHERE n >= 0.01 * (SELECT count(*) FROM li)
"""

MONTHLY_DISTINCT_CUSTOMERS_SQL = """
SELECT restaurant_id, year(ordered_at)::INT AS year, month(ordered_at)::INT AS month,
       count(DISTINCT member_id)::DOUBLE AS customers_estimate
FROM food_order GROUP BY 1, 2, 3
"""

ORDER_FACT_TABLE_SQL = f"""
WITH totals AS ({ORDER_TOTALS_SQL}),
subs AS ({ORDER_SUBTOTALS_SQL}),
inv AS (SELECT invoice.order_id AS order_id, count(*) AS n, sum(invoice.amount) AS amt
        FROM (SELECT DISTINCT ON (invoice.id) invoice FROM payment WHERE invoice IS NOT NULL) GROUP BY 1),
li AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT ON (id) * FROM order_item) GROUP BY 1),
fb AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT ON (id) * FROM feedback) GROUP BY 1)
SELECT o.id AS order_id, o.restaurant_id, o.member_id, o.ordered_at, o.order_type, coalesce(li.n, 0)::BIGINT AS lines,
       totals.total, subs.subtotal, coalesce(inv.n, 0)::BIGINT AS invoices, coalesce(inv.amt, 0)::DECIMAL(18,2) AS invoiced,
       o.delivery.vendor_id AS vendor_id, coalesce(fb.n, 0)::BIGINT AS feedback
FROM food_order o LEFT JOIN li ON li.order_id = o.id LEFT JOIN totals ON totals.order_id = o.id
LEFT JOIN subs ON subs.order_id = o.id LEFT JOIN inv ON inv.order_id = o.id LEFT JOIN fb ON fb.order_id = o.id
"""
