"""Settling orders that were never paid: which can be, for how much, and where they go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.money import MONEY
from mealgrid.functions.orders import distinct_lines, invoices
from mealgrid.plans import pricing
from mealgrid.session import materialize
from mealgrid.sources.tables import Tables, table_query

#: Why an order can't be paid; one with a negative total has no code.
RULES = {-20402: "order_without_items", -20003: "unknown_product", -20002: "product_not_on_menu"}
DELIVERY_MINUTES = 45


def broken_rule(code: Column) -> Column:
    rule = F.lit("negative_total")
    for number, name in RULES.items():
        rule = F.when(code == number, name).otherwise(rule)
    return rule


def _line_checks(t: Tables, orders: DataFrame) -> DataFrame:
    """Per order with lines: whether all its products exist and are on its restaurant's menu."""
    products = t.product.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    menus = t.restaurant.select(F.col("id").alias("restaurant_id"), F.explode(F.array_distinct("menu.product_id")).alias("product_id"))
    # An order may repeat a product, and many orders of a restaurant share one.
    sold = distinct_lines(t).select("order_id", "product_id").join(orders.select("order_id", "restaurant_id"), "order_id")
    judged = sold.join(products, "product_id", "left").join(menus.withColumn("listed", F.lit(True)), ["restaurant_id", "product_id"], "left")
    return judged.groupBy("order_id").agg(
        F.bool_and(F.col("known").isNotNull()).alias("all_known"), F.bool_and(F.col("listed").isNotNull()).alias("all_listed")
    )


def _open_tables(t: Tables) -> Tables:
    """The tables narrowed to orders without an invoice, and their lines.

    Both are written down, as every check and total reads them: found anew for each, they would
    bring all orders and payments into the same tasks several times over.
    """
    paid = invoices(t).select(F.col("order_id").alias("id"))
    orders = materialize(t.food_order.join(paid, "id", "left_anti"), "open_orders")
    lines = t.order_item.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    return t.with_frames(food_order=orders, order_item=materialize(lines, "open_lines"))


@table_query
def settle_open_orders(t: Tables, paid_at: str) -> DataFrame:
    """One row per order without an invoice: 'rejected' with a code, 'paid' or 'dispatched'.

    An order is paid its additive total.  It is then dispatched to its member's address with
    the lowest id, unless it is picked up, is on its way already or has no address to go to.
    """
    open_ = _open_tables(t)
    facts = open_.food_order.select(F.col("id").alias("order_id"), "member_id", "restaurant_id", "order_type", F.col("delivery").isNull().alias("waiting"))
    homes = t.members.select(F.col("id").alias("member_id"), F.array_min("addresses.address_id").alias("home"))
    joined = (
        facts.join(_line_checks(open_, facts), "order_id", "left")
        .join(pricing.order_totals(open_).select("order_id", "total"), "order_id")
        .join(homes, "member_id", "left")
    )
    code = F.when(F.col("all_known").isNull(), -20402).when(~F.col("all_known"), -20003).when(~F.col("all_listed"), -20002)
    judged = joined.withColumn("code", code).withColumn("payable", F.col("code").isNull() & (F.col("total") >= 0))
    sent = F.col("payable") & ~F.col("order_type").eqNullSafe(2) & F.col("waiting") & F.col("home").isNotNull()
    due = F.lit(paid_at).cast("timestamp_ntz") + F.make_dt_interval(mins=F.lit(DELIVERY_MINUTES))
    return judged.select(
        "order_id",
        F.when(sent, "dispatched").when(F.col("payable"), "paid").otherwise("rejected").alias("outcome"),
        "code",
        F.when(F.col("payable"), F.col("total")).cast(MONEY).alias("amount"),
        F.when(sent, F.col("home")).alias("address_id"),
        F.when(sent, due).alias("due_at"),
    )


SETTLE_OPEN_ORDERS_SQL = f"""
WITH total AS ({pricing.ORDER_TOTALS_SQL}),
sold AS (
    SELECT i.order_id, bool_and(i.product_id IN (SELECT id FROM product)) AS known,
           bool_and(coalesce(list_contains(list_transform(r.menu, lambda m: m.product_id), i.product_id), false)) AS listed
    FROM order_item i JOIN food_order o ON o.id = i.order_id LEFT JOIN restaurant r ON r.id = o.restaurant_id GROUP BY 1
),
judged AS (
    SELECT o.*, total.total, list_min(list_transform(m.addresses, lambda a: a.address_id)) AS home,
           CASE WHEN sold.order_id IS NULL THEN -20402 WHEN NOT known THEN -20003 WHEN NOT listed THEN -20002 END AS code
    FROM food_order o JOIN total ON total.order_id = o.id LEFT JOIN sold ON sold.order_id = o.id LEFT JOIN members m ON m.id = o.member_id
    WHERE o.id NOT IN (SELECT invoice.order_id FROM payment WHERE invoice.order_id IS NOT NULL)
),
decided AS (
    SELECT *, CASE WHEN code IS NOT NULL OR total < 0 THEN 'rejected'
                   WHEN order_type IS DISTINCT FROM 2 AND delivery IS NULL AND home IS NOT NULL THEN 'dispatched' ELSE 'paid' END AS outcome
    FROM judged
)
SELECT id AS order_id, outcome, code, CASE WHEN outcome <> 'rejected' THEN total END AS amount,
       CASE WHEN outcome = 'dispatched' THEN home END AS address_id,
       CASE WHEN outcome = 'dispatched' THEN TIMESTAMP '{{paid_at}}' + INTERVAL 45 MINUTE END AS due_at
FROM decided
"""
