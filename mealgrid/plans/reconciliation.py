"""Matching the money received with what it was for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.money import MONEY, zero_money
from mealgrid.functions.orders import distinct_payments
from mealgrid.plans.pricing import ORDER_TOTALS_SQL, order_totals
from mealgrid.sources.tables import Tables, table_query


def payment_purposes(t: Tables) -> DataFrame:
    """Each payment once, with what it paid for: kind 'order', 'plan' or 'unmatched', and its id.

    An invoice names the order.  A payment without one belongs to the first plan month that
    lists it.  Where that order or month doesn't exist, the payment stands for itself.
    """
    paid = distinct_payments(t.with_frames(payment=t.payment.select("id", "amount", "invoice")))
    paid = paid.select("id", "amount", F.col("invoice").isNotNull().alias("invoiced"), F.col("invoice.order_id").alias("order_id"))
    orders = t.food_order.select(F.col("id").alias("order_id"), F.lit(True).alias("known"))
    invoiced = paid.filter("invoiced").join(orders, "order_id", "left")
    for_orders = invoiced.select("id", "amount", F.when(F.col("known"), "order").alias("kind"), F.col("order_id").alias("purpose_id"))
    months = t.monthly_subscription.select(F.explode("payment_ids").alias("id"), F.col("id").alias("month_id"))
    first = months.groupBy("id").agg(F.min("month_id").alias("purpose_id"))
    listed = paid.filter("NOT invoiced").join(first, "id", "left")
    for_plans = listed.select("id", "amount", F.when(F.col("purpose_id").isNotNull(), "plan").alias("kind"), "purpose_id")
    return for_orders.unionByName(for_plans).select(
        F.col("id").alias("payment_id"),
        "amount",
        F.coalesce("kind", F.lit("unmatched")).alias("kind"),
        F.when(F.col("kind").isNull(), F.col("id")).otherwise(F.col("purpose_id")).alias("id"),
    )


@table_query
def reconcile_payments(t: Tables) -> DataFrame:
    """One row per order, plan month and unmatched payment: money expected, received and the
    difference, which is negative where too little was paid.

    An order is expected to bring its additive total, a plan month its plan's price (NULL for
    an unknown plan) and an unmatched payment nothing.  Charges and payments meet in a single
    aggregation on what they are for.
    """
    none = lambda kind: F.lit(None).cast(kind)
    charged = lambda kind, df, id_, expected: df.select(
        F.lit(kind).alias("kind"), F.col(id_).alias("id"), expected.cast(MONEY).alias("expected"), none("bigint").alias("payment_id"), none(MONEY).alias("amount")
    )
    prices = t.membership.select(F.col("id").alias("membership_id"), "price")
    months = t.monthly_subscription.select("id", "membership_id").join(prices, "membership_id", "left")
    received = payment_purposes(t)
    entries = (
        charged("order", order_totals(t), "order_id", F.greatest("total", zero_money()))
        .unionByName(charged("plan", months, "id", F.col("price")))
        .unionByName(received.withColumn("expected", F.when(F.col("kind") == "unmatched", zero_money())))
    )
    summed = entries.groupBy("kind", "id").agg(
        F.max("expected").alias("expected"),
        F.count("payment_id").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("received"),
    )
    return summed.withColumn("difference", (F.col("received") - F.col("expected")).cast(MONEY))


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

RECONCILE_PAYMENTS_SQL = f"""
WITH total AS ({ORDER_TOTALS_SQL}),
month AS (SELECT payment_id, min(id) AS month_id FROM (SELECT id, unnest(payment_ids) AS payment_id FROM monthly_subscription) GROUP BY 1),
paid AS (
    SELECT p.id, p.amount, o.id AS order_id, CASE WHEN p.invoice IS NULL THEN month.month_id END AS month_id
    FROM (SELECT DISTINCT ON (id) * FROM payment) p LEFT JOIN food_order o ON o.id = p.invoice.order_id LEFT JOIN month ON month.payment_id = p.id
),
charge AS (
    SELECT 'order' AS kind, order_id AS id, greatest(total, 0) AS expected FROM total
    UNION ALL SELECT 'plan', s.id, m.price FROM monthly_subscription s LEFT JOIN membership m ON m.id = s.membership_id
    UNION ALL SELECT 'unmatched', id, 0 FROM paid WHERE order_id IS NULL AND month_id IS NULL
)
SELECT c.kind, c.id, c.expected::DECIMAL(18,2) AS expected, count(p.id) AS payments, coalesce(sum(p.amount), 0)::DECIMAL(18,2) AS received,
       (coalesce(sum(p.amount), 0) - c.expected)::DECIMAL(18,2) AS difference
FROM charge c LEFT JOIN paid p
  ON c.kind = CASE WHEN p.order_id IS NOT NULL THEN 'order' WHEN p.month_id IS NOT NULL THEN 'plan' ELSE 'unmatched' END
 AND c.id = coalesce(p.order_id, p.month_id, p.id)
GROUP BY c.kind, c.id, c.expected
"""
