"""Payment reports: the monthly ledger, method summary and receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.money import MONEY, money
from mealgrid.functions.orders import distinct_payments, invoices, valued_lines
from mealgrid.operators.ranking import bucketed_positions
from mealgrid.sources.tables import Tables, table_query

PAYMENT_METHODS = (1, 2, 3, 4, 5)


def _period(t: Tables, year: int | None, month: int | None) -> DataFrame:
    """Distinct payments with paid_at in a year or month, filtered as a half-open
    timestamp range before deduplication so that the range reaches the Parquet scan."""
    if year is None:
        if month is not None:
            raise ValueError("a month needs a year")
        return distinct_payments(t)
    if month is not None and not 1 <= month <= 12:
        raise ValueError("month must be within 1-12")
    start = f"{year:04d}-{month or 1:02d}-01 00:00:00"
    if month is None:
        end = f"{year + 1:04d}-01-01 00:00:00"
    else:
        end = f"{year + (month == 12):04d}-{month % 12 + 1:02d}-01 00:00:00"
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return distinct_payments(t, (F.col("paid_at") >= lo) & (F.col("paid_at") < hi))


def _ledger_rows(t: Tables, year: int | None, month: int | None) -> DataFrame:
    """Only the ledger's columns, projected before deduplication so that the scan reads
    just the invoice id of the nested invoice."""
    cols = t.payment.select(
        "id", "payment_method_id", "paid_at", "ref_no", "amount", F.col("invoice.id").isNotNull().alias("has_invoice")
    )
    return _period(Tables.of(t.spark, payment=cols), year, month)


@table_query
def payment_ledger(t: Tables, year: int | None = None, month: int | None = None) -> DataFrame:
    """Every payment (orders and plans alike) with its position in its month, ordered by
    method, then time, then id.

    Positions are computed per (month, method, day) and shifted by the counts of earlier
    buckets, so a busy month is numbered by many tasks rather than one.
    """
    pays = _ledger_rows(t, year, month).select(
        F.year("paid_at").alias("year"),
        F.month("paid_at").alias("month"),
        F.col("id").alias("payment_id"),
        "payment_method_id",
        "paid_at",
        "ref_no",
        "amount",
        F.when(F.col("has_invoice"), "order").otherwise("other").alias("kind"),
    )
    numbered = bucketed_positions(
        pays,
        ["year", "month"],
        [F.col("payment_method_id"), F.to_date("paid_at")],
        [F.col("paid_at"), F.col("payment_id")],
    )
    return numbered.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "position",
        "payment_id",
        "payment_method_id",
        "paid_at",
        "ref_no",
        "amount",
        "kind",
    )


@table_query
def payment_method_summary(t: Tables, year: int | None = None, month: int | None = None) -> DataFrame:
    """Per month and method 1-5: payment count and amount (unused as zeros), a month total
    row over all methods, and the most used method (ties to the lowest id, 'N/A' if none)."""
    pays = _period(t, year, month).select(
        F.year("paid_at").alias("year"), F.month("paid_at").alias("month"), "payment_method_id", "amount"
    )
    per = pays.groupBy("year", "month", "payment_method_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    months = per.select("year", "month").distinct()
    methods = pays.sparkSession.createDataFrame([(m,) for m in PAYMENT_METHODS], "payment_method_id bigint")
    # Months with payments times five fixed methods: a small padded grid.
    grid = months.crossJoin(F.broadcast(methods))
    method_rows = grid.join(per, ["year", "month", "payment_method_id"], "left").select(
        "year",
        "month",
        F.lit("method").alias("level"),
        "payment_method_id",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce(money(F.col("amount")), F.lit(0).cast(MONEY)).alias("amount"),
        F.lit(None).cast("string").alias("top_method"),
    )
    top = (
        per.filter(F.col("payment_method_id").isin(*PAYMENT_METHODS))
        .groupBy("year", "month")
        .agg(F.min_by("payment_method_id", F.struct(-F.col("payments"), F.col("payment_method_id"))).alias("top"))
    )
    totals = (
        per.groupBy("year", "month")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
        .join(top, ["year", "month"], "left")
        .select(
            "year",
            "month",
            F.lit("total").alias("level"),
            F.lit(None).cast("bigint").alias("payment_method_id"),
            F.col("payments").cast("bigint"),
            money(F.col("amount")).alias("amount"),
            F.coalesce(F.col("top").cast("string"), F.lit("N/A")).alias("top_method"),
        )
    )
    return method_rows.unionByName(totals).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "level", "payment_method_id", "payments", "amount", "top_method"
    )


@table_query
def receipt_lines(t: Tables) -> DataFrame:
    """Per invoiced order line: restaurant, order type, times, payment and invoice ids,
    reference, product, quantity, line value and the invoice amount paid."""
    inv = invoices(t).select("invoice_id", "payment_id", "order_id", "invoiced_at", "ref_no", F.col("amount").alias("total_paid"))
    lines = valued_lines(t).select(
        F.col("id").alias("order_item_id"), "order_id", "product_id", "quantity", "line_value"
    )
    orders = t.food_order.select(F.col("id").alias("order_id"), "restaurant_id", "order_type", "ordered_at")
    products = t.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    rests = t.restaurant.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"))
    return (
        inv.join(orders, "order_id")
        .join(lines, "order_id")
        .join(products, "product_id")
        .join(rests, "restaurant_id")
        .select(
            "invoice_id",
            "order_item_id",
            "payment_id",
            "restaurant_name",
            "order_type",
            "ordered_at",
            "invoiced_at",
            "ref_no",
            "product_name",
            "quantity",
            money(F.col("line_value")).alias("line_value"),
            "total_paid",
        )
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

PAYMENT_LEDGER_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM payment)
SELECT year(paid_at)::INT AS year, month(paid_at)::INT AS month,
       row_number() OVER (PARTITION BY year(paid_at), month(paid_at)
                          ORDER BY payment_method_id, paid_at, id)::BIGINT AS position,
       id AS payment_id, payment_method_id, paid_at, ref_no, amount,
       CASE WHEN invoice IS NOT NULL THEN 'order' ELSE 'other' END AS kind
FROM p
"""

RECEIPT_LINES_SQL = """
WITH inv AS (SELECT DISTINCT ON (invoice.id) id AS payment_id, ref_no, invoice FROM payment WHERE invoice IS NOT NULL),
li AS (SELECT DISTINCT ON (id) * FROM order_item)
SELECT inv.invoice.id AS invoice_id, li.id AS order_item_id, inv.payment_id, r.name AS restaurant_name,
       o.order_type, o.ordered_at, inv.invoice.invoiced_at AS invoiced_at, inv.ref_no, p.name AS product_name,
       li.quantity, round(li.quantity * coalesce(li.unit_price, 0), 2)::DECIMAL(18,2) AS line_value,
       inv.invoice.amount AS total_paid
FROM inv JOIN food_order o ON o.id = inv.invoice.order_id
JOIN li ON li.order_id = o.id JOIN product p ON p.id = li.product_id JOIN restaurant r ON r.id = o.restaurant_id
"""

PAYMENT_METHOD_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM payment),
per AS (SELECT year(paid_at) AS year, month(paid_at) AS month, payment_method_id, count(*) AS n, sum(amount) AS amt
        FROM p GROUP BY 1, 2, 3),
months AS (SELECT DISTINCT year, month FROM per),
methods AS (SELECT unnest([1, 2, 3, 4, 5])::BIGINT AS payment_method_id),
top AS (SELECT year, month, arg_min(payment_method_id, (-n, payment_method_id)) AS top
        FROM per WHERE payment_method_id BETWEEN 1 AND 5 GROUP BY 1, 2)
SELECT m.year::INT AS year, m.month::INT AS month, 'method' AS level, k.payment_method_id,
       coalesce(per.n, 0)::BIGINT AS payments, coalesce(per.amt, 0)::DECIMAL(18,2) AS amount, NULL::VARCHAR AS top_method
FROM months m CROSS JOIN methods k
LEFT JOIN per ON per.year = m.year AND per.month = m.month AND per.payment_method_id = k.payment_method_id
UNION ALL
SELECT per.year::INT, per.month::INT, 'total', NULL::BIGINT, sum(per.n)::BIGINT, sum(per.amt)::DECIMAL(18,2),
       coalesce(any_value(top.top)::VARCHAR, 'N/A')
FROM per LEFT JOIN top ON top.year = per.year AND top.month = per.month
GROUP BY per.year, per.month
"""
