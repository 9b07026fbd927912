"""Member reports: sign-up conversion to paid plans and per-member spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.money import money, ratio, zero_money
from mealgrid.functions.orders import distinct_payments, order_invoice_totals
from mealgrid.sources.tables import Tables, table_query



def subscription_payments(t: Tables) -> DataFrame:
    """Per subscription: its linked payments found in payment (replays once), summed."""
    pays = distinct_payments(t).select(F.col("id").alias("payment_id"), "amount")
    links = t.monthly_subscription.select(
        F.col("id").alias("subscription_id"), F.explode(F.array_distinct("payment_ids")).alias("payment_id")
    )
    return links.join(pays, "payment_id").groupBy("subscription_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid")
    )


def _monthly(t: Tables, year: int | None) -> DataFrame:
    members = t.members.select(
        F.col("id").alias("member_id"),
        F.year("created_at").alias("year"),
        F.month("created_at").alias("signup_month"),
    )
    if year is not None:
        members = members.filter(F.col("year") == year)
    signups = members.groupBy("year", F.col("signup_month").alias("month")).agg(F.count("*").alias("signups"))
    subs = t.monthly_subscription.select(
        F.col("id").alias("subscription_id"),
        "member_id",
        F.year("from_date").alias("year"),
        F.month("from_date").alias("month"),
    ).join(subscription_payments(t), "subscription_id")
    paid = subs.join(members, ["member_id", "year"]).filter(F.col("month") >= F.col("signup_month"))
    new = F.col("month") == F.col("signup_month")
    conv = paid.groupBy("year", "month").agg(
        F.count_distinct(F.when(new, F.col("member_id"))).alias("converted"),
        F.sum(F.when(new, F.col("paid"))).alias("new_revenue"),
        F.count_distinct(F.when(~new, F.col("member_id"))).alias("prepaid_members"),
        F.sum(F.when(~new, F.col("paid"))).alias("prepaid_revenue"),
    )
    # Twelve month rows for each sign-up year: a small generated grid.
    grid = signups.select("year").distinct().select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    out = grid.join(signups, ["year", "month"], "left").join(conv, ["year", "month"], "left")
    return out.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.coalesce("signups", F.lit(0)).cast("bigint").alias("signups"),
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
        F.coalesce(money(F.col("new_revenue")), zero_money()).alias("new_revenue"),
        F.coalesce("prepaid_members", F.lit(0)).cast("bigint").alias("prepaid_members"),
        F.coalesce(money(F.col("prepaid_revenue")), zero_money()).alias("prepaid_revenue"),
    ).withColumn("total_revenue", money(F.col("new_revenue") + F.col("prepaid_revenue")))


@table_query
def member_conversion(t: Tables, year: int | None = None) -> DataFrame:
    """Per sign-up year and each of its 12 months: sign-ups, members converted to a paid
    plan starting in their sign-up month, their payments, prepaid payments of members who
    joined earlier that year, and the conversion rate (0.00 with no sign-ups).

    Months are those of the subscription's from_date, not of the payment."""
    m = _monthly(t, year)
    return m.withColumn(
        "conversion", F.coalesce(ratio(F.col("converted"), F.col("signups"), 2), F.lit(0).cast("decimal(10,2)"))
    )


@table_query
def conversion_summary(t: Tables, year: int | None = None) -> DataFrame:
    """Per year: totals of the monthly conversion figures and the overall rate."""
    m = _monthly(t, year).groupBy("year").agg(
        F.sum("signups").alias("signups"),
        F.sum("converted").alias("converted"),
        F.sum("new_revenue").alias("new_revenue"),
        F.sum("prepaid_revenue").alias("prepaid_revenue"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return m.select(
        "year",
        F.col("signups").cast("bigint"),
        F.col("converted").cast("bigint"),
        money(F.col("new_revenue")).alias("new_revenue"),
        money(F.col("prepaid_revenue")).alias("prepaid_revenue"),
        money(F.col("total_revenue")).alias("total_revenue"),
        F.coalesce(ratio(F.col("converted"), F.col("signups"), 2), F.lit(0).cast("decimal(10,2)")).alias("conversion"),
    )


@table_query
def member_spend_summary(t: Tables) -> DataFrame:
    """Per member: orders, first and last order time, paid orders, order spend, plan spend
    and vouchers redeemed; members without activity show zeros."""
    orders = (
        t.food_order.select(F.col("id").alias("order_id"), "member_id", "ordered_at")
        .join(order_invoice_totals(t), "order_id", "left")
        .groupBy("member_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
            F.count("invoices").alias("paid_orders"),
            F.sum("invoiced").alias("order_spend"),
        )
    )
    pays = distinct_payments(t).select(F.col("id").alias("payment_id"), "amount")
    plan = (
        t.monthly_subscription.select("member_id", F.explode("payment_ids").alias("payment_id"))
        .distinct()
        .join(pays, "payment_id")
        .groupBy("member_id")
        .agg(F.sum("amount").alias("plan_spend"))
    )
    vouchers = (
        t.voucher.select(F.explode("grants").alias("g"))
        .filter(F.col("g.redeemed_invoice_id").isNotNull())
        .groupBy(F.col("g.member_id").alias("member_id"))
        .agg(F.count("*").alias("vouchers_redeemed"))
    )
    return (
        t.members.select(F.col("id").alias("member_id"))
        .join(orders, "member_id", "left")
        .join(plan, "member_id", "left")
        .join(vouchers, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            "first_order_at",
            "last_order_at",
            F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
            F.coalesce(money(F.col("order_spend")), zero_money()).alias("order_spend"),
            F.coalesce(money(F.col("plan_spend")), zero_money()).alias("plan_spend"),
            F.coalesce("vouchers_redeemed", F.lit(0)).cast("bigint").alias("vouchers_redeemed"),
        )
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

MEMBER_SPEND_SUMMARY_SQL = """
WITH inv AS (SELECT invoice.order_id AS order_id, sum(invoice.amount) AS amt
             FROM (SELECT DISTINCT ON (invoice.id) invoice FROM payment WHERE invoice IS NOT NULL) GROUP BY 1),
o AS (SELECT o.member_id, count(*) AS orders, min(ordered_at) AS f, max(ordered_at) AS l,
             count(inv.amt) AS paid, sum(inv.amt) AS spend
      FROM food_order o LEFT JOIN inv ON inv.order_id = o.id GROUP BY 1),
pays AS (SELECT DISTINCT ON (id) id, amount FROM payment),
plan AS (SELECT member_id, sum(p.amount) AS s FROM (
            SELECT DISTINCT s.member_id, pid FROM monthly_subscription s, unnest(s.payment_ids) u(pid)) x
         JOIN pays p ON p.id = x.pid GROUP BY 1),
vr AS (SELECT g.member_id, count(*) AS n FROM voucher v, unnest(v.grants) u(g)
       WHERE g.redeemed_invoice_id IS NOT NULL GROUP BY 1)
SELECT m.id AS member_id, coalesce(o.orders, 0)::BIGINT AS orders, o.f AS first_order_at, o.l AS last_order_at,
       coalesce(o.paid, 0)::BIGINT AS paid_orders, coalesce(o.spend, 0)::DECIMAL(18,2) AS order_spend,
       coalesce(plan.s, 0)::DECIMAL(18,2) AS plan_spend, coalesce(vr.n, 0)::BIGINT AS vouchers_redeemed
FROM members m LEFT JOIN o ON o.member_id = m.id LEFT JOIN plan ON plan.member_id = m.id
LEFT JOIN vr ON vr.member_id = m.id
"""

MONTHLY_CONVERSION_CTE = """pays AS (SELECT DISTINCT ON (id) id, amount FROM payment),
sp AS (SELECT s.id, s.member_id, year(s.from_date) AS year, month(s.from_date) AS month, sum(p.amount) AS paid
       FROM monthly_subscription s, unnest(list_distinct(s.payment_ids)) u(pid) JOIN pays p ON p.id = u.pid
       GROUP BY 1, 2, 3, 4),
m AS (SELECT id AS member_id, year(created_at) AS year, month(created_at) AS sm FROM members),
signups AS (SELECT year, sm AS month, count(*) AS n FROM m GROUP BY 1, 2),
conv AS (
    SELECT sp.year, sp.month,
           count(DISTINCT CASE WHEN sp.month = m.sm THEN sp.member_id END) AS converted,
           sum(CASE WHEN sp.month = m.sm THEN sp.paid END) AS new_revenue,
           count(DISTINCT CASE WHEN sp.month > m.sm THEN sp.member_id END) AS prepaid_members,
           sum(CASE WHEN sp.month > m.sm THEN sp.paid END) AS prepaid_revenue
    FROM sp JOIN m ON m.member_id = sp.member_id AND m.year = sp.year WHERE sp.month >= m.sm GROUP BY 1, 2
),
grid AS (SELECT y.year, g.month FROM (SELECT DISTINCT year FROM signups) y, range(1, 13) g(month)),
monthly AS (
    SELECT grid.year::INT AS year, grid.month::INT AS month, coalesce(s.n, 0)::BIGINT AS signups,
           coalesce(c.converted, 0)::BIGINT AS converted, coalesce(c.new_revenue, 0)::DECIMAL(18,2) AS new_revenue,
           coalesce(c.prepaid_members, 0)::BIGINT AS prepaid_members,
           coalesce(c.prepaid_revenue, 0)::DECIMAL(18,2) AS prepaid_revenue
    FROM grid LEFT JOIN signups s ON s.year = grid.year AND s.month = grid.month
    LEFT JOIN conv c ON c.year = grid.year AND c.month = grid.month
)"""

MEMBER_CONVERSION_SQL = f"""
WITH {MONTHLY_CONVERSION_CTE}
SELECT *, (new_revenue + prepaid_revenue)::DECIMAL(18,2) AS total_revenue,
       coalesce(round(converted * 100.0 / nullif(signups, 0), 2), 0)::DECIMAL(10,2) AS conversion
FROM monthly
"""

CONVERSION_SUMMARY_SQL = f"""
WITH {MONTHLY_CONVERSION_CTE}
SELECT year, sum(signups)::BIGINT AS signups, sum(converted)::BIGINT AS converted,
       sum(new_revenue)::DECIMAL(18,2) AS new_revenue, sum(prepaid_revenue)::DECIMAL(18,2) AS prepaid_revenue,
       sum(new_revenue + prepaid_revenue)::DECIMAL(18,2) AS total_revenue,
       coalesce(round(sum(converted) * 100.0 / nullif(sum(signups), 0), 2), 0)::DECIMAL(10,2) AS conversion
FROM monthly GROUP BY 1
"""
