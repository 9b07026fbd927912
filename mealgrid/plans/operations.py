"""Restaurant operations reports: trading hours, courier lead times and stale prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.money import MONEY, money
from mealgrid.plans.pricing import PRODUCT_BASE_PRICES_SQL, product_base_prices
from mealgrid.sources.tables import Tables, table_query


def is_open(minute: Column, opening: Column, closing: Column) -> Column:
    """Whether a minute of the day falls in [opening, closing); a closing at or before
    the opening, or past 1440, means the restaurant closes after midnight."""
    wraps = (closing <= opening) | (closing > 1440)
    close_mod = F.when(closing > 1440, closing - 1440).otherwise(closing)
    return F.when(wraps, (minute >= opening) | (minute < close_mod)).otherwise((minute >= opening) & (minute < closing))


@table_query
def orders_outside_hours(t: Tables) -> DataFrame:
    """Orders placed while their restaurant was closed: outside its opening hours (which
    may run past midnight) or while it is marked temporarily closed.

    The restaurant table is one row per restaurant, joined to orders on its id; the
    check is row-local."""
    rest = t.restaurant.select(
        F.col("id").alias("restaurant_id"), "opening_minute", "closing_minute", "is_temporarily_closed"
    )
    orders = t.food_order.select(F.col("id").alias("order_id"), "restaurant_id", "ordered_at").withColumn(
        "minute_of_day", F.hour("ordered_at") * 60 + F.minute("ordered_at")
    )
    joined = orders.join(rest, "restaurant_id")
    reason = F.when(~is_open(F.col("minute_of_day"), F.col("opening_minute"), F.col("closing_minute")), "outside_hours").when(
        F.col("is_temporarily_closed"), "temporarily_closed"
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "order_id", "restaurant_id", "ordered_at", "minute_of_day", "opening_minute", "closing_minute", "reason"
    )


@table_query
def delivery_lead_times(t: Tables) -> DataFrame:
    """Per delivery vendor and month of dispatch: deliveries, mean minutes from order to
    dispatch and from dispatch to the estimated arrival, and the longest wait."""
    d = t.food_order.filter(F.col("delivery").isNotNull()).select(
        F.col("delivery.vendor_id").alias("vendor_id"),
        F.year("delivery.ordered_at").cast("int").alias("year"),
        F.month("delivery.ordered_at").cast("int").alias("month"),
        F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("delivery.ordered_at")).alias("to_dispatch"),
        F.timestamp_diff("MICROSECOND", F.col("delivery.ordered_at"), F.col("delivery.estimated_arrive_at")).alias("to_arrival"),
    )
    return d.groupBy("vendor_id", "year", "month").agg(
        F.count("*").alias("deliveries"),
        F.round(F.avg("to_dispatch") / 60e6, 2).alias("avg_minutes_to_dispatch"),
        F.round(F.avg("to_arrival") / 60e6, 2).alias("avg_minutes_to_arrival"),
        F.round(F.max(F.col("to_dispatch") + F.col("to_arrival")) / 60e6, 2).alias("max_minutes_total"),
    )


@table_query
def stale_price_lines(t: Tables) -> DataFrame:
    """Per restaurant and order month: priced lines, lines whose stored unit price differs
    from the base price valid at order time, and the summed value difference
    (stored minus base, times quantity)."""
    base = product_base_prices(t).filter(F.col("status") == "priced").select("order_item_id", "base_price", "at")
    lines = (
        t.order_item.select(F.col("id").alias("order_item_id"), "order_id", "quantity", "unit_price")
        .filter(F.col("unit_price").isNotNull())
        .dropDuplicates(["order_item_id"])
    )
    orders = t.food_order.select(F.col("id").alias("order_id"), "restaurant_id")
    j = lines.join(base, "order_item_id").join(orders, "order_id")
    stale = F.col("unit_price") != F.col("base_price")
    return j.groupBy("restaurant_id", F.year("at").cast("int").alias("year"), F.month("at").cast("int").alias("month")).agg(
        F.count("*").alias("priced_lines"),
        F.count_if(stale).alias("stale_lines"),
        F.coalesce(
            money(F.sum(F.when(stale, (F.col("unit_price") - F.col("base_price")) * F.col("quantity")))), F.lit(0).cast(MONEY)
        ).alias("stale_value"),
    )


@table_query
def customer_retention(t: Tables) -> DataFrame:
    """Per restaurant and order month: ordering customers, those ordering there for the
    first time, returning ones, and those with two or more orders that month.

    Orders are reduced to (restaurant, member, month) first; the first month per
    (restaurant, member) joins back on both keys, so a hot restaurant spreads over its
    members."""
    per = t.food_order.groupBy(
        "restaurant_id", "member_id", F.date_trunc("month", "ordered_at").cast("timestamp_ntz").alias("month_start")
    ).agg(F.count("*").alias("orders"))
    first = per.groupBy("restaurant_id", "member_id").agg(F.min("month_start").alias("first_month"))
    j = per.join(first, ["restaurant_id", "member_id"])
    return j.groupBy(
        "restaurant_id", F.year("month_start").cast("int").alias("year"), F.month("month_start").cast("int").alias("month")
    ).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("month_start") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("month_start") > F.col("first_month")).alias("returning_customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

ORDERS_OUTSIDE_HOURS_SQL = """
WITH x AS (
    SELECT o.id AS order_id, o.restaurant_id, o.ordered_at, hour(o.ordered_at) * 60 + minute(o.ordered_at) AS minute_of_day,
           r.opening_minute, r.closing_minute, r.is_temporarily_closed
    FROM food_order o JOIN restaurant r ON r.id = o.restaurant_id
),
y AS (
    SELECT *, CASE WHEN closing_minute <= opening_minute OR closing_minute > 1440
                   THEN minute_of_day >= opening_minute
                        OR minute_of_day < CASE WHEN closing_minute > 1440 THEN closing_minute - 1440 ELSE closing_minute END
                   ELSE minute_of_day >= opening_minute AND minute_of_day < closing_minute END AS open
    FROM x
)
SELECT order_id, restaurant_id, ordered_at, minute_of_day, opening_minute, closing_minute,
       CASE WHEN NOT open THEN 'outside_hours' ELSE 'temporarily_closed' END AS reason
FROM y WHERE NOT open OR is_temporarily_closed
"""

DELIVERY_LEAD_TIMES_SQL = """
SELECT delivery.vendor_id AS vendor_id, year(delivery.ordered_at)::INT AS year, month(delivery.ordered_at)::INT AS month,
       count(*)::BIGINT AS deliveries,
       round(avg(epoch(delivery.ordered_at) - epoch(ordered_at)) / 60, 2) AS avg_minutes_to_dispatch,
       round(avg(epoch(delivery.estimated_arrive_at) - epoch(delivery.ordered_at)) / 60, 2) AS avg_minutes_to_arrival,
       round(max(epoch(delivery.estimated_arrive_at) - epoch(ordered_at)) / 60, 2) AS max_minutes_total
FROM food_order WHERE delivery IS NOT NULL GROUP BY 1, 2, 3
"""

STALE_PRICE_LINES_SQL = f"""
WITH base AS ({PRODUCT_BASE_PRICES_SQL}),
li AS (SELECT DISTINCT ON (id) id, order_id, quantity, unit_price FROM order_item WHERE unit_price IS NOT NULL)
SELECT o.restaurant_id, year(b."at")::INT AS year, month(b."at")::INT AS month, count(*)::BIGINT AS priced_lines,
       count(*) FILTER (WHERE li.unit_price <> b.base_price)::BIGINT AS stale_lines,
       coalesce(sum(CASE WHEN li.unit_price <> b.base_price THEN (li.unit_price - b.base_price) * li.quantity END), 0)::DECIMAL(18,2)
           AS stale_value
FROM li JOIN base b ON b.order_item_id = li.id AND b.status = 'priced' JOIN food_order o ON o.id = li.order_id
GROUP BY 1, 2, 3
"""

CUSTOMER_RETENTION_SQL = """
WITH per AS (SELECT restaurant_id, member_id, date_trunc('month', ordered_at) AS m, count(*) AS n FROM food_order GROUP BY 1, 2, 3),
f AS (SELECT restaurant_id, member_id, min(m) AS fm FROM per GROUP BY 1, 2)
SELECT per.restaurant_id, year(per.m)::INT AS year, month(per.m)::INT AS month, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE per.m = f.fm)::BIGINT AS new_customers,
       count(*) FILTER (WHERE per.m > f.fm)::BIGINT AS returning_customers,
       count(*) FILTER (WHERE per.n >= 2)::BIGINT AS repeat_customers
FROM per JOIN f USING (restaurant_id, member_id) GROUP BY 1, 2, 3
"""
