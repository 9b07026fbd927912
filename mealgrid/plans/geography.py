"""Location and courier reports: vendors by year, states and cities by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.functions.members import member_locations
from mealgrid.functions.money import MONEY, money
from mealgrid.functions.orders import order_invoice_totals
from mealgrid.sources.tables import Tables, table_query


def _deliveries(t: Tables) -> DataFrame:
    return t.food_order.filter(F.col("delivery").isNotNull()).select(
        F.col("id").alias("order_id"),
        F.col("delivery.vendor_id").alias("vendor_id"),
        F.year("delivery.ordered_at").alias("year"),
    )


@table_query
def vendor_performance(t: Tables, year: int | None = None) -> DataFrame:
    """Per delivery vendor and year, idle vendors as zeros: deliveries and invoiced amount.

    Years are those with at least one delivery; uninvoiced deliveries add 0.00; deliveries
    naming unknown vendors are ignored.  The vendor list is a constant-size lookup.
    """
    d = _deliveries(t)
    if year is not None:
        d = d.filter(F.col("year") == year)
    inv = order_invoice_totals(t).select("order_id", "invoiced")
    per = (
        d.join(inv, "order_id", "left")
        .groupBy("vendor_id", "year")
        .agg(F.count("*").alias("deliveries"), F.sum(F.coalesce("invoiced", F.lit(0))).alias("revenue"))
    )
    years = d.select("year").distinct()
    vendors = t.delivery_vendor.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    # Both sides are tiny: a constant vendor list and the distinct delivery years.
    grid = F.broadcast(vendors).crossJoin(years)
    return grid.join(per, ["vendor_id", "year"], "left").select(
        "vendor_id",
        "vendor_name",
        F.col("year").cast("int"),
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce(money(F.col("revenue")), F.lit(0).cast(MONEY)).alias("revenue"),
    )


@table_query
def vendor_leaders(t: Tables, year: int | None = None) -> DataFrame:
    """Per year, the top vendor by delivery count ('volume') and by revenue.

    Ties go to the alphabetically first vendor name, then the lowest id.
    """
    perf = vendor_performance(t, year)
    metrics = perf.select(
        "year",
        "vendor_id",
        "vendor_name",
        F.explode(
            F.array(
                F.struct(F.lit("volume").alias("metric"), F.col("deliveries").cast("decimal(20,2)").alias("value")),
                F.struct(F.lit("revenue").alias("metric"), F.col("revenue").cast("decimal(20,2)").alias("value")),
            )
        ).alias("m"),
    ).select("year", "vendor_id", "vendor_name", "m.metric", "m.value")
    w = Window.partitionBy("year", "metric").orderBy(
        F.col("value").desc(), F.col("vendor_name").asc_nulls_last(), F.col("vendor_id")
    )
    return (
        metrics.withColumn("r", F.row_number().over(w))
        .filter("r = 1")
        .select("year", "metric", "vendor_id", "vendor_name", "value")
    )


def _monthly_location_orders(t: Tables) -> DataFrame:
    """Orders and revenue per (year, month, state, city).

    Orders are pre-aggregated per (member, month) before meeting member locations, so a
    hot member costs one partial aggregate rather than a skewed join.
    """
    orders = t.food_order.select(
        F.col("id").alias("order_id"),
        "member_id",
        F.year("ordered_at").alias("year"),
        F.month("ordered_at").alias("month"),
    ).join(order_invoice_totals(t).select("order_id", "invoiced"), "order_id", "left")
    per_member = orders.groupBy("member_id", "year", "month").agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("invoiced", F.lit(0))).alias("revenue")
    )
    return (
        per_member.join(member_locations(t), "member_id")
        .groupBy("year", "month", "state", "city")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def _ranked_states(cities: DataFrame, k: int) -> DataFrame:
    states = cities.groupBy("year", "month", "state").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    top = Window.partitionBy("year", "month").orderBy(F.col("orders").desc(), F.col("state").asc_nulls_first())
    bottom = Window.partitionBy("year", "month").orderBy(F.col("orders").asc(), F.col("state").asc_nulls_first())
    ranked = states.select(
        "*", F.row_number().over(top).alias("top_rank"), F.row_number().over(bottom).alias("bottom_rank")
    )
    tops = ranked.filter(F.col("top_rank") <= k).select("*", F.lit("top").alias("list"), F.col("top_rank").alias("rank"))
    bottoms = ranked.filter(F.col("bottom_rank") <= k).select(
        "*", F.lit("bottom").alias("list"), F.col("bottom_rank").alias("rank")
    )
    return tops.unionByName(bottoms).drop("top_rank", "bottom_rank")


@table_query
def state_ranking(t: Tables, year: int | None = None, month: int | None = None, k: int = 3) -> DataFrame:
    """Per calendar month, the top and bottom ``k`` states by order count.

    Location is the member's lowest-id address as stored; ties go to the state name.
    """
    cities = _monthly_location_orders(t)
    if year is not None:
        cities = cities.filter(F.col("year") == year)
    if month is not None:
        cities = cities.filter(F.col("month") == month)
    ranked = _ranked_states(cities, k)
    return ranked.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "list",
        F.col("rank").cast("int"),
        "state",
        F.col("orders").cast("bigint"),
        money(F.col("revenue")).alias("revenue"),
        money(F.try_divide(F.col("revenue").cast("decimal(38,10)"), F.col("orders"))).alias("avg_order_value"),
    )


@table_query
def state_city_breakdown(t: Tables, year: int | None = None, month: int | None = None, k: int = 3) -> DataFrame:
    """Per month, orders and revenue of every city of that month's top or bottom states."""
    cities = _monthly_location_orders(t)
    if year is not None:
        cities = cities.filter(F.col("year") == year)
    if month is not None:
        cities = cities.filter(F.col("month") == month)
    chosen = _ranked_states(cities, k).select("year", "month", "state").distinct()
    return cities.join(chosen, ["year", "month", "state"], "left_semi").select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "state",
        "city",
        F.col("orders").cast("bigint"),
        money(F.col("revenue")).alias("revenue"),
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

VENDOR_PERFORMANCE_SQL = """
WITH inv AS (
    SELECT invoice.order_id AS order_id, sum(invoice.amount) AS amt
    FROM (SELECT DISTINCT ON (invoice.id) invoice FROM payment WHERE invoice IS NOT NULL) GROUP BY 1
),
d AS (
    SELECT o.id, o.delivery.vendor_id AS vendor_id, year(o.delivery.ordered_at) AS year, coalesce(inv.amt, 0) AS amt
    FROM food_order o LEFT JOIN inv ON inv.order_id = o.id WHERE o.delivery IS NOT NULL
),
per AS (SELECT vendor_id, year, count(*) AS n, sum(amt) AS rev FROM d GROUP BY 1, 2)
SELECT v.id AS vendor_id, v.name AS vendor_name, y.year::INT AS year,
       coalesce(per.n, 0)::BIGINT AS deliveries, coalesce(per.rev, 0)::DECIMAL(18,2) AS revenue
FROM delivery_vendor v CROSS JOIN (SELECT DISTINCT year FROM d) y
LEFT JOIN per ON per.vendor_id = v.id AND per.year = y.year
"""

LOCATION_ORDERS_CTE = """inv AS (
    SELECT invoice.order_id AS order_id, sum(invoice.amount) AS amt
    FROM (SELECT DISTINCT ON (invoice.id) invoice FROM payment WHERE invoice IS NOT NULL) GROUP BY 1
),
loc AS (SELECT id AS member_id, list_sort(addresses, 'ASC')[1] AS a FROM members WHERE len(addresses) > 0),
city AS (
    SELECT year(o.ordered_at) AS year, month(o.ordered_at) AS month, loc.a.state AS state, loc.a.city AS city,
           count(*) AS orders, sum(coalesce(inv.amt, 0)) AS revenue
    FROM food_order o JOIN loc ON loc.member_id = o.member_id LEFT JOIN inv ON inv.order_id = o.id
    GROUP BY 1, 2, 3, 4
),
st AS (SELECT year, month, state, sum(orders) AS orders, sum(revenue) AS revenue FROM city GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY orders DESC, state ASC NULLS FIRST) AS top_rank,
              row_number() OVER (PARTITION BY year, month ORDER BY orders ASC, state ASC NULLS FIRST) AS bottom_rank
    FROM st
)"""

STATE_RANKING_SQL = f"""
WITH {LOCATION_ORDERS_CTE}
SELECT year::INT AS year, month::INT AS month, 'top' AS list, top_rank::INT AS rank, state, orders::BIGINT AS orders,
       revenue::DECIMAL(18,2) AS revenue, round(revenue / orders, 2)::DECIMAL(18,2) AS avg_order_value
FROM ranked WHERE top_rank <= 3
UNION ALL
SELECT year::INT, month::INT, 'bottom', bottom_rank::INT, state, orders::BIGINT, revenue::DECIMAL(18,2),
       round(revenue / orders, 2)::DECIMAL(18,2)
FROM ranked WHERE bottom_rank <= 3
"""

STATE_CITY_BREAKDOWN_SQL = f"""
WITH {LOCATION_ORDERS_CTE}
SELECT c.year::INT AS year, c.month::INT AS month, c.state, c.city, c.orders::BIGINT AS orders,
       c.revenue::DECIMAL(18,2) AS revenue
FROM city c
WHERE EXISTS (SELECT 1 FROM ranked r WHERE r.year = c.year AND r.month = c.month AND r.state IS NOT DISTINCT FROM c.state
              AND (r.top_rank <= 3 OR r.bottom_rank <= 3))
"""

VENDOR_LEADERS_SQL = f"""
WITH perf AS ({VENDOR_PERFORMANCE_SQL}),
m AS (
    SELECT year, 'volume' AS metric, vendor_id, vendor_name, deliveries::DECIMAL(20,2) AS value FROM perf
    UNION ALL SELECT year, 'revenue', vendor_id, vendor_name, revenue::DECIMAL(20,2) FROM perf
)
SELECT year, metric, vendor_id, vendor_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY year, metric ORDER BY value DESC, vendor_name ASC NULLS LAST, vendor_id) AS r
    FROM m
) WHERE r = 1
"""
