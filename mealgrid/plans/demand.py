"""What will be ordered: daily forecasts, products bought together, and recommended dishes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.functions.dates import timestamp_value
from mealgrid.functions.orders import by_order
from mealgrid.operators.partitions import spread
from mealgrid.operators.ranking import range_positions, top_k
from mealgrid.plans.menus import menu_price_snapshot
from mealgrid.session import materialize
from mealgrid.sources.tables import Tables, table_query

#: Weeks of orders that a forecast learns from.
WEEKS = 26
#: Orders that a restaurant must have had before its own weekday pattern counts as much as an even week.
PATTERN_ORDERS = 70.0


@table_query
def forecast_orders(t: Tables, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Expected orders per restaurant and day for ``days`` days from ``as_of``.

    The mean of the last ``WEEKS`` weeks, or of the time since a newer restaurant's first
    order (at least a week), is spread over the weekdays by the restaurant's own pattern.  The
    fewer its orders, the more that pattern is drawn to an even week, as it is mostly chance
    then.  A restaurant without recent orders gets 0.

    Orders are reduced to one row per restaurant in a single pass.
    """
    at = timestamp_value(as_of)
    start = F.to_date(at)
    past = t.food_order.filter(F.col("ordered_at") < at).select("restaurant_id", F.to_date("ordered_at").alias("day"))
    recent = F.col("day") >= F.date_sub(start, 7 * WEEKS)
    on = lambda weekday: F.count_if(recent & (F.weekday("day") == weekday)).alias(f"d{weekday}")
    seen = past.filter("restaurant_id IS NOT NULL").groupBy("restaurant_id").agg(
        F.count_if(recent).alias("orders"), F.min("day").alias("first"), *[on(d) for d in range(7)]
    )
    span = F.greatest(F.lit(7), F.least(F.lit(7 * WEEKS), F.date_diff(start, "first")))
    coming = F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day")
    rows = seen.select("restaurant_id", "orders", span.alias("span"), F.array(*[f"d{d}" for d in range(7)]).alias("by_weekday"), coming)
    own = F.get("by_weekday", F.weekday("day")) + PATTERN_ORDERS / 7
    expected = F.col("orders") / F.col("span") * 7 * own / (F.col("orders") + PATTERN_ORDERS)
    return rows.select("restaurant_id", "day", expected.alias("expected_orders"))


def baskets(t: Tables) -> DataFrame:
    """The distinct products of each order, partitioned by order."""
    lines = t.order_item.select("order_id", "product_id").filter("order_id IS NOT NULL AND product_id IS NOT NULL")
    return by_order(t, lines).dropDuplicates(["order_id", "product_id"])


@table_query
def products_bought_together(t: Tables) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (lift).

    The baskets are written once; their self-join on the order needs no more than the pairs
    that are reported, and these are counted before they are shuffled.
    """
    sold = materialize(baskets(t), "baskets")
    per_product = sold.groupBy("product_id").agg(F.count("*").alias("n"))
    total = sold.agg(F.count_distinct("order_id").cast("double").alias("total"))
    a, b = (sold.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    lift = F.col("baskets") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    # The total is a single row.
    return pairs.join(F.broadcast(total)).select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


#: The list of all dishes, beside one list for each restaurant.
EVERYWHERE = 0
#: Weight of a dish's orders, elsewhere and at restaurants that the member knows.
WEIGHT, KNOWN_WEIGHT = 2, 3


def _dish_lists(t: Tables, sold: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Dishes that can be ordered, ranked by orders: in all, and for each restaurant that has them."""
    menu = menu_price_snapshot(t, as_of).filter("orderable").select("restaurant_id", "product_id")
    popular = sold.groupBy("product_id").agg(F.count("*").alias("orders"))
    listed = menu.select(F.lit(False).alias("everywhere"), F.col("restaurant_id").alias("list"), "product_id").unionByName(
        menu.select(F.lit(True).alias("everywhere"), F.lit(EVERYWHERE).cast("bigint").alias("list"), "product_id").distinct()
    )
    counted = materialize(listed.join(popular, "product_id", "left").fillna(0, ["orders"]), "dishes")
    return materialize(range_positions(counted, [F.col("orders").desc(), F.col("product_id")], ["everywhere", "list"], name="place"), "lists")


@table_query
def recommend_dishes(t: Tables, as_of: dt.datetime | str, n: int = 10) -> DataFrame:
    """For each member with orders, the ``n`` dishes that they are likeliest to order next.

    Dishes that the member has ordered are left out.  Others count by the orders they had
    before ``as_of``, half as much again at a restaurant that the member has ordered from.

    Members never meet all dishes.  From each list that concerns a member (all dishes, and
    each known restaurant's) only the first ``n`` places that the member has not taken can
    matter.  These follow from the taken places alone: the i-th free place comes after i - 1
    free ones and all taken places that have fewer than i free ones before them.
    """
    orders = t.food_order.filter(F.col("ordered_at") < timestamp_value(as_of)).filter("member_id IS NOT NULL")
    orders = orders.select(F.col("id").alias("order_id"), "member_id", "restaurant_id")
    sold = materialize(baskets(t).join(orders, "order_id").select("member_id", "product_id"), "sold")
    lists = _dish_lists(t, sold, as_of)
    known = orders.filter("restaurant_id IS NOT NULL").select("member_id", F.lit(False).alias("everywhere"), F.col("restaurant_id").alias("list"))
    everyone = orders.select("member_id", F.lit(True).alias("everywhere"), F.lit(EVERYWHERE).cast("bigint").alias("list"))
    concerned = known.distinct().unionByName(everyone.distinct())

    key = ["member_id", "everywhere", "list"]
    taken = sold.distinct().join(lists.select("product_id", "everywhere", "list", "place"), "product_id")
    lines, dishes = t.rows_read("order_item"), lists.filter("everywhere").count()
    taken = spread(taken, key, lines and lines * lists.count() // max(dishes, 1))
    earlier = F.row_number().over(Window.partitionBy(*key).orderBy("place"))
    blocks = taken.withColumn("free_before", F.col("place") - earlier).filter(F.col("free_before") < n).groupBy(*key)
    # skipped[i] is how many taken places come before free place i + 1.
    skipped = blocks.agg(F.array(*[F.count_if(F.col("free_before") <= i) for i in range(n)]).alias("skipped"))
    free = concerned.join(skipped, key, "left").select(
        *key, F.posexplode(F.coalesce("skipped", F.array_repeat(F.lit(0).cast("bigint"), n))).alias("i", "before")
    )
    offered = free.withColumn("place", F.col("i") + 1 + F.col("before")).join(lists, ["everywhere", "list", "place"])
    score = F.max(F.col("orders") * F.when(F.col("everywhere"), WEIGHT).otherwise(KNOWN_WEIGHT)).alias("score")
    best = top_k(offered.groupBy("member_id", "product_id").agg(score), ["member_id"], [F.col("score").desc(), F.col("product_id")], n, "position")
    return best.select("member_id", "position", "product_id")


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT order_id, product_id FROM order_item WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
product_baskets AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1),
pair AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (a.n::DOUBLE * b.n) AS lift
FROM pair JOIN product_baskets a ON a.product_id = product_a JOIN product_baskets b ON b.product_id = product_b
"""
