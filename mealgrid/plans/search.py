"""Searches of what is on offer: restaurants by rating, meals by price, and current deals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.dates import timestamp_value
from mealgrid.functions.money import MONEY, exact_avg, zero_money
from mealgrid.functions.orders import distinct_feedback, floor_round, fold_adjustments
from mealgrid.operators.ranking import range_positions
from mealgrid.plans.menus import MENU_PRICE_SNAPSHOT_SQL, menu_price_snapshot
from mealgrid.plans.pricing import feature_prices_at, product_offers_at
from mealgrid.session import materialize
from mealgrid.sources.tables import Tables, table_query

PLACE = ["state", "city", "category"]


def _searchable(c: str) -> Column:
    """Text as searches compare it: without outer spaces, in lower case, NULL if empty."""
    text = F.lower(F.trim(F.col(c)))
    return F.when(text != "", text)


def _places(t: Tables) -> DataFrame:
    """Where each restaurant is; those without a state or city can't be searched for."""
    places = t.restaurant.select(
        F.col("id").alias("restaurant_id"), _searchable("address.state").alias("state"), _searchable("address.city").alias("city")
    )
    return places.filter("state IS NOT NULL AND city IS NOT NULL")


def _categories(t: Tables, at: Column) -> DataFrame:
    """The distinct names of the categories that each product is in at a time."""
    links = t.product.select(F.col("id").alias("product_id"), F.explode("categories").alias("c"))
    current = links.filter(F.col("c.thru_date").isNull() | (F.col("c.thru_date") > at))
    return current.select("product_id", _searchable("c.name").alias("category")).filter("category IS NOT NULL").distinct()


def _ratings(t: Tables) -> DataFrame:
    """Mean rating per restaurant.  Feedback meets its order before it is averaged, so a
    restaurant with very many orders is summed up in many tasks."""
    rated = distinct_feedback(t.with_frames(feedback=t.feedback.select("id", "order_id", "rating").filter("rating BETWEEN 1 AND 10")))
    orders = t.food_order.select(F.col("id").alias("order_id"), "restaurant_id")
    return rated.join(orders, "order_id").groupBy("restaurant_id").agg(exact_avg(F.col("rating")).alias("rating"))


def _placed(found: DataFrame, order: list[Column | str]) -> DataFrame:
    """Number the results of each search; a big city's are sorted in many tasks."""
    numbered = range_positions(materialize(found, "found"), order, PLACE)
    return numbered.withColumn("position", F.col("position").cast("int"))


@table_query
def find_restaurants(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Restaurants per state, city and food category, best rated first and unrated ones last.

    ``dishes`` counts the products of the category that the restaurant's menu has available
    at ``as_of``.  Restaurants that are temporarily closed are left out.
    """
    at = timestamp_value(as_of)
    entries = t.restaurant.filter(~F.col("is_temporarily_closed")).select(F.col("id").alias("restaurant_id"), F.explode("menu").alias("m"))
    available = ~F.col("m.is_unavailable") & (F.col("m.from_date") <= at) & (F.col("m.thru_date").isNull() | (F.col("m.thru_date") > at))
    dishes = entries.filter(available).select("restaurant_id", F.col("m.product_id").alias("product_id")).distinct()
    counted = dishes.join(_categories(t, at), "product_id").groupBy("restaurant_id", "category").agg(F.count("*").alias("dishes"))
    found = counted.join(_places(t), "restaurant_id").join(_ratings(t), "restaurant_id", "left")
    found = found.select(*PLACE, "restaurant_id", "dishes", "rating")
    return _placed(found, [F.col("rating").desc_nulls_last(), F.col("restaurant_id")])


def _orderable(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    return menu_price_snapshot(t, as_of).filter("orderable").select("restaurant_id", "product_id", "base_price")


def compulsory_addons(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Per product with compulsory add-ons: the least that they cost at a time.

    A group asks for ``min`` features, so its cheapest ones count, or all if it has fewer.
    """
    groups = t.product.select(F.col("id").alias("product_id"), F.posexplode("feature_groups").alias("place", "g")).filter("g.min > 0")
    features = groups.select("product_id", "place", F.col("g.min").alias("needed"), F.explode("g.features.feature_id").alias("product_feature_id"))
    priced = features.join(feature_prices_at(t, as_of), "product_feature_id", "left")
    prices = F.array_sort(F.collect_list(F.coalesce("feature_price", zero_money())))
    cheapest = priced.groupBy("product_id", "place", "needed").agg(prices.alias("prices"))
    cost = F.aggregate(F.slice("prices", F.lit(1), F.col("needed")), F.lit(0).cast("decimal(28,2)"), lambda s, p: (s + p).cast("decimal(28,2)"))
    return cheapest.groupBy("product_id").agg(F.sum(cost).alias("addons"))


@table_query
def find_budget_meals(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Dishes per state, city and food category, cheapest first.

    ``meal_price`` is what a dish costs at least: its base price and its compulsory add-ons.
    """
    priced = _orderable(t, as_of).join(compulsory_addons(t, as_of), "product_id", "left")
    price = (F.col("base_price") + F.coalesce("addons", F.lit(0))).cast(MONEY)
    meals = priced.select("restaurant_id", "product_id", "base_price", price.alias("meal_price"))
    found = meals.join(_categories(t, timestamp_value(as_of)), "product_id").join(_places(t), "restaurant_id")
    return _placed(found.select(*PLACE, "restaurant_id", "product_id", "base_price", "meal_price"), ["meal_price", "restaurant_id", "product_id"])


@table_query
def menu_deals(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Menu items that cost less than their base price at ``as_of``.

    ``deal_price`` is for one portion and a member without a plan, after all discounts and
    surcharges on the product in rule order.  Products without an offer never meet a menu.
    """
    offers = product_offers_at(t, as_of).groupBy("product_id").agg(F.collect_list("offer").alias("offers"))
    items = _orderable(t, as_of).join(offers, "product_id")
    fitting = F.filter("offers", lambda o: o["restaurant_id"].isNull() | (o["restaurant_id"] == F.col("restaurant_id")))
    deals = items.withColumn("deal_price", floor_round(fold_adjustments(F.col("base_price"), fitting))).filter("deal_price < base_price")
    names = t.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    saving = (F.col("base_price") - F.col("deal_price")).cast(MONEY).alias("saving")
    return deals.join(names, "product_id").select("restaurant_id", "product_id", "product_name", "base_price", "deal_price", saving)


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

_SEARCH_CTES = """place AS (
    SELECT id AS restaurant_id, lower(trim(address.state, ' ')) AS state, lower(trim(address.city, ' ')) AS city FROM restaurant
    WHERE trim(address.state, ' ') <> '' AND trim(address.city, ' ') <> ''
),
category AS (
    SELECT DISTINCT p.id AS product_id, lower(trim(c.name, ' ')) AS category FROM product p, unnest(p.categories) u(c)
    WHERE trim(c.name, ' ') <> '' AND (c.thru_date IS NULL OR c.thru_date > TIMESTAMP '{as_of}')
)"""

FIND_RESTAURANTS_SQL = f"""
WITH {_SEARCH_CTES},
dish AS (
    SELECT DISTINCT r.id AS restaurant_id, m.product_id FROM restaurant r, unnest(r.menu) u(m)
    WHERE NOT r.is_temporarily_closed AND NOT m.is_unavailable AND m.from_date <= TIMESTAMP '{{as_of}}'
      AND (m.thru_date IS NULL OR m.thru_date > TIMESTAMP '{{as_of}}')
),
rating AS (
    SELECT o.restaurant_id, round(sum(f.rating)::DECIMAL(38,10) / count(*), 2)::DECIMAL(10,2) AS rating
    FROM (SELECT DISTINCT ON (id) * FROM feedback) f JOIN food_order o ON o.id = f.order_id WHERE f.rating BETWEEN 1 AND 10 GROUP BY 1
),
found AS (
    SELECT state, city, category, restaurant_id, count(*) AS dishes, any_value(rating) AS rating
    FROM dish JOIN category USING (product_id) JOIN place USING (restaurant_id) LEFT JOIN rating USING (restaurant_id) GROUP BY 1, 2, 3, 4
)
SELECT *, row_number() OVER (PARTITION BY state, city, category ORDER BY rating DESC NULLS LAST, restaurant_id)::INT AS position FROM found
"""

FIND_BUDGET_MEALS_SQL = f"""
WITH {_SEARCH_CTES},
menu AS ({MENU_PRICE_SNAPSHOT_SQL}),
feature_price AS (
    SELECT product_feature_id AS feature_id, arg_min(amount, (from_date, id)) AS price FROM price_component
    WHERE price_type = 1 AND amount IS NOT NULL AND product_feature_id IS NOT NULL AND from_date <= TIMESTAMP '{{as_of}}'
      AND (thru_date IS NULL OR TIMESTAMP '{{as_of}}' < thru_date)
      AND coalesce(product_id, product_category_id, restaurant_id, membership_id, voucher_id, vendor_id) IS NULL
      AND quantity_break IS NULL AND order_value IS NULL
    GROUP BY 1
),
grp AS (SELECT id AS product_id, unnest(feature_groups) AS g, generate_subscripts(feature_groups, 1) AS place FROM product),
feature AS (SELECT product_id, place, g.min AS needed, unnest(g.features).feature_id AS feature_id FROM grp WHERE g.min > 0),
ranked AS (
    SELECT f.*, coalesce(price, 0) AS price, row_number() OVER (PARTITION BY product_id, place ORDER BY coalesce(price, 0)) AS n
    FROM feature f LEFT JOIN feature_price USING (feature_id)
),
addon AS (SELECT product_id, sum(price) AS addons FROM ranked WHERE n <= needed GROUP BY 1),
found AS (
    SELECT state, city, category, restaurant_id, product_id, base_price, (base_price + coalesce(addons, 0))::DECIMAL(18,2) AS meal_price
    FROM menu JOIN category USING (product_id) JOIN place USING (restaurant_id) LEFT JOIN addon USING (product_id) WHERE orderable
)
SELECT *, row_number() OVER (PARTITION BY state, city, category ORDER BY meal_price, restaurant_id, product_id)::INT AS position FROM found
"""

MENU_DEALS_SQL = f"""
WITH RECURSIVE menu AS ({MENU_PRICE_SNAPSHOT_SQL}),
offer AS (
    SELECT m.restaurant_id, m.product_id, m.base_price, c.amount, c.percentage, CASE c.price_type WHEN 2 THEN -1 ELSE 1 END AS sign,
           row_number() OVER (PARTITION BY m.restaurant_id, m.product_id ORDER BY c.id) AS n
    FROM menu m JOIN price_component c ON c.product_id = m.product_id AND (c.restaurant_id IS NULL OR c.restaurant_id = m.restaurant_id)
    WHERE m.orderable AND c.price_type IN (2, 3) AND c.from_date <= TIMESTAMP '{{as_of}}'
      AND (c.thru_date IS NULL OR c.thru_date >= TIMESTAMP '{{as_of}}')
      AND coalesce(c.product_feature_id, c.product_category_id, c.membership_id, c.voucher_id, c.vendor_id) IS NULL AND c.order_value IS NULL
      AND (c.quantity_break IS NULL
           OR (c.quantity_break.from_quantity <= 1 AND coalesce(c.quantity_break.thru_quantity >= 1, true)))
),
step AS (
    SELECT restaurant_id, product_id, base_price, 0::BIGINT AS n, base_price::DECIMAL(28,10) AS price FROM offer WHERE n = 1
    UNION ALL
    SELECT s.restaurant_id, s.product_id, s.base_price, o.n,
           (s.price + o.sign * coalesce(o.amount::DECIMAL(28,10), (o.percentage * s.price::DECIMAL(24,10))::DECIMAL(28,10), 0))::DECIMAL(28,10)
    FROM step s JOIN offer o ON o.restaurant_id = s.restaurant_id AND o.product_id = s.product_id AND o.n = s.n + 1
),
last AS (SELECT restaurant_id, product_id, base_price, round(greatest(arg_max(price, n), 0), 2)::DECIMAL(18,2) AS deal_price FROM step GROUP BY 1, 2, 3)
SELECT restaurant_id, product_id, p.name AS product_name, base_price, deal_price, (base_price - deal_price)::DECIMAL(18,2) AS saving
FROM last JOIN product p ON p.id = product_id WHERE deal_price < base_price
"""
