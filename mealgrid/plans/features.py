"""Add-on (feature) popularity reports per restaurant.

Each takes a restaurant's id or code, or the member who owns the restaurants, to report on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.functions.money import MONEY, money, ratio
from mealgrid.plans.ownership import group_features, owner_addons, owner_lines
from mealgrid.sources.tables import Tables, table_query


def _narrowed(t: Tables, restaurant_id: int | None, restaurant_code: str | None, owner_id: int | None) -> Tables:
    """The tables with only the restaurants of that id, code and owner, where given.

    All reports join orders to restaurants, so the filter reaches the scan of the orders.
    """
    wanted = {"id": restaurant_id, "code": restaurant_code, "created_by_id": owner_id}
    found = t.restaurant
    for column, value in wanted.items():
        if value is not None:
            found = found.filter(F.col(column) == value)
    return t.with_frames(restaurant=found)


def _popularity(addons: DataFrame, groups: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """Per restaurant and ``by``: products, lines, quantity and revenue of the add-ons that
    ``groups`` (keys, by, a row for each group) holds, and the restaurant's selections.

    A selection is a line that carries any add-on, in a group or not.  The first add-on of
    each line also stands for it, so that one pass over the order lines counts both.  Groups
    alike in ``by`` are counted before the join, which therefore copies no add-on for each.
    """
    alike = groups.groupBy(*keys, *by).agg(F.count("*").alias("groups"))
    lists = alike.groupBy(*keys).agg(F.collect_list(F.struct(*by, "groups")).alias("held"))
    line = F.struct(*[F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in by], F.lit(0).cast("bigint").alias("groups"))
    entries = F.concat(F.coalesce("held", F.array()), F.when(F.col("first_addon"), F.array(line)).otherwise(F.array()))
    rows = addons.join(lists, keys, "left").withColumn("e", F.explode(entries)).select(
        "restaurant_id", "product_id", "line_id", "addon_quantity", "addon_value", "e.*"
    )
    whole = (F.col("groups") == 0).alias("whole")
    per_line = rows.groupBy("restaurant_id", whole, *by, "product_id", "line_id").agg(
        F.sum(F.col("addon_quantity") * F.col("groups")).alias("quantity"),
        F.sum((F.col("addon_value") * F.col("groups")).cast("decimal(38,2)")).alias("revenue"),
    )
    agg = per_line.groupBy("restaurant_id", "whole", *by).agg(
        F.count_distinct("product_id").alias("products"),
        F.count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
    )
    selections = F.max(F.when(F.col("whole"), F.col("lines"))).over(Window.partitionBy("restaurant_id"))
    return agg.withColumn("selections", selections).filter("NOT whole")


@table_query
def feature_usage_overview(t: Tables, restaurant_id: int | None = None, restaurant_code: str | None = None, owner_id: int | None = None) -> DataFrame:
    """Per restaurant: orders with and without add-ons, product and add-on revenue,
    the owner's product count and add-on selections per order with add-ons."""
    t = _narrowed(t, restaurant_id, restaurant_code, owner_id)
    lines = owner_lines(t)
    per_order = lines.groupBy("restaurant_id", "order_id").agg(
        F.max(F.col("has_addons").cast("int")).alias("addon_order"),
        F.sum("line_value").alias("product_revenue"),
        F.sum("addon_value").alias("addon_revenue"),
        F.count_if("has_addons").alias("selections"),
    )
    per_rest = per_order.groupBy("restaurant_id").agg(
        F.sum("addon_order").alias("addon_orders"),
        F.sum("product_revenue").alias("product_revenue"),
        F.sum("addon_revenue").alias("addon_revenue"),
        F.sum("selections").alias("selections"),
    )
    all_orders = t.food_order.groupBy("restaurant_id").agg(F.count_distinct("id").alias("all_orders"))
    owner_products = (
        t.restaurant.select(F.col("id").alias("restaurant_id"), F.col("created_by_id").alias("owner_id"))
        .join(
            t.product.groupBy(F.col("created_by_id").alias("owner_id")).agg(
                F.count_distinct("id").alias("owner_products")
            ),
            "owner_id",
            "left",
        )
        .drop("owner_id")
    )
    rest = t.restaurant.select(F.col("id").alias("restaurant_id"))
    z = F.lit(0)
    out = (
        rest.join(all_orders, "restaurant_id", "left")
        .join(per_rest, "restaurant_id", "left")
        .join(owner_products, "restaurant_id", "left")
        .select(
            "restaurant_id",
            F.coalesce("all_orders", z).cast("bigint").alias("all_orders"),
            F.coalesce("addon_orders", z).cast("bigint").alias("addon_orders"),
            F.coalesce("product_revenue", z).alias("product_revenue"),
            F.coalesce("addon_revenue", z).alias("addon_revenue"),
            F.coalesce("owner_products", z).cast("bigint").alias("owner_products"),
            F.coalesce("selections", z).cast("bigint").alias("selections"),
        )
        .withColumn("plain_orders", F.col("all_orders") - F.col("addon_orders"))
    )
    return out.select(
        "restaurant_id",
        "all_orders",
        "addon_orders",
        "plain_orders",
        ratio(F.col("addon_orders"), F.col("all_orders"), 1).alias("addon_share"),
        ratio(F.col("plain_orders"), F.col("all_orders"), 1).alias("plain_share"),
        money(F.col("product_revenue")).alias("product_revenue"),
        money(F.col("addon_revenue")).alias("addon_revenue"),
        money(F.col("product_revenue") + F.col("addon_revenue")).alias("total_revenue"),
        "owner_products",
        "selections",
        ratio(F.col("selections"), F.col("addon_orders"), 1, scale=1).alias("selections_per_order"),
    )


def _group_type(name: str, code: str):
    return F.replace(F.col(name), F.concat(F.lit("_"), F.col(code)), F.lit(""))


@table_query
def feature_group_popularity(t: Tables, restaurant_id: int | None = None, restaurant_code: str | None = None, owner_id: int | None = None) -> DataFrame:
    """Per restaurant and group type: products, lines, share of selections, add-on
    quantity and revenue.

    Each add-on counts once for every owner group holding its feature, even groups of
    other products, so sums here can exceed those of ``feature_popularity`` and shares
    can add up past 100%.
    """
    groups = group_features(t).select(
        "owner_id", "feature_id", "group_id", _group_type("group_name", "group_product_code").alias("group_type")
    ).distinct()
    addons = owner_addons(_narrowed(t, restaurant_id, restaurant_code, owner_id))
    return _popularity(addons, groups, ["owner_id", "feature_id"], ["group_type"]).select(
        "restaurant_id",
        "group_type",
        F.col("products").cast("bigint"),
        F.col("lines").cast("bigint"),
        ratio(F.col("lines"), F.col("selections"), 1).alias("share"),
        F.col("quantity").cast("bigint"),
        money(F.col("revenue")).alias("revenue"),
    )


@table_query
def feature_popularity(t: Tables, restaurant_id: int | None = None, restaurant_code: str | None = None, owner_id: int | None = None) -> DataFrame:
    """Per restaurant, group type and feature name: lines, quantity, revenue and share,
    pairing each add-on only with the ordered product's own groups holding the feature."""
    own_groups = group_features(t).select(
        F.col("group_product_id").alias("product_id"),
        "feature_id",
        _group_type("group_name", "group_product_code").alias("group_type"),
        "feature_name",
    ).filter("group_type IS NOT NULL")
    addons = owner_addons(_narrowed(t, restaurant_id, restaurant_code, owner_id))
    return _popularity(addons, own_groups, ["product_id", "feature_id"], ["group_type", "feature_name"]).select(
        "restaurant_id",
        "group_type",
        "feature_name",
        F.col("lines").cast("bigint"),
        F.col("quantity").cast("bigint"),
        money(F.col("revenue")).alias("revenue"),
        ratio(F.col("lines"), F.col("selections"), 1).alias("share"),
    )


@table_query
def top_features(
    t: Tables, restaurant_id: int | None = None, k: int = 5, restaurant_code: str | None = None, owner_id: int | None = None
) -> DataFrame:
    """Per restaurant, the ``k`` owner feature names chosen on the most lines."""
    addons = owner_addons(_narrowed(t, restaurant_id, restaurant_code, owner_id))
    names = group_features(t).select("owner_id", "feature_id", "feature_name").dropDuplicates(["owner_id", "feature_id"])
    agg = addons.join(names, ["owner_id", "feature_id"]).groupBy("restaurant_id", "feature_name").agg(
        F.count_distinct("line_id").alias("lines"),
        F.sum("addon_quantity").alias("quantity"),
        F.sum("addon_value").alias("revenue"),
    )
    w = Window.partitionBy("restaurant_id").orderBy(F.col("lines").desc(), F.col("feature_name").asc_nulls_first())
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(
            "restaurant_id",
            "rank",
            "feature_name",
            F.col("lines").cast("bigint"),
            F.col("quantity").cast("bigint"),
            F.coalesce(money(F.col("revenue")), F.lit(0).cast(MONEY)).alias("revenue"),
        )
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

OWNER_LINES_CTE = """li AS (
    SELECT DISTINCT ON (id) id AS line_id, order_id, product_id, quantity * coalesce(unit_price, 0) AS line_value,
           coalesce(list_sum(list_transform(features, lambda f: f.quantity * coalesce(f.unit_price, 0))), 0) AS addon_value,
           len(features) > 0 AS has_addons, features
    FROM order_item
),
ol AS (
    SELECT li.*, o.restaurant_id, r.created_by_id AS owner_id, p.code AS product_code
    FROM li JOIN food_order o ON o.id = li.order_id JOIN restaurant r ON r.id = o.restaurant_id
    JOIN product p ON p.id = li.product_id
    WHERE p.created_by_id = r.created_by_id
),
addons AS (
    SELECT ol.restaurant_id, ol.owner_id, ol.line_id, ol.product_id, ol.product_code, u.f.product_feature_id AS feature_id,
           u.f.quantity AS q, u.f.quantity * coalesce(u.f.unit_price, 0) AS v
    FROM ol, unnest(ol.features) u(f)
),
gf AS (
    SELECT DISTINCT p.created_by_id AS owner_id, p.id AS group_product_id, p.code AS group_product_code, g.group_id,
           g.name AS group_name, f.feature_id, f.name AS feature_name
    FROM product p, unnest(p.feature_groups) u(g), unnest(g.features) w(f)
),
sel AS (SELECT restaurant_id, count(DISTINCT line_id) AS selections FROM ol WHERE has_addons GROUP BY 1),
pairs AS (
    SELECT a.*, x.group_type FROM addons a JOIN (
        SELECT DISTINCT owner_id, feature_id, group_id, replace(group_name, '_' || group_product_code, '') AS group_type FROM gf
    ) x ON x.owner_id = a.owner_id AND x.feature_id = a.feature_id
)"""

FEATURE_USAGE_OVERVIEW_SQL = f"""
WITH {OWNER_LINES_CTE},
per_order AS (SELECT restaurant_id, order_id, max(has_addons::INT) AS ao, sum(line_value) AS pr, sum(addon_value) AS ar,
                     count(*) FILTER (WHERE has_addons) AS s FROM ol GROUP BY 1, 2),
per AS (SELECT restaurant_id, sum(ao) AS addon_orders, sum(pr) AS pr, sum(ar) AS ar, sum(s) AS s FROM per_order GROUP BY 1),
allo AS (SELECT restaurant_id, count(DISTINCT id) AS n FROM food_order GROUP BY 1),
op AS (SELECT created_by_id AS owner_id, count(DISTINCT id) AS n FROM product GROUP BY 1),
x AS (
    SELECT r.id AS restaurant_id, coalesce(allo.n, 0) AS all_orders, coalesce(per.addon_orders, 0) AS addon_orders,
           coalesce(per.pr, 0) AS pr, coalesce(per.ar, 0) AS ar, coalesce(op.n, 0) AS owner_products, coalesce(per.s, 0) AS selections
    FROM restaurant r LEFT JOIN allo ON allo.restaurant_id = r.id LEFT JOIN per ON per.restaurant_id = r.id
    LEFT JOIN op ON op.owner_id = r.created_by_id
)
SELECT restaurant_id, all_orders::BIGINT AS all_orders, addon_orders::BIGINT AS addon_orders,
       (all_orders - addon_orders)::BIGINT AS plain_orders,
       round(addon_orders * 100.0 / nullif(all_orders, 0), 1)::DECIMAL(10,1) AS addon_share,
       round((all_orders - addon_orders) * 100.0 / nullif(all_orders, 0), 1)::DECIMAL(10,1) AS plain_share,
       pr::DECIMAL(18,2) AS product_revenue, ar::DECIMAL(18,2) AS addon_revenue, (pr + ar)::DECIMAL(18,2) AS total_revenue,
       owner_products::BIGINT AS owner_products, selections::BIGINT AS selections,
       round(selections / nullif(addon_orders, 0), 1)::DECIMAL(10,1) AS selections_per_order
FROM x
"""

FEATURE_GROUP_POPULARITY_SQL = f"""
WITH {OWNER_LINES_CTE}
SELECT p.restaurant_id, p.group_type, count(DISTINCT p.product_id)::BIGINT AS products,
       count(DISTINCT p.line_id)::BIGINT AS lines,
       round(count(DISTINCT p.line_id) * 100.0 / any_value(sel.selections), 1)::DECIMAL(10,1) AS share,
       sum(p.q)::BIGINT AS quantity, sum(p.v)::DECIMAL(18,2) AS revenue
FROM pairs p LEFT JOIN sel ON sel.restaurant_id = p.restaurant_id
GROUP BY 1, 2
"""

FEATURE_POPULARITY_SQL = f"""
WITH {OWNER_LINES_CTE},
own AS (
    SELECT a.*, gf.feature_name, replace(gf.group_name, '_' || a.product_code, '') AS group_type
    FROM addons a JOIN gf ON gf.group_product_id = a.product_id AND gf.feature_id = a.feature_id
),
known AS (SELECT DISTINCT restaurant_id, group_type FROM pairs)
SELECT o.restaurant_id, o.group_type, o.feature_name, count(DISTINCT o.line_id)::BIGINT AS lines,
       sum(o.q)::BIGINT AS quantity, sum(o.v)::DECIMAL(18,2) AS revenue,
       round(count(DISTINCT o.line_id) * 100.0 / any_value(sel.selections), 1)::DECIMAL(10,1) AS share
FROM own o JOIN known k ON k.restaurant_id = o.restaurant_id AND k.group_type = o.group_type
LEFT JOIN sel ON sel.restaurant_id = o.restaurant_id
GROUP BY 1, 2, 3
"""

TOP_FEATURES_SQL = f"""
WITH {OWNER_LINES_CTE},
names AS (SELECT DISTINCT ON (owner_id, feature_id) owner_id, feature_id, feature_name FROM gf),
agg AS (
    SELECT a.restaurant_id, n.feature_name, count(DISTINCT a.line_id) AS lines, sum(a.q) AS q, sum(a.v) AS v
    FROM addons a JOIN names n ON n.owner_id = a.owner_id AND n.feature_id = a.feature_id GROUP BY 1, 2
)
SELECT restaurant_id, rank::INT AS rank, feature_name, lines::BIGINT AS lines, q::BIGINT AS quantity,
       coalesce(v, 0)::DECIMAL(18,2) AS revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY lines DESC, feature_name ASC NULLS FIRST) AS rank FROM agg
) WHERE rank <= 5
"""
