"""Order lines of a restaurant's own products, the base of the add-on and category reports.

A restaurant's owner is its ``created_by_id``; the owner's products are those created
by the same member, and the owner's features those in groups of the owner's products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.orders import valued_lines
from mealgrid.plans.views import product_groups
from mealgrid.sources.tables import Tables


def restaurant_orders(t: Tables) -> DataFrame:
    """Orders with their restaurant's owner."""
    owners = t.restaurant.select(F.col("id").alias("restaurant_id"), F.col("created_by_id").alias("owner_id"))
    return t.food_order.select(F.col("id").alias("order_id"), "restaurant_id").join(owners, "restaurant_id")


def owner_lines(t: Tables) -> DataFrame:
    """Distinct lines of owner's products in the restaurant's orders, with their values.

    Lines keep their order_id partitioning through the order join; the product side is
    only (id, owner, code), small enough for the planner to broadcast when its size
    statistics allow and a skew-split sort-merge join otherwise.
    """
    products = t.product.select(
        F.col("id").alias("product_id"),
        F.col("created_by_id").alias("product_owner"),
        F.col("code").alias("product_code"),
        F.col("name").alias("product_name"),
    )
    return (
        valued_lines(t)
        .withColumnRenamed("id", "line_id")
        .join(restaurant_orders(t), "order_id")
        .join(products, "product_id")
        .filter(F.col("product_owner") == F.col("owner_id"))
        .drop("product_owner")
    )


def owner_addons(t: Tables) -> DataFrame:
    """One row per add-on entry on owner's-product lines, with its value; the first entry of
    each line is marked."""
    return owner_lines(t).select(
        "restaurant_id",
        "owner_id",
        "order_id",
        "line_id",
        "product_id",
        "product_code",
        F.posexplode("features").alias("place", "f"),
    ).select(
        "restaurant_id",
        "owner_id",
        "order_id",
        "line_id",
        "product_id",
        "product_code",
        (F.col("place") == 0).alias("first_addon"),
        F.col("f.product_feature_id").alias("feature_id"),
        F.col("f.quantity").alias("addon_quantity"),
        (F.col("f.quantity") * F.coalesce(F.col("f.unit_price"), F.lit(0).cast("decimal(18,2)")))
        .cast("decimal(38,2)")
        .alias("addon_value"),
    )


def group_features(t: Tables) -> DataFrame:
    """One row per (product, attached group, feature) with owner, codes and names."""
    return (
        product_groups(t)
        .select("product_id", "product_code", "owner_id", "group_id", "group_name", F.explode("features").alias("f"))
        .select(
            F.col("product_id").alias("group_product_id"),
            F.col("product_code").alias("group_product_code"),
            "owner_id",
            "group_id",
            "group_name",
            F.col("f.feature_id").alias("feature_id"),
            F.col("f.name").alias("feature_name"),
        )
        .dropDuplicates(["group_product_id", "group_id", "feature_id"])
    )
