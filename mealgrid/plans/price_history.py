"""Base price version histories of products and of their add-on features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.functions.money import money
from mealgrid.plans.views import product_groups
from mealgrid.sources.tables import Tables, table_query


def _with_change(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("from_date", "rule_id")
    previous = F.lag("amount", 1).over(w)
    return df.withColumn("change", money(F.col("amount") - F.coalesce(previous, F.lit(0))))


@table_query
def product_price_history(t: Tables, product_id: int | None = None) -> DataFrame:
    """Every base price rule of each product by from_date, with the signed change.

    The first version's change is against 0.  Versions per product are few, so the
    window partitions stay small even for a hot product.
    """
    rules = t.price_component.filter(
        (F.col("price_type") == 1) & F.col("product_id").isNotNull() & F.col("amount").isNotNull()
    )
    if product_id is not None:
        rules = rules.filter(F.col("product_id") == product_id)
    rules = rules.select("product_id", F.col("id").alias("rule_id"), "from_date", "thru_date", "amount")
    return _with_change(rules, ["product_id"]).select(
        "product_id", "rule_id", "from_date", "thru_date", "amount", "change"
    )


@table_query
def feature_price_history(t: Tables, product_id: int | None = None) -> DataFrame:
    """Per (product, group, feature): every base price rule of the feature, with changes.

    Features without a base price still give one row with NULL rule columns.
    """
    feats = (
        product_groups(t)
        .select("product_id", "group_id", F.explode("features").alias("f"))
        .select("product_id", "group_id", F.col("f.feature_id").alias("feature_id"), F.col("f.name").alias("feature_name"))
        .dropDuplicates(["product_id", "group_id", "feature_id"])
    )
    if product_id is not None:
        feats = feats.filter(F.col("product_id") == product_id)
    rules = t.price_component.filter(
        (F.col("price_type") == 1) & F.col("product_feature_id").isNotNull() & F.col("amount").isNotNull()
    ).select(F.col("product_feature_id").alias("feature_id"), F.col("id").alias("rule_id"), "from_date", "amount")
    joined = feats.join(rules, "feature_id", "left")
    return _with_change(joined, ["product_id", "group_id", "feature_id"]).select(
        "product_id",
        "group_id",
        "feature_id",
        "feature_name",
        "rule_id",
        "from_date",
        "amount",
        F.when(F.col("rule_id").isNotNull(), F.col("change")).alias("change"),
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

PRODUCT_PRICE_HISTORY_SQL = """
SELECT product_id, id AS rule_id, from_date, thru_date, amount,
       (amount - coalesce(lag(amount) OVER (PARTITION BY product_id ORDER BY from_date, id), 0))::DECIMAL(18,2) AS change
FROM price_component WHERE price_type = 1 AND product_id IS NOT NULL AND amount IS NOT NULL
"""

FEATURE_PRICE_HISTORY_SQL = """
WITH f AS (
    SELECT DISTINCT ON (p.id, g.group_id, w.f.feature_id) p.id AS product_id, g.group_id, w.f.feature_id AS feature_id,
           w.f.name AS feature_name
    FROM product p, unnest(p.feature_groups) u(g), unnest(g.features) w(f)
),
r AS (SELECT product_feature_id AS feature_id, id AS rule_id, from_date, amount FROM price_component
      WHERE price_type = 1 AND product_feature_id IS NOT NULL AND amount IS NOT NULL)
SELECT f.product_id, f.group_id, f.feature_id, f.feature_name, r.rule_id, r.from_date, r.amount,
       CASE WHEN r.rule_id IS NOT NULL THEN (r.amount - coalesce(lag(r.amount) OVER (
           PARTITION BY f.product_id, f.group_id, f.feature_id ORDER BY r.from_date, r.rule_id), 0)) END::DECIMAL(18,2) AS change
FROM f LEFT JOIN r ON r.feature_id = f.feature_id
"""
