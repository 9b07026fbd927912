"""Catalogue derivation from owner mappings.

These jobs build category parents, feature-group templates, feature assignment by name
patterns, group attachments, primary classifications with their ancestors and menus.
Matching by owner alone would pair every product with every group or feature of that
owner; the joins here carry a more selective key (code prefix and group type, or the
exact code as a substring of the group name) so that every joined row is a real link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.plans.views import category_links, menu_entries, product_groups
from mealgrid.session import materialize
from mealgrid.sources.tables import Tables, table_query


def categories(t: Tables) -> DataFrame:
    """Distinct (category, owner) pairs: name and parent (lowest stored parent_id)."""
    return category_links(t).groupBy("category_id", "owner_id").agg(
        F.min("category_name").alias("name"), F.min("parent_id").alias("parent_id")
    )


def link_category_parents(t: Tables, mapping: DataFrame) -> DataFrame:
    """Set each non-root category's parent to the same owner's root category of a
    mapped name (lowest id if several, NULL if none).

    ``mapping``: category_id, root_name.
    """
    cats = categories(t)
    roots = (
        cats.filter(F.col("parent_id").isNull())
        .groupBy("owner_id", F.col("name").alias("root_name"))
        .agg(F.min("category_id").alias("new_parent_id"))
    )
    children = cats.filter(F.col("parent_id").isNotNull()).join(mapping, "category_id", "left")
    return children.join(roots, ["owner_id", "root_name"], "left").select(
        "category_id", "owner_id", F.col("parent_id").alias("old_parent_id"), "new_parent_id"
    )


def expand_group_templates(t: Tables, templates: DataFrame) -> DataFrame:
    """One feature group per (product, owner template) named '<type>_<product code>'.

    ``templates``: owner_id, type, min, max.
    """
    products = t.product.select(F.col("id").alias("product_id"), "code", F.col("created_by_id").alias("owner_id")).dropDuplicates(
        ["product_id"]
    )
    return products.join(templates, "owner_id").select(
        "product_id",
        "type",
        F.concat(F.col("type"), F.lit("_"), F.col("code")).alias("group_name"),
        F.col("min").cast("int"),
        F.col("max").cast("int"),
        "owner_id",
    )


def owned_features(t: Tables) -> DataFrame:
    """Distinct (feature, owner) pairs, owned by the products holding them."""
    return (
        product_groups(t)
        .select("owner_id", F.explode("features").alias("f"))
        .select("owner_id", F.col("f.feature_id").alias("feature_id"), F.col("f.name").alias("name"), F.col("f.code").alias("code"))
        .dropDuplicates(["owner_id", "feature_id", "name", "code"])
    )


def assign_features_to_groups(t: Tables, groups: DataFrame, patterns: DataFrame) -> DataFrame:
    """Link same-owner features to template groups by name patterns and code prefix.

    ``groups``: product_id, group_name, owner_id (from ``expand_group_templates``).
    ``patterns``: type, pattern, is_like - an exact name, or a LIKE pattern.
    A feature links to a group when the owners match, its name fits a pattern of the
    group's type (the text before the first '_') and its code starts with the first two
    characters of the group's product code.  Only LIKE patterns are tried on each distinct
    feature name; exact names are joined.
    """
    feats = owned_features(t)
    names = feats.select("name").distinct()
    exact = patterns.filter(~F.col("is_like")).select("type", F.col("pattern").alias("name"))
    like = names.join(patterns.filter("is_like"), F.expr("name LIKE pattern")).select("type", "name")
    typed = feats.join(names.join(exact, "name").select("type", "name").unionByName(like).distinct(), "name").select(
        "owner_id", "feature_id", "type", F.substring("code", 1, 2).alias("prefix")
    ).distinct()
    codes = t.product.select(F.col("id").alias("product_id"), "code").dropDuplicates(["product_id"])
    g = groups.join(codes, "product_id").select(
        "product_id",
        "group_name",
        "owner_id",
        F.substring_index("group_name", "_", 1).alias("type"),
        F.substring("code", 1, 2).alias("prefix"),
    )
    return g.join(typed, ["owner_id", "type", "prefix"]).select("product_id", "group_name", "feature_id").distinct()


@table_query
def attach_groups_to_products(t: Tables) -> DataFrame:
    """Attach each product to the same owner's groups whose names contain its code,
    skipping attachments already present.

    "Name contains code" is answered as an equi-join: each group name is expanded into
    its substrings of the lengths that product codes actually have, and products join
    on (owner, code) = (owner, substring).  Only true matches are produced.
    """
    groups = product_groups(t).select("owner_id", "group_id", "group_name").dropDuplicates(["owner_id", "group_id"])
    products = t.product.select(F.col("id").alias("product_id"), "code", F.col("created_by_id").alias("owner_id")).dropDuplicates(
        ["product_id"]
    )
    lengths = products.select(F.length("code").alias("len")).filter(F.col("len") > 0).distinct()
    # One row per distinct code length: a bounded, tiny list.
    subs = groups.join(F.broadcast(lengths), F.length("group_name") >= F.col("len")).select(
        "owner_id",
        "group_id",
        "group_name",
        "len",
        F.explode(F.sequence(F.lit(1), F.length("group_name") - F.col("len") + 1)).alias("pos"),
    ).select("owner_id", "group_id", "group_name", F.substring(F.col("group_name"), F.col("pos"), F.col("len")).alias("code"))
    matches = subs.join(products, ["owner_id", "code"]).select("product_id", "group_id", "group_name").distinct()
    existing = product_groups(t).select("product_id", "group_id")
    return matches.join(existing, ["product_id", "group_id"], "left_anti")


def classify_products(t: Tables, mapping: DataFrame) -> DataFrame:
    """Give each product a primary category from an (owner, product code) mapping to a
    category name, resolved to the owner's category of that name (lowest id).

    ``mapping``: owner_id, product_code, category_name.  Unmapped products get none.
    """
    cats = categories(t).groupBy("owner_id", F.col("name").alias("category_name")).agg(
        F.min("category_id").alias("category_id")
    )
    products = t.product.select(
        F.col("id").alias("product_id"),
        F.col("code").alias("product_code"),
        F.col("created_by_id").alias("owner_id"),
        F.col("introduction_date").alias("from_date"),
    )
    return (
        products.join(mapping, ["owner_id", "product_code"])
        .join(cats, ["owner_id", "category_name"])
        .select("product_id", "category_id", "category_name", "from_date", F.lit(True).alias("is_primary"))
    )


@table_query
def propagate_category_ancestors(t: Tables) -> DataFrame:
    """Add a non-primary link for every ancestor of each product's primary category.

    The parent of a category is the lowest parent_id stored on its entries.  Ancestors
    are found for each category, not for each product, level by level (one join per tree
    level, a loop over levels and not over rows), carrying the path so that a cycle stops
    at the first repeated category; each level is written once.  Links the
    product already has are skipped; depth is the smallest level reaching a category.
    """
    links = category_links(t)
    parents = links.groupBy("category_id").agg(F.min("parent_id").alias("parent_id")).filter(F.col("parent_id").isNotNull())
    primary = links.filter("is_primary").select("product_id", F.col("category_id").alias("start")).distinct()
    frontier = primary.select("start", F.col("start").alias("node"), F.array("start").alias("path"), F.lit(0).alias("depth")).distinct()
    found = None
    parents = materialize(parents.withColumnRenamed("category_id", "node"), "parents")
    while True:
        step = frontier.join(parents, "node").filter(~F.array_contains("path", F.col("parent_id")))
        step = step.select(
            "start", F.col("parent_id").alias("node"), F.array_append("path", F.col("parent_id")).alias("path"), (F.col("depth") + 1).alias("depth")
        )
        frontier = materialize(step, "ancestors")
        if frontier.isEmpty():
            break
        found = frontier if found is None else found.unionByName(frontier)
    if found is None:
        return t.spark.createDataFrame([], "product_id bigint, category_id bigint, depth int, is_primary boolean")
    found = primary.join(found.select("start", "node", "depth"), "start")
    existing = links.select("product_id", "category_id")
    return (
        found.groupBy("product_id", F.col("node").alias("category_id"))
        .agg(F.min("depth").cast("int").alias("depth"))
        .join(existing, ["product_id", "category_id"], "left_anti")
        .select("product_id", "category_id", "depth", F.lit(False).alias("is_primary"))
    )


def derive_menus(t: Tables, mapping: DataFrame | None = None, default_group: int = 1) -> DataFrame:
    """List each owner's products on each of that owner's restaurant menus.

    ``mapping``: product_id, group_id (others use ``default_group``).  Entries are
    available from the product's introduction date, open-ended, and skipped when the
    menu already lists the product.
    """
    rests = t.restaurant.select(F.col("id").alias("restaurant_id"), F.col("created_by_id").alias("owner_id"))
    products = t.product.select(
        F.col("id").alias("product_id"), F.col("created_by_id").alias("owner_id"), F.col("introduction_date").alias("from_date")
    ).dropDuplicates(["product_id"])
    pairs = rests.join(products, "owner_id")
    if mapping is not None:
        pairs = pairs.join(mapping, "product_id", "left")
    else:
        pairs = pairs.withColumn("group_id", F.lit(None).cast("bigint"))
    listed = menu_entries(t).select("restaurant_id", "product_id").distinct()
    return pairs.join(listed, ["restaurant_id", "product_id"], "left_anti").select(
        "restaurant_id",
        "product_id",
        F.coalesce(F.col("group_id"), F.lit(default_group)).cast("bigint").alias("group_id"),
        "from_date",
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

ATTACH_GROUPS_TO_PRODUCTS_SQL = """
WITH g AS (SELECT DISTINCT p.created_by_id AS owner_id, u.g.group_id AS group_id, u.g.name AS group_name
           FROM product p, unnest(p.feature_groups) u(g)),
attached AS (SELECT DISTINCT p.id AS product_id, u.g.group_id AS group_id FROM product p, unnest(p.feature_groups) u(g)),
m AS (SELECT DISTINCT p.id AS product_id, g.group_id, g.group_name
      FROM product p JOIN g ON g.owner_id = p.created_by_id AND length(p.code) > 0 AND contains(g.group_name, p.code))
SELECT m.* FROM m ANTI JOIN attached a ON a.product_id = m.product_id AND a.group_id = m.group_id
"""

PROPAGATE_CATEGORY_ANCESTORS_SQL = """
WITH RECURSIVE links AS (
    SELECT p.id AS product_id, u.c.category_id AS category_id, u.c.parent_id AS parent_id, u.c.is_primary AS is_primary
    FROM product p, unnest(p.categories) u(c)
),
parents AS (SELECT category_id, min(parent_id) AS parent_id FROM links GROUP BY 1 HAVING min(parent_id) IS NOT NULL),
walk(product_id, node, path, depth) AS (
    SELECT DISTINCT product_id, category_id, [category_id], 0 FROM links WHERE is_primary
    UNION ALL
    SELECT w.product_id, p.parent_id, list_append(w.path, p.parent_id), w.depth + 1
    FROM walk w JOIN parents p ON p.category_id = w.node
    WHERE NOT list_contains(w.path, p.parent_id)
),
found AS (SELECT product_id, node AS category_id, min(depth) AS depth FROM walk WHERE depth > 0 GROUP BY 1, 2)
SELECT f.product_id, f.category_id, f.depth::INT AS depth, false AS is_primary
FROM found f ANTI JOIN (SELECT DISTINCT product_id, category_id FROM links) l
  ON l.product_id = f.product_id AND l.category_id = f.category_id
"""
