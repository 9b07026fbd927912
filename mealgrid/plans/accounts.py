"""Member accounts: merging those of one person, and erasing what inactive members left behind."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.dates import timestamp_value
from mealgrid.functions.orders import distinct_feedback
from mealgrid.operators.components import connected_components
from mealgrid.session import materialize
from mealgrid.sources.tables import Tables, table_query

#: Tables other than members that name a member, and the column that does.
MEMBER_COLUMNS = {
    "restaurant": "created_by_id",
    "product": "created_by_id",
    "price_component": "created_by_id",
    "voucher": "created_by_id",
    "category_mapping": "owner_id",
    "food_order": "member_id",
    "monthly_subscription": "member_id",
}
OWNED = ("restaurant", "product", "price_component", "voucher", "category_mapping")


# --- merging --------------------------------------------------------------------------------


def account_links(t: Tables) -> DataFrame:
    """Links (a, b) from accounts to the lowest id with the same username or the same email.

    Outer spaces and case make no difference, and empty texts match nothing.  Linking to the
    lowest id keeps the links of a text that many accounts share as few as these accounts.
    """
    texts = F.array(*[F.struct(F.lit(c).alias("kind"), F.lower(F.trim(c)).alias("text")) for c in ("username", "email")])
    named = t.members.select(F.col("id").alias("a"), F.inline(texts)).filter("text <> ''")
    shared = named.groupBy("kind", "text").agg(F.min("a").alias("b"), F.max("a").alias("last")).filter("b < last")
    return named.join(shared, ["kind", "text"]).filter("a <> b").select("a", "b")


@table_query
def merge_member_accounts(t: Tables) -> DataFrame:
    """Per account: the account that its person keeps, how many the person has, and how many
    orders move.

    Accounts with the same username or email are one person's, also over any chain of
    such matches.  The lowest id is kept.
    """
    moved = connected_components(account_links(t)).select(F.col("node").alias("member_id"), F.col("root").alias("kept_id"))
    sizes = moved.groupBy("kept_id").agg((F.count("*") + 1).alias("accounts"))
    orders = t.food_order.select("member_id").join(moved, "member_id", "left_semi").groupBy("member_id").agg(F.count("*").alias("orders_moved"))
    members = t.members.select(F.col("id").alias("member_id")).join(moved, "member_id", "left").join(orders, "member_id", "left")
    judged = members.withColumn("kept_id", F.coalesce("kept_id", "member_id")).join(sizes, "kept_id", "left")
    return judged.select("member_id", "kept_id", F.coalesce("accounts", F.lit(1)).alias("accounts"), F.coalesce("orders_moved", F.lit(0)).alias("orders_moved"))


def _repointed(df: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    to = moves.select(F.col("member_id").alias("__from"), F.col("kept_id").alias("__to"))
    joined = df.join(to, F.col(column) == F.col("__from"), "left")
    return joined.withColumn(column, F.coalesce("__to", column)).select(*df.columns)


def _repointed_grants(vouchers: DataFrame, moves: DataFrame) -> DataFrame:
    """Vouchers whose grants name kept accounts; only vouchers held by a merged one are changed."""
    held = vouchers.select(F.col("id").alias("__v"), F.explode(F.array_distinct("grants.member_id")).alias("member_id")).join(moves, "member_id")
    changes = held.distinct().groupBy("__v").agg(F.map_from_entries(F.collect_list(F.struct("member_id", "kept_id"))).alias("__kept"))
    holder = lambda g: g.withField("member_id", F.coalesce(F.try_element_at("__kept", g["member_id"]), g["member_id"]))
    grants = F.when(F.col("__kept").isNull(), F.col("grants")).otherwise(F.transform("grants", holder))
    return vouchers.join(changes, F.col("id") == F.col("__v"), "left").withColumn("grants", grants).select(*vouchers.columns)


def merged_tables(t: Tables, moves: DataFrame) -> dict[str, DataFrame]:
    """The tables after accounts ``member_id`` have been merged into ``kept_id``.

    A kept account gets the addresses of the others after its own, each as it was.  More than
    one may then be primary, and plan months may overlap: ``resolve_default_addresses`` and
    ``chain_subscriptions`` settle that.
    """
    changed = {name: _repointed(t.table(name), moves, column) for name, column in MEMBER_COLUMNS.items()}
    changed["voucher"] = _repointed_grants(changed["voucher"], moves)
    leaving = t.members.select(F.col("id").alias("member_id"), "addresses").join(moves, "member_id").filter("addresses IS NOT NULL")
    in_order = F.array_sort(F.collect_list(F.struct("member_id", "addresses")))
    gained = leaving.groupBy(F.col("kept_id").alias("id")).agg(F.flatten(F.transform(in_order, lambda m: m["addresses"])).alias("__gained"))
    staying = t.members.join(moves.select(F.col("member_id").alias("id")), "id", "left_anti").join(gained, "id", "left")
    both = F.concat(F.coalesce("addresses", F.array()), F.col("__gained"))
    addresses = F.when(F.col("__gained").isNull(), F.col("addresses")).otherwise(both)
    changed["members"] = staying.withColumn("addresses", addresses).select(*t.members.columns)
    return changed


# --- erasure --------------------------------------------------------------------------------


def inactive_members(t: Tables, cutoff: dt.datetime | str) -> DataFrame:
    """Members (member_id) who signed up, ordered and subscribed only before ``cutoff`` and own nothing.

    A row without a time counts as recent, so that nothing is erased on missing evidence.
    """
    at = timestamp_value(cutoff)
    since = lambda df, c: df.filter(F.col(c).isNull() | (F.col(c) >= at)).select("member_id")
    owners = [t.table(name).select(F.col(MEMBER_COLUMNS[name]).alias("member_id")).distinct() for name in OWNED]
    active = reduce(DataFrame.unionByName, [since(t.food_order, "ordered_at"), since(t.monthly_subscription, "thru_date"), *owners])
    return t.members.filter(F.col("created_at") < at).select(F.col("id").alias("member_id")).distinct().join(active, "member_id", "left_anti")


def _orders_of(t: Tables, members: DataFrame) -> DataFrame:
    return t.food_order.select(F.col("id").alias("order_id"), "member_id").join(members, "member_id")


def _has_personal_content() -> Column:
    return F.col("content").isNotNull() | (F.size("images") > 0)


@table_query
def erase_members(t: Tables, cutoff: dt.datetime | str) -> DataFrame:
    """Per inactive member: how many addresses, remarks and pieces of feedback are to be erased."""
    gone = materialize(inactive_members(t, cutoff), "inactive")
    orders = materialize(_orders_of(t, gone), "inactive_orders")
    noted = F.size(F.filter(F.coalesce("features.remarks", F.array()), lambda r: r.isNotNull())) + F.col("remarks").isNotNull().cast("int")
    lines = t.order_item.select("id", "order_id", noted.alias("n")).filter("n > 0").dropDuplicates(["order_id", "id"])
    remarks = lines.join(orders, "order_id").groupBy("member_id").agg(F.sum("n").alias("remarks"))
    written = distinct_feedback(t.with_frames(feedback=t.feedback.filter(_has_personal_content()).select("id", "order_id")))
    feedback = written.join(orders, "order_id").groupBy("member_id").agg(F.count("*").alias("feedback"))
    homes = t.members.select(F.col("id").alias("member_id"), F.size(F.coalesce("addresses", F.array())).cast("bigint").alias("addresses"))
    counted = gone.join(homes.dropDuplicates(["member_id"]), "member_id").join(remarks, "member_id", "left").join(feedback, "member_id", "left")
    return counted.select("member_id", "addresses", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("remarks", "feedback")])


#: What stands in an address for a text that every address has.
ERASED = "erased"
OPTIONAL_LINES = ("address_2", "address_3")


def erased_tables(t: Tables, gone: DataFrame) -> dict[str, DataFrame]:
    """members, order_item and feedback without the personal data of the members ``gone``.

    Usernames and emails are replaced by ones made from the id, and address texts by a
    constant.  Remarks, feedback texts and images go.  All rows, ids, amounts, times and
    ratings stay.
    """
    hit = F.col("__hit").isNotNull()
    marked = lambda df, ids, key: df.join(ids.withColumn("__hit", F.lit(True)), key, "left")
    unless = lambda c, value: F.when(hit, value).otherwise(F.col(c))

    texts = [f.name for f in t.members.schema["addresses"].dataType.elementType if f.name not in ("address_id", "is_primary")]

    def blank(address: Column) -> Column:
        for name in texts:
            address = address.withField(name, F.lit(None if name in OPTIONAL_LINES else ERASED).cast("string"))
        return address

    alias = F.concat(F.lit(f"{ERASED}-"), F.col("id").cast("string"))
    members = marked(t.members, gone.select(F.col("member_id").alias("id")), "id").withColumns(
        {
            "username": unless("username", alias),
            "email": unless("email", F.concat(alias, F.lit("@invalid"))),
            "addresses": unless("addresses", F.transform("addresses", blank)),
        }
    )
    orders = materialize(_orders_of(t, gone).select("order_id"), "erased_orders")
    silent = F.transform("features", lambda f: f.withField("remarks", F.lit(None).cast("string")))
    nothing = F.lit(None).cast("string")
    lines = marked(t.order_item, orders, "order_id").withColumns({"remarks": unless("remarks", nothing), "features": unless("features", silent)})
    no_images = F.slice("images", 1, 0)
    feedback = marked(t.feedback, orders, "order_id").withColumns({"content": unless("content", nothing), "images": unless("images", no_images)})
    return {name: df.select(*t.table(name).columns) for name, df in (("members", members), ("order_item", lines), ("feedback", feedback))}


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

MERGE_MEMBER_ACCOUNTS_SQL = """
WITH RECURSIVE named AS (
    SELECT id, 'username' AS kind, lower(trim(username, ' ')) AS text FROM members
    UNION ALL SELECT id, 'email', lower(trim(email, ' ')) FROM members
),
link AS (SELECT DISTINCT a.id AS a, b.id AS b FROM named a JOIN named b ON a.kind = b.kind AND a.text = b.text AND a.text <> '' AND a.id <> b.id),
reached AS (SELECT id, id AS other FROM members UNION SELECT r.id, link.b FROM reached r JOIN link ON link.a = r.other),
person AS (SELECT id, min(other) AS kept_id, count(*) AS accounts FROM reached GROUP BY 1),
ordered AS (SELECT member_id, count(*) AS n FROM food_order GROUP BY 1)
SELECT id AS member_id, kept_id, accounts, CASE WHEN kept_id = id THEN 0 ELSE coalesce(n, 0) END AS orders_moved
FROM person LEFT JOIN ordered ON member_id = id
"""

ERASE_MEMBERS_SQL = """
WITH owner AS (
    SELECT created_by_id AS id FROM restaurant UNION SELECT created_by_id FROM product UNION SELECT created_by_id FROM price_component
    UNION SELECT created_by_id FROM voucher UNION SELECT owner_id FROM category_mapping
),
gone AS (
    SELECT id, len(addresses) AS addresses FROM members m WHERE created_at < TIMESTAMP '{cutoff}'
      AND NOT EXISTS (SELECT 1 FROM owner WHERE owner.id = m.id)
      AND NOT EXISTS (SELECT 1 FROM food_order o WHERE o.member_id = m.id AND o.ordered_at >= TIMESTAMP '{cutoff}')
      AND NOT EXISTS (SELECT 1 FROM monthly_subscription s WHERE s.member_id = m.id AND s.thru_date >= TIMESTAMP '{cutoff}')
),
line AS (
    SELECT order_id, (remarks IS NOT NULL)::INT + coalesce(len(list_filter(features, lambda f: f.remarks IS NOT NULL)), 0) AS n
    FROM (SELECT DISTINCT ON (id) * FROM order_item)
),
remark AS (SELECT o.member_id, sum(n) AS n FROM line JOIN food_order o ON o.id = order_id GROUP BY 1),
said AS (
    SELECT o.member_id, count(DISTINCT f.id) AS n FROM feedback f JOIN food_order o ON o.id = f.order_id
    WHERE f.content IS NOT NULL OR len(f.images) > 0 GROUP BY 1
)
SELECT gone.id AS member_id, coalesce(addresses, 0)::BIGINT AS addresses, coalesce(remark.n, 0)::BIGINT AS remarks, coalesce(said.n, 0)::BIGINT AS feedback
FROM gone LEFT JOIN remark ON remark.member_id = gone.id LEFT JOIN said ON said.member_id = gone.id
"""
