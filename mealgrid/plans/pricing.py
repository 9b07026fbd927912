"""Order pricing: totals, compounding subtotals, time-valid prices and rule matching.

Price rules (``price_component``) carry nine nullable scopes; a NULL scope is a
wildcard and set scopes must all match.  Rules are matched to lines, add-ons and orders
with equi-joins on the most selective set scope plus a calendar bucket (see
``mealgrid.operators.intervals``), and the remaining scopes, bands and validity bounds
are checked as residual predicates, so no join degenerates into all pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from mealgrid.functions.dates import timestamp_value
from mealgrid.functions.money import MONEY, WORK, money, zero_money
from mealgrid.functions.orders import floor_round, fold_adjustments, signed, valued_lines
from mealgrid.operators.intervals import interval_join, valid_at, valid_lists
from mealgrid.operators.ranking import bucketed_positions
from mealgrid.session import materialize
from mealgrid.sources.tables import Tables, table_query



# --- totals and subtotals -------------------------------------------------------------


def _orders(t: Tables) -> DataFrame:
    return t.food_order.select(
        F.col("id").alias("order_id"),
        "member_id",
        "restaurant_id",
        "ordered_at",
        "order_type",
        "adjustments",
        F.col("delivery.vendor_id").alias("vendor_id"),
    )


def order_rollup(t: Tables) -> DataFrame:
    """One row per order with every line-derived measure, from a single pass over lines.

    Lines meet their order's adjustments once (both sides keyed by order_id); each line's
    compounding subtotal is folded row-locally, and one aggregation per order keeps the
    line count, item and add-on values, the line-value map for rate adjustments and the
    sum of line subtotals.  Orders without lines get zeros.
    """
    o = _orders(t)
    lines = valued_lines(t).join(o.select("order_id", "adjustments"), "order_id", "left")
    own = F.filter(F.coalesce(F.col("adjustments"), F.array()), lambda a: a["order_item_id"] == F.col("id"))
    folded = fold_adjustments(F.col("line_value") + F.col("addon_value"), own)
    per_order = lines.withColumn("line_subtotal", F.greatest(folded, F.lit(0).cast(WORK))).groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("line_value").alias("items"),
        F.sum("addon_value").alias("addons"),
        F.map_from_entries(F.collect_list(F.struct("id", "line_value"))).alias("values"),
        F.sum("line_subtotal").alias("lines_subtotal"),
    )
    r = o.join(per_order, "order_id", "left")
    items = F.coalesce(F.col("items"), F.lit(0))
    addons = F.coalesce(F.col("addons"), F.lit(0))

    def adj_sum(pred, base) -> Column:
        def step(acc, a):
            value = F.when(a["amount"].isNotNull(), a["amount"]).when(
                a["percentage"].isNotNull(), a["percentage"] * base(a)
            )
            return (acc + F.coalesce(signed(a["adjustment_type"], value), F.lit(0))).cast(WORK)

        return F.aggregate(F.filter("adjustments", pred), F.lit(0).cast(WORK), step)

    no_values = F.create_map().cast("map<bigint,decimal(38,2)>")
    item_adj = adj_sum(
        lambda a: a["order_item_id"].isNotNull(),
        lambda a: F.coalesce(F.try_element_at(F.coalesce(F.col("values"), no_values), a["order_item_id"]), F.lit(0)),
    )
    order_adj = adj_sum(lambda a: a["order_item_id"].isNull(), lambda a: items + addons)
    start = F.coalesce(F.col("lines_subtotal"), F.lit(0)).cast(WORK)
    order_level = F.filter("adjustments", lambda a: a["order_item_id"].isNull())
    out = r.select(
        "order_id",
        "member_id",
        "restaurant_id",
        "ordered_at",
        "order_type",
        "vendor_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        money(items).alias("items"),
        money(addons).alias("addons"),
        money(item_adj).alias("item_adj"),
        money(order_adj).alias("order_adj"),
        start.alias("lines_subtotal_work"),
        floor_round(fold_adjustments(start, order_level)).alias("subtotal"),
    )
    return out.withColumn("total", money(F.col("items") + F.col("addons") + F.col("item_adj") + F.col("order_adj")))


@table_query
def order_totals(t: Tables) -> DataFrame:
    """Additive order total: items, add-ons, item adjustments and order adjustments, each
    rounded half up to cents (0.00 if empty); discounts subtract; may be negative.

    An item rate applies to that line's value without add-ons, an order rate to items
    plus add-ons.  Lines are reduced to one row per order (with a line-value map for the
    rate lookups) before meeting the order, so the work is one order-keyed join.
    """
    return order_rollup(t).select("order_id", "items", "addons", "item_adj", "order_adj", "total")


def line_subtotals(t: Tables) -> DataFrame:
    """Per distinct line of an existing order: the unrounded compounding subtotal
    (line plus add-ons, then the line's stored adjustments in id order, floored at 0)."""
    o = _orders(t).select("order_id", "adjustments")
    lines = valued_lines(t).join(o, "order_id", "left")
    own = F.filter(F.coalesce(F.col("adjustments"), F.array()), lambda a: a["order_item_id"] == F.col("id"))
    folded = fold_adjustments(F.col("line_value") + F.col("addon_value"), own)
    return lines.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        F.greatest(folded, F.lit(0).cast(WORK)).alias("line_subtotal"),
    )


@table_query
def item_subtotals(t: Tables) -> DataFrame:
    """Compounding line subtotal, rounded half up to cents only at the end."""
    return line_subtotals(t).select(
        "order_item_id", "order_id", F.round("line_subtotal", 2).cast(MONEY).alias("subtotal")
    )


def order_subtotal_frame(t: Tables) -> DataFrame:
    """Per order: the sum of its unrounded line subtotals and the folded order subtotal."""
    return order_rollup(t)


@table_query
def order_subtotals(t: Tables) -> DataFrame:
    """Compounding order subtotal: line subtotals, then order adjustments in id order,
    floored at 0 once and rounded half up at the end."""
    return order_subtotal_frame(t).select("order_id", "subtotal")


# --- rules -------------------------------------------------------------------------------


def rules(t: Tables) -> DataFrame:
    """Price rules flattened into ``r_``-prefixed columns."""
    pc = t.price_component
    return pc.select(
        F.col("id").alias("rule_id"),
        F.col("price_type").alias("r_type"),
        F.col("from_date").alias("r_from"),
        F.col("thru_date").alias("r_thru"),
        F.col("amount").alias("r_amount"),
        F.col("percentage").alias("r_pct"),
        F.col("product_id").alias("r_product"),
        F.col("product_feature_id").alias("r_feature"),
        F.col("product_category_id").alias("r_category"),
        F.col("quantity_break").isNotNull().alias("r_has_q"),
        F.col("quantity_break.from_quantity").alias("r_qfrom"),
        F.col("quantity_break.thru_quantity").alias("r_qthru"),
        F.col("order_value").isNotNull().alias("r_has_v"),
        F.col("order_value.from_amount").alias("r_vfrom"),
        F.col("order_value.thru_amount").alias("r_vthru"),
        F.col("restaurant_id").alias("r_restaurant"),
        F.col("membership_id").alias("r_membership"),
        F.col("voucher_id").alias("r_voucher"),
        F.col("vendor_id").alias("r_vendor"),
    )


def _null(*cols: str) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNull()
    return out


def _in_band(has: str, lo: str, hi: str, value: Column) -> Column:
    return ~F.col(has) | ((F.col(lo) <= value) & (F.col(hi).isNull() | (value <= F.col(hi))))


def _null_or_eq(rule_col: str, value: Column) -> Column:
    return F.col(rule_col).isNull() | (F.col(rule_col) == value)


def _only_scope(**set_scopes: bool) -> Column:
    """Base rules whose given scopes are set and every other scope is NULL."""
    scopes = ["r_product", "r_feature", "r_category", "r_restaurant", "r_membership", "r_voucher", "r_vendor"]
    cond = ~F.col("r_has_q") & ~F.col("r_has_v")
    for s in scopes:
        cond = cond & (F.col(s).isNotNull() if set_scopes.get(s) else F.col(s).isNull())
    return cond


def _earliest(base: DataFrame, scope: str) -> DataFrame:
    """Base rules, each cut to the time when it is the earliest valid one of its ``scope`` (by
    from_date, then id): from when all earlier ones have ended.

    At most one is then valid at any time, so that a fact finds its price in one left join."""
    earlier = Window.partitionBy(scope).orderBy("r_from", "rule_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = base.filter(F.col("r_from").isNotNull()).withColumns({
        "__endless": F.coalesce(F.bool_or(F.col("r_thru").isNull()).over(earlier), F.lit(False)),
        "__ended": F.max("r_thru").over(earlier),
    })
    # greatest() skips NULL: the first rule keeps its start.
    cut = ranked.filter(~F.col("__endless")).withColumn("r_from", F.greatest("r_from", "__ended"))
    return cut.filter(F.col("r_thru").isNull() | (F.col("r_from") < F.col("r_thru"))).drop("__endless", "__ended")


def _order_times(t: Tables) -> DataFrame:
    return t.food_order.select(F.col("id").alias("order_id"), F.col("ordered_at").alias("at"))


@table_query
def product_base_prices(t: Tables) -> DataFrame:
    """Per line of an existing order: its product's base price at order time.

    Candidates are base rules scoped to the product alone with from <= t < thru (NULL
    open); the earliest from_date wins, then the lowest id.  Lines without one are
    'no_price'."""
    lines = valued_lines(t).select(F.col("id").alias("order_item_id"), "order_id", "product_id", "unit_price")
    facts = lines.join(_order_times(t), "order_id")
    base = rules(t).filter((F.col("r_type") == 1) & F.col("r_amount").isNotNull() & _only_scope(r_product=True))
    first = _earliest(base.withColumnRenamed("r_product", "product_id"), "product_id")
    best = interval_join(facts, first, ["product_id"], "at", "r_from", "r_thru", end_inclusive=False, how="left")
    return best.select(
        "order_item_id",
        "product_id",
        "at",
        "rule_id",
        F.col("r_amount").cast(MONEY).alias("base_price"),
        F.when(F.col("rule_id").isNull(), "no_price").otherwise("priced").alias("status"),
        (F.col("r_amount") == F.col("unit_price")).alias("matches_stored"),
    )


def addon_entries(t: Tables, once: bool = False, orders: DataFrame | None = None) -> DataFrame:
    """One row per add-on entry of each line; a feature may be entered more than once.

    With ``once``, each feature of a line has one row, and no quantity.  ``orders`` (order_id and
    other columns) are joined to the lines, of which there are fewer than entries."""
    # Listed on the raw rows, so that the entries' prices and remarks are neither read nor shuffled.
    if once:
        entries, columns = F.array_distinct("features.product_feature_id"), [F.col("f").alias("product_feature_id")]
    else:
        entries = F.arrays_zip("features.product_feature_id", "features.quantity")
        columns = ["f.product_feature_id", F.col("f.quantity").alias("addon_quantity")]
    filled = t.with_frames(order_item=t.order_item.filter(F.size("features.product_feature_id") > 0))
    lines = valued_lines(filled, entries.alias("entries")).withColumnRenamed("id", "order_item_id")
    keys = ["order_item_id", "order_id", "product_id"]
    if orders is not None:
        lines = lines.join(orders, "order_id")
        keys += [c for c in orders.columns if c != "order_id"]
    return lines.select(*keys, F.explode("entries").alias("f")).select(*keys, *columns)


def _addons(t: Tables, once: bool = False, orders: DataFrame | None = None) -> DataFrame:
    """The distinct (line, add-on feature, quantity) entries: a rule applies to an add-on
    once, if the quantity of any of its entries fits the rule's band.

    With ``once``, the distinct (line, add-on feature) pairs; ``orders`` as for ``addon_entries``."""
    entries = addon_entries(t, once, orders)
    return entries if once else entries.distinct()


@table_query
def feature_base_prices(t: Tables) -> DataFrame:
    """Per add-on entry: its feature's base price at order time, 0.00 without a rule."""
    facts = _addons(t, once=True, orders=_order_times(t))
    base = rules(t).filter((F.col("r_type") == 1) & F.col("r_amount").isNotNull() & _only_scope(r_feature=True))
    first = _earliest(base.withColumnRenamed("r_feature", "product_feature_id"), "product_feature_id")
    best = interval_join(facts, first, ["product_feature_id"], "at", "r_from", "r_thru", end_inclusive=False, how="left")
    return best.select(
        "order_item_id",
        "product_feature_id",
        "rule_id",
        F.coalesce(F.col("r_amount"), zero_money()).cast(MONEY).alias("base_price"),
    )


def _running(as_of: dt.datetime | str, end_inclusive: bool) -> Column:
    return valid_at(timestamp_value(as_of), F.col("r_from"), F.col("r_thru"), end_inclusive)


def feature_prices_at(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Per feature with a base price at one time: (product_feature_id, feature_price), chosen
    as in ``feature_base_prices``."""
    base = rules(t).filter((F.col("r_type") == 1) & F.col("r_amount").isNotNull() & _only_scope(r_feature=True) & _running(as_of, False))
    first = F.min_by("r_amount", F.struct("r_from", "rule_id"))
    return base.groupBy(F.col("r_feature").alias("product_feature_id")).agg(first.alias("feature_price"))


def product_offers_at(t: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Discounts and surcharges at one time on single portions of a product, for anybody.

    One row per rule: product_id and ``offer``, an adjustment with the restaurant that it is
    limited to, if any.
    """
    automatic = _null("r_feature", "r_category", "r_membership", "r_voucher", "r_vendor") & ~F.col("r_has_v")
    offers = rules(t).filter(
        F.col("r_type").isin(2, 3) & F.col("r_product").isNotNull() & automatic & _in_band("r_has_q", "r_qfrom", "r_qthru", F.lit(1)) & _running(as_of, True)
    )
    adjustment = F.struct(
        F.col("rule_id").alias("id"),
        F.when(F.col("r_type") == 2, 1).otherwise(2).alias("adjustment_type"),
        F.col("r_amount").alias("amount"),
        F.col("r_pct").alias("percentage"),
        F.col("r_restaurant").alias("restaurant_id"),
    )
    return offers.select(F.col("r_product").alias("product_id"), adjustment.alias("offer"))


def active_plans(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Per order: the member's subscription covering ordered_at (inclusive), lowest id.

    ``orders`` may give the orders (order_id, member_id, ordered_at) with more columns to keep."""
    orders = _orders(t).select("order_id", "member_id", "ordered_at") if orders is None else orders
    subs = t.monthly_subscription.select(
        "member_id",
        F.col("id").alias("s_id"),
        F.col("membership_id").alias("s_plan"),
        F.col("from_date").alias("s_from"),
        F.col("thru_date").alias("s_thru"),
    )
    times = orders.select("order_id", "member_id", "ordered_at")
    joined = interval_join(times, subs, ["member_id"], "ordered_at", "s_from", "s_thru", end_inclusive=True)
    picked = joined.groupBy("order_id").agg(
        F.min("s_id").alias("subscription_id"), F.min_by("s_plan", "s_id").alias("membership_id")
    )
    return orders.join(picked, "order_id", "left")


@table_query
def active_subscriptions(t: Tables) -> DataFrame:
    """Per order: the ordering member's subscription covering the order time, if any."""
    return active_plans(t).drop("ordered_at")


def order_context(t: Tables) -> DataFrame:
    """Orders with time, restaurant, delivery vendor and the member's plan at that time."""
    orders = _orders(t).select("order_id", "member_id", "restaurant_id", "ordered_at", "vendor_id")
    return active_plans(t, orders).select(
        "order_id",
        "member_id",
        "restaurant_id",
        F.col("ordered_at").alias("at"),
        "vendor_id",
        F.col("membership_id").alias("plan"),
    )


def _line_context(t: Tables) -> DataFrame:
    lines = valued_lines(t).select(F.col("id").alias("order_item_id"), "order_id", "product_id", "quantity")
    return lines.join(order_context(t), "order_id")


def _adjustment_cols(*keys: str, vendor_type: bool = False) -> list[Column]:
    kind = F.when(F.col("r_type") == 2, 1)
    kind = kind.when(F.col("r_vendor").isNotNull(), 4).otherwise(2) if vendor_type else kind.otherwise(2)
    return [
        *[F.col(k) for k in keys],
        "rule_id",
        kind.cast("int").alias("adjustment_type"),
        F.col("r_amount").alias("amount"),
        F.col("r_pct").alias("percentage"),
    ]


def _held(t: Tables, facts: DataFrame, found: DataFrame, scope: str, key: str) -> DataFrame:
    """Facts (with their time ``at``) and in ``held`` the list of the rules ``found`` that may be
    valid then, in the order of their ids but for two runs.

    A fact looks up two lists: the rules whose ``scope`` is its ``key`` in its month, and those
    without that scope of its day.  So facts aren't copied, and no key holds more than a day
    or one key's month.
    """
    first, last = t.food_order.agg(F.min("ordered_at"), F.max("ordered_at")).first()
    if first is None:
        return facts.withColumn("held", F.array().cast(T.ArrayType(found.schema))).limit(0)
    own = valid_lists(found.filter(F.col(scope).isNotNull()), [scope], "r_from", "r_thru", first, last, "month", "__own")
    others = valid_lists(found.filter(F.col(scope).isNull()), [], "r_from", "r_thru", first, last, "day", "__others")
    owned = facts.withColumn("__month", F.trunc("at", "month")).join(own.withColumnRenamed(scope, key), [key, "__month"], "left")
    joined = owned.withColumn("__day", F.to_date("at")).join(others, "__day", "left")
    lists = F.concat(*[F.coalesce(F.col(c), F.array()) for c in ("__own", "__others")])
    return joined.select(*facts.columns, lists.alias("held"))


def _applies(r: Column, fits: Callable[[Column], Column]) -> Column:
    return valid_at(F.col("at"), r["r_from"], r["r_thru"], True) & fits(r)


def _listed(t: Tables, facts: DataFrame, found: DataFrame, scope: str, key: str, fits: Callable[[Column], Column]) -> DataFrame:
    """Facts with the rules that are valid and fit in the list ``fitting``."""
    held = _held(t, facts, found, scope, key)
    return held.select(*facts.columns, F.filter("held", lambda r: _applies(r, fits)).alias("fitting"))


def _each(t: Tables, facts: DataFrame, found: DataFrame, scope: str, key: str, fits: Callable[[Column], Column]) -> DataFrame:
    """One row per fact and rule that is valid and fits, with the rule's columns.

    Rules are judged as rows, in compiled code; within a list each would be interpreted.
    """
    held = _held(t, facts, found, scope, key).select(*facts.columns, F.explode("held").alias("__r"))
    return held.filter(_applies(F.col("__r"), fits)).select(*facts.columns, "__r.*")


def _scopes_fit(r: Column, scopes: dict[str, str]) -> Column:
    return reduce(and_, [r[scope].isNull() | (r[scope] == F.col(c)) for scope, c in scopes.items()])


def item_rule_lists(t: Tables, facts: DataFrame, form: Callable[..., DataFrame] = _listed) -> DataFrame:
    """Line facts (product_id, quantity, at, restaurant_id, plan) with the item-level rules that
    match each line: in the list ``fitting``, or in the ``form`` given."""
    item_rules = rules(t).filter(
        F.col("r_type").isin(2, 3)
        & _null("r_feature", "r_category", "r_vendor", "r_voucher")
        & ~F.col("r_has_v")
        & (F.col("r_product").isNotNull() | _null("r_restaurant", "r_membership"))
    )

    def fits(r: Column) -> Column:
        in_band = ~r["r_has_q"] | ((r["r_qfrom"] <= F.col("quantity")) & (r["r_qthru"].isNull() | (F.col("quantity") <= r["r_qthru"])))
        return in_band & _scopes_fit(r, {"r_restaurant": "restaurant_id", "r_membership": "plan"})

    # The other scopes are NULL in all of these rules.
    item_rules = item_rules.drop("r_feature", "r_category", "r_vendor", "r_voucher", "r_has_v", "r_vfrom", "r_vthru")
    return form(t, facts, item_rules, "r_product", "product_id", fits)


@table_query
def item_adjustments(t: Tables) -> DataFrame:
    """Per line: one discount (1) or surcharge (2) for every matching item-level rule."""
    return item_rule_lists(t, _line_context(t), _each).select(*_adjustment_cols("order_item_id"))


def match_feature_rules(t: Tables, facts: DataFrame) -> DataFrame:
    """Feature-scoped rules matched to add-on facts (order_item_id, product_feature_id,
    product_id, addon_quantity, at, restaurant_id, plan)."""
    feat_rules = rules(t).filter(
        F.col("r_type").isin(2, 3)
        & F.col("r_feature").isNotNull()
        & _null("r_category", "r_vendor", "r_voucher")
        & ~F.col("r_has_v")
    ).withColumnRenamed("r_feature", "product_feature_id")
    residual = (
        _null_or_eq("r_product", F.col("product_id"))
        & _in_band("r_has_q", "r_qfrom", "r_qthru", F.col("addon_quantity"))
        & _null_or_eq("r_restaurant", F.col("restaurant_id"))
        & _null_or_eq("r_membership", F.col("plan"))
    )
    matched = interval_join(
        facts, feat_rules, ["product_feature_id"], "at", "r_from", "r_thru", end_inclusive=True, extra=residual
    )
    return matched.dropDuplicates(["order_item_id", "product_feature_id", "rule_id"])


@table_query
def feature_adjustments(t: Tables) -> DataFrame:
    """Per add-on: one discount or surcharge for every matching feature-scoped rule; the
    adjustment lands on the parent line."""
    facts = _addons(t).join(order_context(t), "order_id")
    return match_feature_rules(t, facts).select(*_adjustment_cols("order_item_id", "product_feature_id"))


def _order_facts(t: Tables) -> DataFrame:
    sub = order_subtotal_frame(t).select("order_id", "lines_subtotal_work", F.col("subtotal").alias("order_subtotal"))
    return order_context(t).join(sub, "order_id")


def order_rule_lists(t: Tables, facts: DataFrame, value: str, form: Callable[..., DataFrame] = _listed) -> DataFrame:
    """Order facts (at, restaurant_id, plan, vendor_id and the ``value`` that bands refer to) with
    the order-level rules that match each order: in the list ``fitting``, or in the ``form`` given."""

    def fits(r: Column) -> Column:
        in_band = ~r["r_has_v"] | ((r["r_vfrom"] <= F.col(value)) & (r["r_vthru"].isNull() | (F.col(value) <= r["r_vthru"])))
        return in_band & _scopes_fit(r, {"r_restaurant": "restaurant_id", "r_membership": "plan", "r_vendor": "vendor_id"})

    return form(t, facts, order_rules(t), "r_restaurant", "restaurant_id", fits)


def order_rules(t: Tables) -> DataFrame:
    return rules(t).filter(
        F.col("r_type").isin(2, 3) & _null("r_product", "r_feature", "r_category", "r_voucher") & ~F.col("r_has_q")
    )


@table_query
def order_adjustments(t: Tables) -> DataFrame:
    """Per order: one adjustment for every matching order-level rule, judged against the
    sum of its line subtotals: discount (1), vendor-scoped shipping (4) or surcharge (2)."""
    matched = order_rule_lists(t, _order_facts(t), "lines_subtotal_work", _each)
    return matched.select(*_adjustment_cols("order_id", vendor_type=True))


# --- vouchers ------------------------------------------------------------------------------


def open_grants(t: Tables) -> DataFrame:
    """voucher_id, member_id and distribution_id of grants that are neither redeemed nor
    used up by a settlement whose order has no invoice yet."""
    grants = t.voucher.select(F.col("id").alias("voucher_id"), F.explode("grants").alias("g"))
    free = grants.filter(F.col("g.redeemed_invoice_id").isNull())
    return free.select("voucher_id", "g.member_id", "g.distribution_id").join(
        t.voucher_settlement.select("distribution_id"), "distribution_id", "left_anti"
    )


def holdings(t: Tables) -> DataFrame:
    """Per (member, voucher): the number of open grants."""
    return open_grants(t).groupBy("member_id", "voucher_id").agg(F.count("*").alias("holdings"))


def holder_tables(t: Tables) -> Tables:
    """The tables narrowed to orders (and their lines) of members holding an unredeemed
    grant: only those orders can have voucher candidates, so contexts and subtotals
    are computed for them alone."""
    holders = holdings(t).select("member_id").distinct()
    orders = t.food_order.join(holders, "member_id", "left_semi")
    lines = t.order_item.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    return t.with_frames(food_order=orders, order_item=lines)


def _entitlements(t: Tables, rule_filter: Column) -> DataFrame:
    """Voucher rules paired with the members holding an unredeemed grant of the voucher."""
    vr = rules(t).filter(F.col("r_voucher").isNotNull() & rule_filter).withColumn("voucher_id", F.col("r_voucher"))
    return vr.join(holdings(t), "voucher_id")


def _item_candidates(t: Tables, facts: DataFrame | None = None) -> DataFrame:
    ent = _entitlements(
        t, F.col("r_product").isNotNull() & _null("r_feature", "r_category", "r_vendor") & ~F.col("r_has_v")
    ).withColumnRenamed("r_product", "product_id")
    residual = (
        _in_band("r_has_q", "r_qfrom", "r_qthru", F.col("quantity"))
        & _null_or_eq("r_restaurant", F.col("restaurant_id"))
        & _null_or_eq("r_membership", F.col("plan"))
    )
    facts = _line_context(holder_tables(t)) if facts is None else facts
    return interval_join(
        facts, ent, ["member_id", "product_id"], "at", "r_from", "r_thru", end_inclusive=True, extra=residual
    )


@table_query
def item_voucher_candidates(t: Tables) -> DataFrame:
    """Per line: voucher rules for exactly its product whose voucher the member holds."""
    return _item_candidates(t).select("order_item_id", "rule_id", "voucher_id", F.col("holdings").cast("bigint"))


def _feature_candidates(t: Tables, facts: DataFrame | None = None) -> DataFrame:
    ent = _entitlements(
        t, F.col("r_feature").isNotNull() & _null("r_product", "r_category", "r_vendor") & ~F.col("r_has_v")
    ).withColumnRenamed("r_feature", "product_feature_id")
    if facts is None:
        h = holder_tables(t)
        facts = _addons(h).join(order_context(h), "order_id")
    residual = (
        _in_band("r_has_q", "r_qfrom", "r_qthru", F.col("addon_quantity"))
        & _null_or_eq("r_restaurant", F.col("restaurant_id"))
        & _null_or_eq("r_membership", F.col("plan"))
    )
    matched = interval_join(
        facts, ent, ["member_id", "product_feature_id"], "at", "r_from", "r_thru", end_inclusive=True, extra=residual
    )
    return matched.dropDuplicates(["order_item_id", "product_feature_id", "rule_id"])


@table_query
def feature_voucher_candidates(t: Tables) -> DataFrame:
    """Per add-on: voucher rules naming its feature and no product, voucher held."""
    return _feature_candidates(t).select(
        "order_item_id", "product_feature_id", "rule_id", "voucher_id", F.col("holdings").cast("bigint")
    )


def _order_candidates(t: Tables, facts: DataFrame | None = None) -> DataFrame:
    ent = _entitlements(t, _null("r_product", "r_feature", "r_category") & ~F.col("r_has_q"))
    residual = (
        _in_band("r_has_v", "r_vfrom", "r_vthru", F.col("order_subtotal"))
        & _null_or_eq("r_restaurant", F.col("restaurant_id"))
        & _null_or_eq("r_membership", F.col("plan"))
        & _null_or_eq("r_vendor", F.col("vendor_id"))
    )
    facts = _order_facts(holder_tables(t)) if facts is None else facts
    return interval_join(facts, ent, ["member_id"], "at", "r_from", "r_thru", end_inclusive=True, extra=residual)


@table_query
def order_voucher_candidates(t: Tables) -> DataFrame:
    """Per order: order-level voucher rules whose voucher the member holds, judged
    against the order's compounding subtotal."""
    return _order_candidates(t).select("order_id", "rule_id", "voucher_id", F.col("holdings").cast("bigint"))


def _voucher_remaining(t: Tables) -> DataFrame:
    """Per voucher: uses left under its limit (NULL when unlimited)."""
    still_open = open_grants(t).groupBy("voucher_id").agg(F.count("*").alias("n"))
    used = F.size("grants") - F.coalesce("n", F.lit(0))
    vouchers = t.voucher.select(F.col("id").alias("voucher_id"), "usage_limit", "grants")
    return vouchers.join(still_open, "voucher_id", "left").select("voucher_id", (F.col("usage_limit") - used).alias("remaining"))


@table_query
def allocate_vouchers(t: Tables) -> DataFrame:
    """Give each line, add-on and order at most one voucher, within grants and limits.

    Each target keeps only its lowest-rule_id candidate.  Settling targets one at a time
    (items and add-ons by (ordered_at, line, feature NULL first), then orders by
    (ordered_at, order)) is equivalent to two rank filters: a member's k-th target of a
    voucher can succeed only while k <= its unredeemed grants, and a limited voucher
    accepts the first ``remaining`` of those member-eligible targets, since failures
    consume nothing and once the voucher is used up nothing more succeeds.  The k-th
    success of a member consumes its k-th lowest unredeemed distribution_id.  Targets that an
    earlier run has settled get no second voucher.
    """
    # The holders' order context feeds all three candidate sets, and each (small)
    # candidate set is read several times below: write each of them once.
    h = holder_tables(t)
    ctx = materialize(order_context(h))
    lines = valued_lines(h).select(F.col("id").alias("order_item_id"), "order_id", "product_id", "quantity")
    subtotals = order_rollup(h).select("order_id", "lines_subtotal_work", F.col("subtotal").alias("order_subtotal"))
    return allocate(
        t,
        materialize(_item_candidates(t, lines.join(ctx, "order_id"))),
        materialize(_feature_candidates(t, _addons(h).join(ctx, "order_id"))),
        materialize(_order_candidates(t, ctx.join(subtotals, "order_id"))),
    )


def allocate(t: Tables, item_cands: DataFrame, feature_cands: DataFrame, order_cands: DataFrame) -> DataFrame:
    """Settle voucher candidates of lines, add-ons and orders (see allocate_vouchers)."""
    items = item_cands.select(
        F.lit("item").alias("target"),
        "order_id",
        "order_item_id",
        F.lit(None).cast("bigint").alias("product_feature_id"),
        "member_id",
        "at",
        "rule_id",
        "voucher_id",
        F.col("holdings"),
    )
    feats = feature_cands.select(
        F.lit("feature").alias("target"),
        "order_id",
        "order_item_id",
        "product_feature_id",
        "member_id",
        "at",
        "rule_id",
        "voucher_id",
        "holdings",
    )
    orders = order_cands.select(
        F.lit("order").alias("target"),
        "order_id",
        F.lit(None).cast("bigint").alias("order_item_id"),
        F.lit(None).cast("bigint").alias("product_feature_id"),
        "member_id",
        "at",
        "rule_id",
        "voucher_id",
        "holdings",
    )
    keys = ["target", "order_id", "order_item_id", "product_feature_id", "member_id", "at"]
    best = (
        items.unionByName(feats)
        .unionByName(orders)
        .groupBy(*keys)
        .agg(F.min_by(F.struct("rule_id", "voucher_id", "holdings"), F.col("rule_id")).alias("c"))
        .select(*keys, "c.rule_id", "c.voucher_id", "c.holdings")
        .withColumn("phase", F.when(F.col("target") == "order", 1).otherwise(0))
    )
    settled = t.voucher_settlement.select(*[F.col(k).alias(f"__{k}") for k in keys[:4]])
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys[:4]]
    best = best.join(settled, reduce(and_, same), "left_anti")
    order = [
        F.col("phase"),
        F.col("at"),
        F.when(F.col("phase") == 0, F.col("order_item_id")).otherwise(F.col("order_id")),
        F.col("product_feature_id").asc_nulls_first(),
    ]
    per_member = Window.partitionBy("member_id", "voucher_id").orderBy(*order)
    # A member's targets of one voucher are numbered per (phase, day) bucket, so a member
    # with a very large share of all orders is not ranked in a single task.
    eligible = bucketed_positions(
        best,
        ["member_id", "voucher_id"],
        [F.col("phase"), F.to_date("at")],
        [F.col("at"), order[2], order[3]],
        name="member_rank",
    ).filter(F.col("member_rank") <= F.col("holdings"))
    eligible = eligible.join(_voucher_remaining(t), "voucher_id", "left")
    unlimited = eligible.filter(F.col("remaining").isNull())
    limited = bucketed_positions(
        eligible.filter(F.col("remaining").isNotNull()),
        ["voucher_id"],
        [F.col("phase"), F.to_date("at")],
        [F.col("at"), order[2], order[3]],
        name="voucher_rank",
    ).filter(F.col("voucher_rank") <= F.col("remaining")).drop("voucher_rank")
    won = unlimited.unionByName(limited)
    # At most ``holdings`` (a member's unredeemed grants) rows remain per key here.
    won = won.withColumn("grant_rank", F.row_number().over(per_member))
    free = open_grants(t).withColumn(
        "grant_rank", F.row_number().over(Window.partitionBy("member_id", "voucher_id").orderBy("distribution_id"))
    )
    return won.join(free, ["member_id", "voucher_id", "grant_rank"]).select(
        "target", "order_id", "order_item_id", "product_feature_id", "rule_id", "voucher_id", "distribution_id"
    )


# Reference SQL (DuckDB dialect) over views named after the tables; used by the tests.

ORDER_TOTALS_SQL = """
WITH li AS (
    SELECT DISTINCT ON (id) id, order_id, quantity * coalesce(unit_price, 0) AS v,
           coalesce(list_sum(list_transform(features, lambda f: f.quantity * coalesce(f.unit_price, 0))), 0) AS a
    FROM order_item
),
per AS (SELECT order_id, sum(v) AS items, sum(a) AS addons FROM li GROUP BY 1),
adj AS (SELECT o.id AS order_id, a.* FROM food_order o, unnest(o.adjustments) u(a)),
item_adj AS (
    SELECT adj.order_id, sum(CASE WHEN adj.adjustment_type = 1 THEN -1 ELSE 1 END *
        coalesce(adj.amount, adj.percentage * coalesce(li.v, 0), 0)) AS s
    FROM adj LEFT JOIN li ON li.id = adj.order_item_id AND li.order_id = adj.order_id
    WHERE adj.order_item_id IS NOT NULL GROUP BY 1
),
order_adj AS (
    SELECT adj.order_id, sum(CASE WHEN adj.adjustment_type = 1 THEN -1 ELSE 1 END *
        coalesce(adj.amount, adj.percentage * (coalesce(per.items, 0) + coalesce(per.addons, 0)), 0)) AS s
    FROM adj LEFT JOIN per ON per.order_id = adj.order_id
    WHERE adj.order_item_id IS NULL GROUP BY 1
)
SELECT o.id AS order_id,
       round(coalesce(per.items, 0), 2)::DECIMAL(18,2) AS items,
       round(coalesce(per.addons, 0), 2)::DECIMAL(18,2) AS addons,
       round(coalesce(ia.s, 0), 2)::DECIMAL(18,2) AS item_adj,
       round(coalesce(oa.s, 0), 2)::DECIMAL(18,2) AS order_adj,
       (round(coalesce(per.items, 0), 2) + round(coalesce(per.addons, 0), 2)
        + round(coalesce(ia.s, 0), 2) + round(coalesce(oa.s, 0), 2))::DECIMAL(18,2) AS total
FROM food_order o LEFT JOIN per ON per.order_id = o.id
LEFT JOIN item_adj ia ON ia.order_id = o.id LEFT JOIN order_adj oa ON oa.order_id = o.id
"""

ACTIVE_SUBSCRIPTIONS_SQL = """
SELECT o.id AS order_id, o.member_id,
       min(s.id) AS subscription_id,
       arg_min(s.membership_id, s.id) AS membership_id
FROM food_order o LEFT JOIN monthly_subscription s
  ON s.member_id = o.member_id AND s.from_date <= o.ordered_at AND o.ordered_at <= s.thru_date
GROUP BY 1, 2
"""

PRODUCT_BASE_PRICES_SQL = """
WITH li AS (SELECT DISTINCT ON (id) id, order_id, product_id, unit_price FROM order_item),
base AS (
    SELECT * FROM price_component
    WHERE price_type = 1 AND amount IS NOT NULL AND product_id IS NOT NULL AND product_feature_id IS NULL
      AND product_category_id IS NULL AND quantity_break IS NULL AND order_value IS NULL AND restaurant_id IS NULL
      AND membership_id IS NULL AND voucher_id IS NULL AND vendor_id IS NULL
),
m AS (
    SELECT li.id AS order_item_id, li.product_id, o.ordered_at AS "at", li.unit_price,
           arg_min(b.id, (b.from_date, b.id)) AS rule_id, arg_min(b.amount, (b.from_date, b.id)) AS base_price
    FROM li JOIN food_order o ON o.id = li.order_id
    LEFT JOIN base b ON b.product_id = li.product_id AND b.from_date <= o.ordered_at
         AND (b.thru_date IS NULL OR o.ordered_at < b.thru_date)
    GROUP BY 1, 2, 3, 4
)
SELECT order_item_id, product_id, "at", rule_id, base_price::DECIMAL(18,2) AS base_price,
       CASE WHEN rule_id IS NULL THEN 'no_price' ELSE 'priced' END AS status,
       base_price = unit_price AS matches_stored
FROM m
"""

SUBTOTALS_CTE = """li AS (
    SELECT DISTINCT ON (id) id, order_id, quantity * coalesce(unit_price, 0)
           + coalesce(list_sum(list_transform(features, lambda f: f.quantity * coalesce(f.unit_price, 0))), 0) AS v
    FROM order_item
),
line_sub AS (
    SELECT li.id AS order_item_id, li.order_id,
           greatest(list_reduce(
               list_sort(list_filter(coalesce(o.adjustments, []), lambda a: a.order_item_id = li.id)),
               lambda acc, a: (CASE WHEN a.amount IS NOT NULL THEN acc + CASE WHEN a.adjustment_type = 1 THEN -a.amount ELSE a.amount END
                                    WHEN a.percentage IS NOT NULL THEN acc * CASE WHEN a.adjustment_type = 1 THEN 1 - a.percentage ELSE 1 + a.percentage END
                                    ELSE acc END)::DECIMAL(28,10),
               li.v::DECIMAL(28,10)), 0) AS s
    FROM li LEFT JOIN food_order o ON o.id = li.order_id
),
order_sub AS (
    SELECT o.id AS order_id, coalesce(sum(ls.s), 0)::DECIMAL(28,10) AS lines_subtotal,
           greatest(list_reduce(
               list_sort(list_filter(any_value(o.adjustments), lambda a: a.order_item_id IS NULL)),
               lambda acc, a: (CASE WHEN a.amount IS NOT NULL THEN acc + CASE WHEN a.adjustment_type = 1 THEN -a.amount ELSE a.amount END
                                    WHEN a.percentage IS NOT NULL THEN acc * CASE WHEN a.adjustment_type = 1 THEN 1 - a.percentage ELSE 1 + a.percentage END
                                    ELSE acc END)::DECIMAL(28,10),
               coalesce(sum(ls.s), 0)::DECIMAL(28,10)), 0) AS s
    FROM food_order o LEFT JOIN line_sub ls ON ls.order_id = o.id GROUP BY o.id
)"""

ITEM_SUBTOTALS_SQL = f"""
WITH {SUBTOTALS_CTE}
SELECT order_item_id, order_id, round(s, 2)::DECIMAL(18,2) AS subtotal FROM line_sub
"""

ORDER_SUBTOTALS_SQL = f"""
WITH {SUBTOTALS_CTE}
SELECT order_id, round(s, 2)::DECIMAL(18,2) AS subtotal FROM order_sub
"""

FEATURE_BASE_PRICES_SQL = """
WITH li AS (SELECT DISTINCT ON (id) id, order_id, features FROM order_item),
a AS (SELECT DISTINCT li.id AS order_item_id, u.f.product_feature_id AS product_feature_id, o.ordered_at AS t
      FROM li JOIN food_order o ON o.id = li.order_id, unnest(li.features) u(f)),
base AS (
    SELECT * FROM price_component
    WHERE price_type = 1 AND amount IS NOT NULL AND product_feature_id IS NOT NULL AND product_id IS NULL
      AND product_category_id IS NULL AND quantity_break IS NULL AND order_value IS NULL AND restaurant_id IS NULL
      AND membership_id IS NULL AND voucher_id IS NULL AND vendor_id IS NULL
)
SELECT a.order_item_id, a.product_feature_id, arg_min(b.id, (b.from_date, b.id)) AS rule_id,
       coalesce(arg_min(b.amount, (b.from_date, b.id)), 0)::DECIMAL(18,2) AS base_price
FROM a LEFT JOIN base b ON b.product_feature_id = a.product_feature_id AND b.from_date <= a.t
     AND (b.thru_date IS NULL OR a.t < b.thru_date)
GROUP BY 1, 2
"""

ORDER_CONTEXT_CTE = """plan AS (
    SELECT o.id AS order_id, arg_min(s.membership_id, s.id) AS plan
    FROM food_order o JOIN monthly_subscription s
      ON s.member_id = o.member_id AND s.from_date <= o.ordered_at AND o.ordered_at <= s.thru_date
    GROUP BY 1
),
ctx AS (
    SELECT o.id AS order_id, o.member_id, o.restaurant_id, o.ordered_at AS t, o.delivery.vendor_id AS vendor_id, plan.plan
    FROM food_order o LEFT JOIN plan ON plan.order_id = o.id
)"""

ITEM_ADJUSTMENTS_SQL = f"""
WITH {ORDER_CONTEXT_CTE},
li AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_item)
SELECT li.id AS order_item_id, r.id AS rule_id, (CASE WHEN r.price_type = 2 THEN 1 ELSE 2 END)::INT AS adjustment_type,
       r.amount, r.percentage
FROM li JOIN ctx ON ctx.order_id = li.order_id JOIN price_component r
  ON r.price_type IN (2, 3) AND r.product_feature_id IS NULL AND r.product_category_id IS NULL AND r.order_value IS NULL
 AND r.vendor_id IS NULL AND r.voucher_id IS NULL
 AND (r.product_id IS NULL OR r.product_id = li.product_id)
 AND (r.quantity_break IS NULL OR (r.quantity_break.from_quantity <= li.quantity
      AND (r.quantity_break.thru_quantity IS NULL OR li.quantity <= r.quantity_break.thru_quantity)))
 AND (r.restaurant_id IS NULL OR r.restaurant_id = ctx.restaurant_id)
 AND (r.membership_id IS NULL OR r.membership_id = ctx.plan)
 AND ((r.restaurant_id IS NULL AND r.membership_id IS NULL) OR r.product_id IS NOT NULL)
 AND r.from_date <= ctx.t AND (r.thru_date IS NULL OR ctx.t <= r.thru_date)
"""

ORDER_ADJUSTMENTS_SQL = f"""
WITH {ORDER_CONTEXT_CTE}, {SUBTOTALS_CTE}
SELECT ctx.order_id, r.id AS rule_id,
       (CASE WHEN r.price_type = 2 THEN 1 WHEN r.vendor_id IS NOT NULL THEN 4 ELSE 2 END)::INT AS adjustment_type,
       r.amount, r.percentage
FROM ctx JOIN order_sub os ON os.order_id = ctx.order_id JOIN price_component r
  ON r.price_type IN (2, 3) AND r.product_id IS NULL AND r.product_feature_id IS NULL AND r.product_category_id IS NULL
 AND r.quantity_break IS NULL AND r.voucher_id IS NULL
 AND (r.order_value IS NULL OR (r.order_value.from_amount <= os.lines_subtotal
      AND (r.order_value.thru_amount IS NULL OR os.lines_subtotal <= r.order_value.thru_amount)))
 AND (r.restaurant_id IS NULL OR r.restaurant_id = ctx.restaurant_id)
 AND (r.membership_id IS NULL OR r.membership_id = ctx.plan)
 AND (r.vendor_id IS NULL OR r.vendor_id = ctx.vendor_id)
 AND r.from_date <= ctx.t AND (r.thru_date IS NULL OR ctx.t <= r.thru_date)
"""

HOLDINGS_CTE = """holdings AS (
    SELECT u.g.member_id AS member_id, v.id AS voucher_id, count(*) AS n
    FROM voucher v, unnest(v.grants) u(g) WHERE u.g.redeemed_invoice_id IS NULL GROUP BY 1, 2
)"""

ITEM_VOUCHER_CANDIDATES_SQL = f"""
WITH {ORDER_CONTEXT_CTE}, {HOLDINGS_CTE},
li AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_item)
SELECT li.id AS order_item_id, r.id AS rule_id, r.voucher_id, h.n::BIGINT AS holdings
FROM li JOIN ctx ON ctx.order_id = li.order_id JOIN price_component r
  ON r.voucher_id IS NOT NULL AND r.product_id = li.product_id AND r.product_feature_id IS NULL
 AND r.product_category_id IS NULL AND r.order_value IS NULL AND r.vendor_id IS NULL
 AND (r.quantity_break IS NULL OR (r.quantity_break.from_quantity <= li.quantity
      AND (r.quantity_break.thru_quantity IS NULL OR li.quantity <= r.quantity_break.thru_quantity)))
 AND (r.restaurant_id IS NULL OR r.restaurant_id = ctx.restaurant_id)
 AND (r.membership_id IS NULL OR r.membership_id = ctx.plan)
 AND r.from_date <= ctx.t AND (r.thru_date IS NULL OR ctx.t <= r.thru_date)
JOIN holdings h ON h.member_id = ctx.member_id AND h.voucher_id = r.voucher_id
"""

ORDER_VOUCHER_CANDIDATES_SQL = f"""
WITH {ORDER_CONTEXT_CTE}, {HOLDINGS_CTE}, {SUBTOTALS_CTE}
SELECT ctx.order_id, r.id AS rule_id, r.voucher_id, h.n::BIGINT AS holdings
FROM ctx JOIN order_sub os ON os.order_id = ctx.order_id JOIN price_component r
  ON r.voucher_id IS NOT NULL AND r.product_id IS NULL AND r.product_feature_id IS NULL AND r.product_category_id IS NULL
 AND r.quantity_break IS NULL
 AND (r.order_value IS NULL OR (r.order_value.from_amount <= round(os.s, 2)
      AND (r.order_value.thru_amount IS NULL OR round(os.s, 2) <= r.order_value.thru_amount)))
 AND (r.restaurant_id IS NULL OR r.restaurant_id = ctx.restaurant_id)
 AND (r.membership_id IS NULL OR r.membership_id = ctx.plan)
 AND (r.vendor_id IS NULL OR r.vendor_id = ctx.vendor_id)
 AND r.from_date <= ctx.t AND (r.thru_date IS NULL OR ctx.t <= r.thru_date)
JOIN holdings h ON h.member_id = ctx.member_id AND h.voucher_id = r.voucher_id
"""

ADDON_CONTEXT_CTE = """addon AS (
    SELECT DISTINCT li.id AS order_item_id, li.order_id, li.product_id, u.f.product_feature_id AS product_feature_id,
           first(u.f.quantity) OVER (PARTITION BY li.id, u.f.product_feature_id) AS addon_quantity
    FROM (SELECT DISTINCT ON (id) * FROM order_item) li, unnest(li.features) u(f)
)"""

FEATURE_ADJUSTMENTS_SQL = f"""
WITH {ORDER_CONTEXT_CTE}, {ADDON_CONTEXT_CTE}
SELECT a.order_item_id, a.product_feature_id, r.id AS rule_id,
       (CASE WHEN r.price_type = 2 THEN 1 ELSE 2 END)::INT AS adjustment_type, r.amount, r.percentage
FROM addon a JOIN ctx ON ctx.order_id = a.order_id JOIN price_component r
  ON r.price_type IN (2, 3) AND r.product_feature_id = a.product_feature_id AND r.product_category_id IS NULL
 AND r.order_value IS NULL AND r.vendor_id IS NULL AND r.voucher_id IS NULL
 AND (r.product_id IS NULL OR r.product_id = a.product_id)
 AND (r.quantity_break IS NULL OR (r.quantity_break.from_quantity <= a.addon_quantity
      AND (r.quantity_break.thru_quantity IS NULL OR a.addon_quantity <= r.quantity_break.thru_quantity)))
 AND (r.restaurant_id IS NULL OR r.restaurant_id = ctx.restaurant_id)
 AND (r.membership_id IS NULL OR r.membership_id = ctx.plan)
 AND r.from_date <= ctx.t AND (r.thru_date IS NULL OR ctx.t <= r.thru_date)
"""

FEATURE_VOUCHER_CANDIDATES_SQL = f"""
WITH {ORDER_CONTEXT_CTE}, {HOLDINGS_CTE}, {ADDON_CONTEXT_CTE}
SELECT a.order_item_id, a.product_feature_id, r.id AS rule_id, r.voucher_id, h.n::BIGINT AS holdings
FROM addon a JOIN ctx ON ctx.order_id = a.order_id JOIN price_component r
  ON r.voucher_id IS NOT NULL AND r.product_feature_id = a.product_feature_id AND r.product_id IS NULL
 AND r.product_category_id IS NULL AND r.order_value IS NULL AND r.vendor_id IS NULL
 AND (r.quantity_break IS NULL OR (r.quantity_break.from_quantity <= a.addon_quantity
      AND (r.quantity_break.thru_quantity IS NULL OR a.addon_quantity <= r.quantity_break.thru_quantity)))
 AND (r.restaurant_id IS NULL OR r.restaurant_id = ctx.restaurant_id)
 AND (r.membership_id IS NULL OR r.membership_id = ctx.plan)
 AND r.from_date <= ctx.t AND (r.thru_date IS NULL OR ctx.t <= r.thru_date)
JOIN holdings h ON h.member_id = ctx.member_id AND h.voucher_id = r.voucher_id
"""
