"""Shared order-side frames: distinct lines, their values, invoices and adjustments.

Replayed rows (same id, same values) in ``order_item``, ``payment`` and ``feedback``
count once everywhere, so each frame here removes them first.  Lines are deduplicated
inside an ``order_id`` partitioning so that later joins and aggregations on the order
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.money import MONEY, WORK
from mealgrid.operators.partitions import spread
from mealgrid.sources.tables import Tables


def by_order(t: Tables, lines: DataFrame) -> DataFrame:
    """Rows of ``order_item`` hash-partitioned by order_id."""
    return spread(lines, ["order_id"], t.rows_read("order_item"))


def distinct_lines(t: Tables) -> DataFrame:
    """order_item without replays, hash-partitioned by order_id."""
    return by_order(t, t.order_item).dropDuplicates(["order_id", "id"])


def line_value() -> Column:
    """quantity x unit_price with a NULL price counting as 0."""
    return F.col("quantity") * F.coalesce(F.col("unit_price"), F.lit(0).cast(MONEY))


def addon_value(features: str = "features") -> Column:
    """Sum over a line's add-ons of quantity x unit_price (NULL price as 0).

    Only the two needed nested fields are zipped, so the scan skips the others."""
    pairs = F.arrays_zip(F.col(f"{features}.quantity"), F.col(f"{features}.unit_price"))
    return F.aggregate(
        pairs,
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, f: (
            acc + f["quantity"] * F.coalesce(f["unit_price"], F.lit(0).cast(MONEY))
        ).cast("decimal(38,2)"),
    )


def valued_lines(t: Tables, *more: Column) -> DataFrame:
    """Distinct lines with ``line_value``, ``addon_value``, ``has_addons`` and ``more`` columns.

    Values are computed on the raw rows before replays are dropped (replays are exact
    copies), so a caller that needs only the values lets the scan skip the add-on
    structs' other fields."""
    raw = t.order_item.select(
        "id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "features",
        line_value().cast("decimal(38,2)").alias("line_value"),
        addon_value().alias("addon_value"),
        (F.size("features") > 0).alias("has_addons"),
        *more,
    )
    return by_order(t, raw).dropDuplicates(["order_id", "id"])


def distinct_payments(t: Tables, condition: Column | None = None) -> DataFrame:
    """payment without replays; ``condition`` filters before deduplication (replays are
    exact copies, so this is equivalent) and can therefore reach the Parquet scan."""
    pay = t.payment if condition is None else t.payment.filter(condition)
    return pay.dropDuplicates(["id"])


def invoices(t: Tables) -> DataFrame:
    """One row per invoice id: invoice_id, payment_id, order_id, invoiced_at, amount."""
    return (
        t.payment.filter(F.col("invoice").isNotNull())
        .select(
            F.col("invoice.id").alias("invoice_id"),
            F.col("id").alias("payment_id"),
            F.col("invoice.order_id").alias("order_id"),
            F.col("invoice.invoiced_at").alias("invoiced_at"),
            F.col("invoice.amount").alias("amount"),
            "ref_no",
        )
        .dropDuplicates(["invoice_id"])
    )


def order_invoice_totals(t: Tables) -> DataFrame:
    """Per invoiced order: invoice count and summed amount."""
    return invoices(t).groupBy("order_id").agg(
        F.count("*").alias("invoices"), F.sum("amount").alias("invoiced")
    )


def distinct_feedback(t: Tables) -> DataFrame:
    return t.feedback.dropDuplicates(["id"])


def signed(adj_type: Column, value: Column) -> Column:
    """Discounts (adjustment type 1) subtract, every other type adds."""
    return F.when(adj_type == 1, -value).otherwise(value)


def fold_adjustments(start: Column, adjustments: Column) -> Column:
    """Apply adjustments to a running total in ascending adjustment id.

    An amount subtracts (type 1) or adds; a percentage p multiplies the running total
    by (1 - p) for type 1 or (1 + p) otherwise; an adjustment with neither counts 0.
    The total is kept at 10 decimal places; callers floor and round at the end.
    """
    # Structs sort by their first field, the id; array_sort would evaluate a comparison for each pair.
    ordered = F.sort_array(adjustments)

    def step(acc: Column, a: Column) -> Column:
        by_amount = acc + signed(a["adjustment_type"], a["amount"])
        one = F.lit(1).cast("decimal(6,4)")
        factor = F.when(a["adjustment_type"] == 1, one - a["percentage"]).otherwise(
            one + a["percentage"]
        )
        by_rate = acc * factor
        return (
            F.when(a["amount"].isNotNull(), by_amount)
            .when(a["percentage"].isNotNull(), by_rate)
            .otherwise(acc)
            .cast(WORK)
        )

    return F.aggregate(ordered, start.cast(WORK), step)


def floor_round(c: Column) -> Column:
    """Floor at zero once, then round half up to cents."""
    return F.round(F.greatest(c, F.lit(0).cast(WORK)), 2).cast(MONEY)
