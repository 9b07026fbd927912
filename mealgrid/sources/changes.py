"""Applying change sets (appends, updates, deletes) to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.ids import assign_ids


def merge_changes(
    target: DataFrame,
    updates: DataFrame,
    deletes: DataFrame,
    appends: DataFrame,
    append_order: Sequence[Column],
    key: str = "id",
) -> DataFrame:
    """The table after a change set, with a ``change`` column per row.

    ``updates`` hold the key and the new values of the columns they change (the latest
    row per key should already be chosen); ``deletes`` hold keys; ``appends`` hold new
    rows without keys.  Deletes win over updates.  Appended rows keep supplied ids or get
    ids above the highest existing or supplied one, numbered in ``append_order``.  Ids never
    change.
    """
    cols = target.columns
    changed = [c for c in updates.columns if c != key]
    upd = updates.select(key, *[F.col(c).alias(f"__new_{c}") for c in changed], F.lit(True).alias("__upd"))
    kept = target.join(deletes.select(key).distinct(), key, "left_anti").join(upd, key, "left")
    kept = kept.select(
        *[F.when(F.col("__upd"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in cols],
        F.when(F.col("__upd"), "updated").otherwise("kept").alias("change"),
    )
    missing = [c for c in cols if c not in appends.columns]
    filled = appends.select(
        "*", *[F.lit(None).cast(target.schema[c].dataType).alias(c) for c in missing if c != key]
    )
    if key in appends.columns:
        supplied = filled.filter(F.col(key).isNotNull())
        fresh = filled.filter(F.col(key).isNull()).drop(key)
    else:
        supplied = None
        fresh = filled
    taken = target.select(key) if supplied is None else target.select(key).unionByName(supplied.select(key))
    numbered = assign_ids(fresh, taken, append_order, name=key)
    new_rows = numbered.select(*cols, F.lit("inserted").alias("change"))
    if supplied is not None:
        new_rows = new_rows.unionByName(supplied.select(*cols, F.lit("inserted").alias("change")))
    return kept.unionByName(new_rows)


def write_merged(result: DataFrame, path: str) -> DataFrame:
    """Write the merged table (without the change column) and return counts per change."""
    result.drop("change").write.mode("overwrite").parquet(path)
    return result.groupBy("change").agg(F.count("*").alias("rows"))


def append_rows(target: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """``target`` plus ``rows``; columns the rows omit take ``defaults`` or NULL."""
    defaults = defaults or {}
    filled = rows.select(
        *[
            F.col(c) if c in rows.columns else F.lit(defaults.get(c)).cast(target.schema[c].dataType).alias(c)
            for c in target.columns
        ]
    )
    return target.unionByName(filled)


def apply_updates(target: DataFrame, changes: DataFrame, key: str = "id", order: str | None = None) -> DataFrame:
    """``target`` with the columns named in ``changes`` replaced for matching keys; with
    ``order``, the latest change per key (by that column) wins."""
    cols = [c for c in changes.columns if c not in (key, order)]
    if order is not None:
        changes = changes.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__c")).select(
            key, *[F.col(f"__c.{c}").alias(c) for c in cols]
        )
    upd = changes.select(key, *[F.col(c).alias(f"__new_{c}") for c in cols], F.lit(True).alias("__hit"))
    joined = target.join(upd, key, "left")
    return joined.select(
        *[F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in target.columns]
    )


def apply_deletes(target: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """``target`` without the rows whose key is in ``keys``."""
    return target.join(keys.select(key).distinct(), key, "left_anti")
