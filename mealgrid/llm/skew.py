"""Joining rows to per-group results when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large when it holds over 1/1000 of the rows, so there are under 1000 of them.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row per ``key``.

    ``size`` names the column of ``groups`` that counts the group's rows.  Groups with
    over a thousandth of all rows, fewer than a thousand by arithmetic, are broadcast, so
    their rows stay where they are.  All other groups meet their rows in a shuffle join in
    which no key is hot.  Both frames are read more than once: pass written tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_SHARE > total
    hot = F.broadcast(groups.filter(large))
    spread = rows.join(hot.select(key), key, "left_anti").join(groups.filter(~large), key)
    return rows.join(hot, key).unionByName(spread)
