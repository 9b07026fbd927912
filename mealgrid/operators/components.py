"""Connected components of a link table, wholly as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.session import materialize


def _step(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-link neighbours to the smallest node of each neighbourhood."""
    sides = links if larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    met = sides.join(least, "a")
    if larger_only:  # a node and all its smaller neighbours go to the smallest of them
        pairs = met.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    else:  # its larger neighbours go to the smallest
        pairs = met.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return pairs.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not itself its root, the
    smallest node that it is linked to over any number of links.

    Two alternating steps link each node to smaller and smaller nodes until every
    component is a star around its root; the number of rounds grows with the logarithm of
    a component's diameter.  Each round is written, so a lost executor costs one round.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        links = materialize(_step(_step(links, False), True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
