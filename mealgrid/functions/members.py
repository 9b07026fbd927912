"""Member-side expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.sources.tables import Tables


def member_locations(t: Tables) -> DataFrame:
    """Per member with addresses: the city and state of the lowest address_id.

    Computed row-locally from the nested address list (no shuffle); is_primary is not
    consulted.  Members without addresses are absent.
    """
    # Zipping the needed address fields lets the scan read only those nested columns.
    first = F.array_min(
        F.arrays_zip(F.col("addresses.address_id"), F.col("addresses.city"), F.col("addresses.state"))
    )
    return (
        t.members.select(F.col("id").alias("member_id"), first.alias("loc"))
        .filter(F.col("loc").isNotNull())
        .select(
            "member_id",
            F.col("loc.address_id").alias("address_id"),
            F.col("loc.city").alias("city"),
            F.col("loc.state").alias("state"),
        )
    )
