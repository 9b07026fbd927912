"""Typed ingestion of the raw marketplace files with replay removal and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.session import work_dir
from mealgrid.sources.schemas import DDL

REPLAYED = ("order_item", "payment", "feedback")
FEEDBACK_STATUSES = ("VISIBLE", "HIDDEN", "REPORTED")


def quarantine_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per table, (rule name, condition that breaks it); a NULL condition passes."""
    return {
        "food_order": [("order_type", ~F.col("order_type").isin(1, 2))],
        "order_item": [
            ("quantity", F.col("quantity") <= 0),
            ("unit_price", F.col("unit_price").isNull() | (F.col("unit_price") <= 0)),
        ],
        "feedback": [
            ("rating", (F.col("rating") < 1) | (F.col("rating") > 10)),
            ("status", ~F.col("status").isin(*FEEDBACK_STATUSES)),
        ],
        "price_component": [
            ("value_xor", F.col("amount").isNull() == F.col("percentage").isNull()),
            ("dates", F.col("thru_date") <= F.col("from_date")),
        ],
        "monthly_subscription": [("dates", F.col("thru_date") <= F.col("from_date"))],
        "voucher": [("usage_limit", F.col("usage_limit") <= 0)],
    }


def _check_schema(spark: SparkSession, path: str, name: str) -> None:
    declared = spark.createDataFrame([], DDL[name]).schema
    found = spark.read.parquet(path).schema
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want != got:
        raise ValueError(f"{path}: columns or types differ from the declared schema of {name}: {got} != {want}")


def split_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a ``failed_rules`` array) of one table."""
    if name in REPLAYED:
        df = df.dropDuplicates(["id"])
    rules = quarantine_rules().get(name, [])
    if not rules:
        return df, df.limit(0).withColumn("failed_rules", F.array().cast("array<string>"))
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules]))
    tagged = df.withColumn("failed_rules", failed)
    clean = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    bad = tagged.filter(F.size("failed_rules") > 0)
    return clean, bad


def ingest_marketplace_tables(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the twelve raw tables with their declared schemas, drop replayed rows, write
    clean tables to ``out_dir/<table>`` and rule-breaking rows to
    ``out_dir/_quarantine/<table>`` (with the names of the failed rules).

    A file whose columns or types differ from the declaration fails the job.  Returns
    (table_name, outcome, row_count) counted from the written tables; absent pairs had
    no rows.  Without ``out_dir`` a fresh folder under the session's checkpoint folder
    is used.
    """
    out = (out_dir or work_dir(spark, "ingest")).rstrip("/")
    counts = []
    for name in DDL:
        src = f"{in_dir.rstrip('/')}/{name}.parquet"
        _check_schema(spark, src, name)
        df = spark.read.schema(DDL[name]).parquet(src)
        clean, bad = split_table(df, name)
        clean.write.mode("overwrite").parquet(f"{out}/{name}")
        bad.write.mode("overwrite").parquet(f"{out}/_quarantine/{name}")
        for outcome, path in (("written", f"{out}/{name}"), ("quarantined", f"{out}/_quarantine/{name}")):
            n = spark.read.parquet(path).count()
            if n:
                counts.append((name, outcome, n))
    return spark.createDataFrame(counts, "table_name string, outcome string, row_count bigint")


# Reference SQL (DuckDB dialect) for the written and quarantined row counts.

INGEST_COUNTS_SQL = """
WITH c AS (
    SELECT 'members' AS table_name, 'written' AS outcome, count(*) AS row_count FROM members
    UNION ALL SELECT 'restaurant', 'written', count(*) FROM restaurant
    UNION ALL SELECT 'product', 'written', count(*) FROM product
    UNION ALL SELECT 'membership', 'written', count(*) FROM membership
    UNION ALL SELECT 'delivery_vendor', 'written', count(*) FROM delivery_vendor
    UNION ALL SELECT 'payment', 'written', count(*) FROM (SELECT DISTINCT ON (id) * FROM payment)
    UNION ALL SELECT 'food_order', CASE WHEN coalesce(order_type IN (1, 2), true) THEN 'written' ELSE 'quarantined' END, count(*)
        FROM food_order GROUP BY 2
    UNION ALL SELECT 'order_item',
        CASE WHEN coalesce(quantity <= 0, false) OR unit_price IS NULL OR unit_price <= 0 THEN 'quarantined' ELSE 'written' END,
        count(*) FROM (SELECT DISTINCT ON (id) * FROM order_item) GROUP BY 2
    UNION ALL SELECT 'feedback',
        CASE WHEN coalesce(rating < 1 OR rating > 10, false) OR coalesce(status NOT IN ('VISIBLE', 'HIDDEN', 'REPORTED'), false)
             THEN 'quarantined' ELSE 'written' END,
        count(*) FROM (SELECT DISTINCT ON (id) * FROM feedback) GROUP BY 2
    UNION ALL SELECT 'price_component',
        CASE WHEN (amount IS NULL) = (percentage IS NULL) OR coalesce(thru_date <= from_date, false)
             THEN 'quarantined' ELSE 'written' END,
        count(*) FROM price_component GROUP BY 2
    UNION ALL SELECT 'monthly_subscription',
        CASE WHEN coalesce(thru_date <= from_date, false) THEN 'quarantined' ELSE 'written' END, count(*)
        FROM monthly_subscription GROUP BY 2
    UNION ALL SELECT 'voucher', CASE WHEN coalesce(usage_limit <= 0, false) THEN 'quarantined' ELSE 'written' END, count(*)
        FROM voucher GROUP BY 2
)
SELECT table_name, outcome, row_count::BIGINT AS row_count FROM c WHERE row_count > 0
"""
