"""Small hand-built marketplace tables for golden cases.

All names, amounts and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from mealgrid.sources.schemas import DDL
from mealgrid.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def D(text: str) -> Decimal:
    return Decimal(text)


def tables(spark: SparkSession, **rows: list[tuple]) -> Tables:
    frames = {name: spark.createDataFrame(data, DDL[name]) for name, data in rows.items()}
    return Tables.of(spark, **frames)


def adj(id_, item, kind, amount=None, pct=None):
    return (id_, item, kind, None if amount is None else D(amount), None if pct is None else D(pct))


def line(id_, order, product, qty, price, addons=()):
    feats = [(f, q, D(p), None) for f, q, p in addons]
    return (id_, order, product, qty, None if price is None else D(price), None, feats)


def order(id_, member, at, restaurant=1, adjustments=(), order_type=1, delivery=None):
    return (id_, member, ts(at), order_type, restaurant, list(adjustments), delivery)
