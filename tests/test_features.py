"""Add-on reports: whom they report on, and how often they read the order lines."""

import pytest
from pyspark.sql import functions as F

from mealgrid import Tables
from mealgrid.plans import features

REPORTS = [features.feature_usage_overview, features.feature_group_popularity, features.feature_popularity, features.top_features]


@pytest.mark.parametrize("report", REPORTS)
def test_reports_take_a_code_or_an_owner(spark, sf001, report):
    t = Tables.read(spark, sf001)
    one = report(t).join(t.restaurant.select(F.col("id").alias("restaurant_id"), "code", "created_by_id"), "restaurant_id").first()
    of_owner = {r.id for r in t.restaurant.filter(F.col("created_by_id") == one.created_by_id).collect()}
    pick = lambda ids: sorted(str(r) for r in report(t).collect() if r.restaurant_id in ids)
    assert sorted(map(str, report(t, restaurant_code=one.code).collect())) == pick({one.restaurant_id})
    assert sorted(map(str, report(t, owner_id=one.created_by_id).collect())) == pick(of_owner)
    assert report(t, restaurant_code="no such code").count() == 0


@pytest.mark.parametrize("report", [features.feature_group_popularity, features.feature_popularity])
def test_popularity_reads_order_lines_once(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unit_price") > 0 and plan.count("Generate posexplode(features") == 1
    assert "Expand" not in plan
