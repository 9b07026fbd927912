"""Forecasts and recommendations: judged by what was ordered later, and against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from mealgrid.plans import demand
from mealgrid.plans.menus import menu_price_snapshot
from mealgrid.sources.tables import Tables
from tests.rows import order, tables

FROM = dt.datetime(2026, 11, 1)
AS_OF = dt.datetime(2026, 6, 1)


def test_forecast_is_as_good_as_the_mean_of_the_last_weekdays(spark, sf001):
    t = Tables.read(spark, sf001)
    orders = Counter((r["restaurant_id"], r["ordered_at"].date()) for r in t.food_order.select("restaurant_id", "ordered_at").collect())
    rows = demand.forecast_orders(t, FROM).collect()
    known = {r for r, day in orders if day < FROM.date()}
    assert {(r["restaurant_id"], r["day"]) for r in rows} == {(r, FROM.date() + dt.timedelta(days=d)) for r in known for d in range(30)}
    assert len(rows) == 30 * len(known) and all(r["expected_orders"] >= 0 for r in rows)
    ours = plain = 0.0
    for r in rows:
        weekday = next(d for d in range(7) if (FROM + dt.timedelta(days=d - 7)).weekday() == r["day"].weekday())
        past = [FROM.date() + dt.timedelta(days=weekday - 7 * k) for k in range(1, 9)]
        mean = sum(orders[r["restaurant_id"], day] for day in past) / 8
        actual = orders[r["restaurant_id"], r["day"]]
        ours += (r["expected_orders"] - actual) ** 2
        plain += (mean - actual) ** 2
    assert ours <= 1.1 * plain


def test_forecast_learns_a_busy_weekday_and_ignores_later_orders(spark):
    # Made-up restaurants: 1 has 20 orders each Friday, 2 had one order years ago, 3 opens later.
    fridays = [dt.datetime(2026, 10, 30, 12) - dt.timedelta(weeks=w) for w in range(26)]
    past = [order(100 * w + i, 1, str(day)) for w, day in enumerate(fridays) for i in range(20)]
    past.append(order(9001, 1, "2023-01-01 00:00:00", restaurant=2))
    later = [order(9100 + i, 1, "2026-11-06 12:00:00", restaurant=3 if i else 1) for i in range(9)]
    forecast = lambda rows: {(r["restaurant_id"], r["day"]): r["expected_orders"] for r in demand.forecast_orders(tables(spark, food_order=rows), FROM).collect()}
    found = forecast(past)
    assert forecast(past + later) == found and len(found) == 60
    assert 15 < found[1, dt.date(2026, 11, 6)] <= 20 and found[1, dt.date(2026, 11, 7)] < 1
    assert {v for (restaurant, _), v in found.items() if restaurant == 2} == {0.0}


def test_recommendations_are_the_best_of_all_dishes(spark, sf001):
    t = Tables.read(spark, sf001)
    orders = {r["id"]: r for r in t.food_order.select("id", "member_id", "restaurant_id", "ordered_at").collect()}
    had, next_had, known = defaultdict(set), defaultdict(set), defaultdict(set)
    sold = Counter()
    for o in orders.values():
        if o["ordered_at"] < AS_OF:
            known[o["member_id"]].add(o["restaurant_id"])
    for r in t.order_item.select("order_id", "product_id").distinct().collect():
        if o := orders.get(r["order_id"]):
            early = o["ordered_at"] < AS_OF
            (had if early else next_had)[o["member_id"]].add(r["product_id"])
            sold[r["product_id"]] += early
    places = defaultdict(set)
    for r in menu_price_snapshot(t, AS_OF).filter("orderable").collect():
        places[r["product_id"]].add(r["restaurant_id"])
    score = lambda m, p: sold[p] * (demand.KNOWN_WEIGHT if places[p] & known[m] else demand.WEIGHT)
    found = defaultdict(dict)
    for r in demand.recommend_dishes(t, AS_OF).collect():
        found[r["member_id"]][r["position"]] = r["product_id"]
    assert set(found) == set(known)
    hits = plain = 0
    for m, dishes in found.items():
        free = places.keys() - had[m]
        assert [dishes[i + 1] for i in range(len(dishes))] == sorted(free, key=lambda p: (-score(m, p), p))[:10]
        hits += len(next_had[m] & set(dishes.values()))
        plain += len(next_had[m] & set(sorted(free, key=lambda p: (-sold[p], p))[:10]))
    assert hits >= 0.8 * plain > 0


def test_few_dishes_are_all_recommended(spark, sf001):
    t = Tables.read(spark, sf001)
    dishes = [r[0] for r in menu_price_snapshot(t, AS_OF).filter("orderable").select("product_id").distinct().limit(4).collect()]
    few = t.with_frames(product=t.product.filter(t.product.id.isin(dishes)))
    found = defaultdict(list)
    for r in demand.recommend_dishes(few, AS_OF).collect():
        found[r["member_id"]].append(r["position"])
    assert {len(p) for p in found.values()} <= {1, 2, 3, 4} and all(sorted(p) == list(range(1, len(p) + 1)) for p in found.values())
