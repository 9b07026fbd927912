"""Order-dependent jobs against plain sequential re-enactments over the same tables."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from mealgrid.plans import pricing, quality
from mealgrid.sources.tables import Tables


def _targets(t: Tables):
    rows = []
    for r in pricing._item_candidates(t).collect():
        rows.append(("item", r["order_id"], r["order_item_id"], None, r["member_id"], r["at"], r["rule_id"], r["voucher_id"]))
    for r in pricing._feature_candidates(t).collect():
        rows.append(("feature", r["order_id"], r["order_item_id"], r["product_feature_id"], r["member_id"], r["at"], r["rule_id"], r["voucher_id"]))
    for r in pricing._order_candidates(t).collect():
        rows.append(("order", r["order_id"], None, None, r["member_id"], r["at"], r["rule_id"], r["voucher_id"]))
    best = {}
    for row in rows:
        key = row[:4]
        if key not in best or row[6] < best[key][6]:
            best[key] = row
    return list(best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_allocation_equals_one_at_a_time_settlement(spark, request, folder):
    t = Tables.read(spark, request.getfixturevalue(folder))
    free, remaining = {}, {}
    for v in t.voucher.collect():
        redeemed = sum(1 for g in v["grants"] if g["redeemed_invoice_id"] is not None)
        remaining[v["id"]] = None if v["usage_limit"] is None else v["usage_limit"] - redeemed
        for g in v["grants"]:
            if g["redeemed_invoice_id"] is None:
                free.setdefault((g["member_id"], v["id"]), []).append(g["distribution_id"])
    for ids in free.values():
        ids.sort()

    def order_key(row):
        phase = 1 if row[0] == "order" else 0
        first = row[1] if phase else row[2]
        return (phase, row[5], first, -1 if row[3] is None else row[3])

    want = set()
    for row in sorted(_targets(t), key=order_key):
        target, order_id, item_id, feature_id, member, _, rule_id, voucher = row
        grants = free.get((member, voucher), [])
        left = remaining.get(voucher)
        if grants and (left is None or left > 0):
            want.add((target, order_id, item_id, feature_id, rule_id, voucher, grants.pop(0)))
            if left is not None:
                remaining[voucher] = left - 1
    got = {tuple(r) for r in pricing.allocate_vouchers(t).collect()}
    assert got == want


def _eom(d: dt.datetime) -> bool:
    return d.day == calendar.monthrange(d.year, d.month)[1]


def _months_between(end: dt.datetime, start: dt.datetime) -> float:
    months = (end.year - start.year) * 12 + (end.month - start.month)
    if end.day == start.day or (_eom(end) and _eom(start)):
        return float(months)
    return months + (_seconds_in_month(end) - _seconds_in_month(start)) / (31 * 86400)


def _seconds_in_month(d: dt.datetime) -> float:
    return (d.day - 1) * 86400 + d.hour * 3600 + d.minute * 60 + d.second + d.microsecond / 1e6


def _add_months(d: dt.datetime, n: int) -> dt.datetime:
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    last = calendar.monthrange(year, month)[1]
    day = last if _eom(d) else min(d.day, last)
    return d.replace(year=year, month=month, day=day)


def test_chained_periods_equal_a_sequential_walk(spark, sf001):
    t = Tables.read(spark, sf001)
    by_member = {}
    for r in t.monthly_subscription.collect():
        by_member.setdefault(r["member_id"], []).append(r)
    want = {}
    for rows in by_member.values():
        end = None
        for r in sorted(rows, key=lambda r: (r["from_date"], r["id"])):
            start, thru, shifted = r["from_date"], r["thru_date"], False
            if end is not None and end > start:
                n = int(Decimal(_months_between(thru, start)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
                start, thru, shifted = end, _add_months(end, n), True
            end = thru if end is None else max(end, thru)
            want[r["id"]] = (start, thru, shifted)
    got = {r["subscription_id"]: (r["from_date"], r["thru_date"], r["shifted"]) for r in quality.chain_subscriptions(t).collect()}
    assert got == want
    assert t.monthly_subscription.filter(F.col("id").isNotNull()).count() == len(got)
