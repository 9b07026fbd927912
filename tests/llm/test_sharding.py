"""Shards: equal sizes, gapless slots and groups that stay together."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from mealgrid.llm.sharding import balanced_shards, quotas


def _shards(spark, groups, shards):
    rows, doc_id = [], 0
    for link, size in groups:
        for _ in range(size):
            rows.append((doc_id, link, "clashing name"))
            doc_id += 1
    docs = spark.createDataFrame(rows, "doc_id bigint, link string, shard string")
    got = balanced_shards(docs, shards=shards).collect()
    assert sorted((r.doc_id, r.link or "") for r in got) == sorted((i, link or "") for i, link, _ in rows)
    slots, held = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        held[r.link][r.shard] += 1
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return held


def test_groups_stay_together_around_a_hot_one(spark):
    groups = [("hot", 300), *((f"copies {i}", 2 + i % 9) for i in range(60)), *((None, 1) for _ in range(250))]
    held = _shards(spark, groups, 8)
    hot = held.pop("hot")
    assert len(hot) <= 4  # a shard has 107 places, so three at least
    held.pop(None)
    assert sum(len(h) > 1 for h in held.values()) <= 6


def test_full_shards_without_single_documents(spark):
    held = _shards(spark, [(f"pair {i}", 2) for i in range(100)], 4)
    assert sum(len(h) > 1 for h in held.values()) <= 8


def test_odd_tables(spark):
    _shards(spark, [], 3)
    _shards(spark, [("a", 1)], 3)
    _shards(spark, [("a", 7)], 3)
    _shards(spark, [(None, 1)] * 5, 3)
    same = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, None)], "doc_id bigint, link string")
    assert sorted((r.shard, r.slot) for r in balanced_shards(same, shards=2).collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


@given(st.lists(st.lists(st.integers(0, 50), min_size=4, max_size=4), min_size=4, max_size=4), st.lists(st.integers(0, 30), min_size=4, max_size=4))
def test_quotas_respect_the_room(wanted, room):
    wanted, room = np.array(wanted), np.array(room)
    np.fill_diagonal(wanted, 0)
    allowed = quotas(wanted, room)
    assert (0 <= allowed).all() and (allowed <= wanted).all()
    assert (allowed.sum(0) <= room + allowed.sum(1)).all()
