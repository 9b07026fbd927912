"""Dividing documents into shards of equal size while linked documents stay together.

Balanced label propagation: linked documents start spread evenly over the shards.  In each
round every document asks to move to the shard where most documents linked to it are, and the
driver turns the requests, one number for each pair of shards, into quotas that keep every
shard within its capacity.  Groups that are large for a shard settle first, as they need room
that smaller ones would not leave again.  Documents that no other is linked to fill up the rest.

Documents of a group are linked to each other alike, so a round works on how many of them
each shard holds.  A group of any size takes at most one row a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealgrid.llm.skew import join_groups
from mealgrid.operators.ranking import bucketed_running_sum, range_positions
from mealgrid.session import materialize

#: Ranges over which requests for one pair of shards are added up side by side.
BUCKETS = 256
#: A group is large when it takes at least this part of a shard.
LARGE = 16
#: Full shards are asked again while at least one row in so many has moved since the last time.
WORTHWHILE = 1000


def quotas(wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many of the ``wanted`` moves (from, to) may be made so that no shard takes more than
    its ``room`` and what leaves it."""
    allowed = wanted.copy()
    while True:
        fits = np.maximum(room + allowed.sum(1), 0)
        over = np.flatnonzero(allowed.sum(0) > fits)
        if not len(over):
            return allowed
        for shard in over:
            before = np.append(0, np.cumsum(allowed[:, shard]))
            allowed[:, shard] = np.diff(before * int(fits[shard]) // int(before[-1]))


def _dealt(position: Column, room: np.ndarray) -> Column:
    """The shard of a row when rows are dealt out in turn, passing over shards that are full."""
    order, start, found = np.argsort(room, kind="stable"), 0, F.lit(None).cast("int")
    levels = []
    for i in range(len(room)):
        open_ = F.array(*[F.lit(int(s)) for s in order[i:]])
        end = start + int(room[order[i]] - (room[order[i - 1]] if i else 0)) * (len(room) - i)
        levels.append((end, F.get(open_, ((position - start) % (len(room) - i)).cast("int"))))
        start = end
    for end, shard in reversed(levels):
        found = F.when(position < end, shard).otherwise(found)
    return found


def _requests(state: DataFrame, shards: int, open_: np.ndarray) -> DataFrame:
    """(link, source, target, n): the documents of each group that would move.

    The target is the open shard with most of the group.  Ties are broken by a hash, so they
    don't all favour one shard.
    """
    held = F.array(*[F.coalesce(F.sum(F.when(F.col("shard") == s, F.col("n"))), F.lit(0)) for s in range(shards)])
    allowed = F.array(*[F.lit(bool(x)) for x in open_])
    choice = lambda n, s: F.struct(F.when(F.get(allowed, s), n).otherwise(-1).alias("n"), F.xxhash64("link", s).alias("tie"), s.alias("shard"))
    best = F.array_max(F.transform("held", choice)).alias("best")
    groups = state.groupBy("link").agg(held.alias("held")).select("link", "held", best)
    each = groups.select("link", "best", F.posexplode("held").alias("source", "n"))
    moves = (F.col("n") > 0) & (F.col("source") != F.col("best.shard")) & (F.col("n") <= F.col("best.n"))
    return each.filter(moves).select("link", "source", F.col("best.shard").alias("target"), "n")


def _held(state: DataFrame, shards: int) -> np.ndarray:
    held = np.zeros(shards, np.int64)
    for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect():
        held[r.shard] = r.n
    return held


def _propagate(members: DataFrame, first: int, capacity: np.ndarray, rounds: int) -> DataFrame:
    """(link, shard, n): deal out ``members``, whose positions begin with ``first``, and move
    them until no more can come together."""
    start = members.groupBy("link", _dealt(F.col("position") - first, capacity).alias("shard")).agg(F.count("*").alias("n"))
    state = materialize(start, "shards")
    shards = len(capacity)
    open_, moves = np.ones(shards, bool), 0
    for _ in range(rounds):
        requests = materialize(_requests(state, shards, open_), "requests")
        wanted = np.zeros((shards, shards), np.int64)
        for r in requests.groupBy("source", "target").agg(F.sum("n").alias("n")).collect():
            wanted[r.source, r.target] = r.n
        if not wanted.any():
            if moves * WORTHWHILE <= capacity.sum():
                break
            open_[:], moves = True, 0
            continue
        allowed = quotas(wanted, capacity - _held(state, shards))
        # What a shard had no room for looks for another one, until all have settled.
        open_ &= allowed.sum(0) == wanted.sum(0)
        moves += allowed.sum()
        if not allowed.any():
            continue
        quota = F.get(F.array(*[F.lit(int(x)) for x in allowed.ravel()]), F.col("source") * shards + F.col("target"))
        bucket = F.pmod(F.xxhash64("link"), F.lit(BUCKETS))
        queued = bucketed_running_sum(requests, ["source", "target"], [bucket], [F.col("link")], F.col("n"), "before")
        moved = queued.select("link", "source", "target", F.least("n", quota - F.col("before")).alias("n")).filter("n > 0")
        moved = materialize(moved, "moved")
        changes = [state, moved.select("link", F.col("source").alias("shard"), -F.col("n")), moved.select("link", F.col("target").alias("shard"), "n")]
        after = changes[0].union(changes[1]).union(changes[2]).groupBy("link", "shard").agg(F.sum("n").alias("n"))
        state = materialize(after.filter("n > 0"), "shards")
    return state


def _places(state: DataFrame) -> DataFrame:
    """(link, parts): for each shard of a group the members that go there, from ``start`` up to
    ``end``, and the slot of the first."""
    bucket = F.pmod(F.xxhash64("link"), F.lit(BUCKETS))
    placed = bucketed_running_sum(state, ["shard"], [bucket], [F.col("link")], F.col("n"), "slot")
    before = Window.partitionBy("link").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranged = placed.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    part = F.struct(F.col("shard").cast("int").alias("shard"), "start", (F.col("start") + F.col("n")).alias("end"), "slot")
    return ranged.groupBy("link").agg(F.collect_list(part).alias("parts"), F.sum("n").alias("members"))


def _placed(rows: DataFrame, parts: Column, at: Column) -> DataFrame:
    part = F.get(F.filter(parts, lambda p: (p["start"] <= at) & (at < p["end"])), F.lit(0))
    return rows.withColumn("__part", part).withColumns(
        {"shard": F.col("__part.shard"), "slot": (F.col("__part.slot") + at - F.col("__part.start")).cast("bigint")}
    )


def balanced_shards(docs: DataFrame, shards: int = 8, rounds: int = 20, id_col: str = "doc_id", link_col: str = "link") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (a row's place in it, from 0 without gaps) to ``docs``.

    Rows with equal ``link_col`` are linked; those with none are not.  Shards differ by one row
    at most, so a group that is larger than a shard is spread over as few as the rounds find.
    Rows that repeat an id, or have none, count one by one.  An empty table gives no rows.
    Columns of ``docs`` named shard or slot are replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    # Rows without a link get one that no other row has.
    link = F.coalesce(F.col(link_col).cast("binary"), F.encode(F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string")), "utf-8"))
    rows = materialize(docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"), link.alias("link")), "documents")
    groups = materialize(rows.groupBy("link").agg(F.count("*").alias("n")), "groups")
    total = groups.agg(F.sum("n")).first()[0] or 0
    capacity = np.array([total // shards + (s < total % shards) for s in range(shards)])
    sized = materialize(join_groups(rows, groups, "link", "n"), "sized")

    # The members of a group are neighbours in this order; dealt out in turn, they start evenly spread.
    large = F.col("n") * LARGE * shards >= total
    members = materialize(range_positions(sized.filter("n > 1"), [~large, "link", "id", F.xxhash64("row")]), "members")
    settled = _propagate(members.filter(large), 1, capacity, rounds)
    held = _held(settled, shards)
    state = settled.union(_propagate(members.filter(~large), int(held.sum()) + 1, capacity - held, rounds))
    first = members.groupBy("link").agg(F.min("position").alias("first"))
    places = materialize(_places(state).join(first, "link"), "places")
    together = _placed(join_groups(members, places, "link", "members"), F.col("parts"), F.col("position") - F.col("first"))

    held = _held(state, shards)
    ends = np.cumsum(capacity - held)
    ranges = zip(range(shards), ends - (capacity - held), ends, held)
    part = lambda s, start, end, slot: F.struct(F.lit(s).alias("shard"), *[F.lit(int(v)).cast("bigint").alias(k) for k, v in (("start", start), ("end", end), ("slot", slot))])
    alone = range_positions(sized.filter("n = 1"), ["id", "link"])
    filled = _placed(alone, F.array(*[part(*r) for r in ranges]), F.col("position") - 1)
    return together.select("row.*", "shard", "slot").unionByName(filled.select("row.*", "shard", "slot"))


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place in eight shards with equal numbers of rows; equal texts are linked."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{path}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("link")
    )
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
