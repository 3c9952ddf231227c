"""Dealing documents into shards of equal row counts that keep linked documents together.

Balanced label propagation: every round, documents look for the shard that
holds most of the documents they are linked with, and move there if a quota
allows it.  The quota of a pair of shards is the number of documents that want
to go the other way, plus the room left in the receiving shard.  After these rounds
every group that fits into a shard gathers where most of it is.  A last step
levels the shards exactly; it moves documents without links first, and cuts a group
only where it lies across the border between what stays and what moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.running import BUCKETS, running_total
from firmlake.session import checkpoint_dir

ROUNDS = 3
# How far a shard may fill beyond its share while documents still move.
SLACK = 0.02
CROWD = 1000  # members from which on a group is numbered in several parts
PARTS = 64


def _chance(*parts: str | Column) -> Column:
    """A repeatable random number from 0 to 1."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 20)) / F.lit(1 << 20)


def propagate(docs: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` (``row``, ...) with a ``shard`` and a ``unit``, the first of the row's links (NULL without one).

    ``links`` has ``row`` and ``link``; rows that share a link are neighbours.
    """
    links = links.select("row", "link").checkpoint()
    crowd = links.groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    # Rebalanced rows let adaptive execution split the join for a link with very many rows.
    links = links.join(crowd.hint("rebalance"), "link").checkpoint()
    unit = links.groupBy("row").agg(F.min(F.struct("link", "members")).alias("u")) \
        .select("row", F.col("u.link").alias("unit"), F.col("u.members").alias("members"))
    placed = docs.join(unit, "row", "left").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).checkpoint()
    total = placed.count()
    share = total / shards
    for step in range(rounds):
        held = links.join(placed.select("row", "shard"), "row")
        counts = held.groupBy("link", "shard").agg(F.count("*").alias("votes"))
        # At most one row per link, with its shards from most to fewest members.
        best = counts.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("votes", _chance("link", "shard").alias("c"), "shard")), asc=False).alias("ranked"))
        votes = links.join(best.hint("rebalance"), "link").select("row", F.explode("ranked").alias("r")) \
            .groupBy("row", "r.shard").agg(F.sum("r.votes").alias("votes"), F.max("r.c").alias("c"))
        wish = votes.groupBy("row").agg(F.max(F.struct("votes", "c", "shard")).alias("w")).select("row", F.col("w.shard").alias("to"))
        wants = placed.join(wish, "row", "left").withColumn("to", F.coalesce("to", "shard")).checkpoint()
        flows = {(r.shard, r.to): r.n for r in wants.groupBy("shard", "to").agg(F.count("*").alias("n")).collect()}  # shards^2 rows
        load = [sum(n for (a, _), n in flows.items() if a == k) for k in range(shards)]
        asked = [sum(n for (a, b), n in flows.items() if b == k != a) for k in range(shards)]
        ratio = F.lit(0.0)
        for (a, b), n in flows.items():
            if a != b:
                room = max(0.0, share * (1 + SLACK) - load[b]) * n / asked[b]
                ratio = F.when((F.col("shard") == a) & (F.col("to") == b), min(1.0, (flows.get((b, a), 0) + room) / n)).otherwise(ratio)
        # Neighbours draw the same number, so they move together unless they are too many for one shard.
        draw = F.when(F.col("members") <= share * SLACK, _chance("unit", F.lit(step))).otherwise(_chance("row", F.lit(step)))
        placed = wants.withColumn("shard", F.when(draw < ratio, F.col("to")).otherwise(F.col("shard"))).drop("to").checkpoint()
    return placed


def gather(placed: DataFrame, shards: int) -> DataFrame:
    """Moves all rows of a ``unit`` that fits into a shard to the one that holds most of them."""
    share = placed.count() / shards
    home = placed.where((F.col("members") <= share)).groupBy("unit", "shard").agg(F.count("*").alias("votes")) \
        .groupBy("unit").agg(F.max(F.struct("votes", _chance("unit", "shard").alias("c"), "shard")).alias("w")) \
        .select("unit", F.col("w.shard").alias("home"))
    alone = placed.where("unit is null")
    return placed.where("unit is not null").join(home.hint("rebalance"), "unit", "left") \
        .withColumn("shard", F.coalesce("home", "shard")).drop("home").unionByName(alone).checkpoint()


def level(placed: DataFrame, shards: int) -> DataFrame:
    """``placed`` with shards whose row counts differ by one at most, and ``slot``, a gapless number from 0 in each."""
    crowded = -1 - F.pmod(F.xxhash64("unit"), F.lit(1 << 40)) * PARTS - F.pmod(F.xxhash64("row"), F.lit(PARTS))
    bucket = F.when(F.col("unit").isNull(), F.pmod(F.xxhash64("row"), F.lit(BUCKETS)) + BUCKETS) \
        .when(F.col("members") >= CROWD, crowded).otherwise(F.pmod(F.xxhash64("unit"), F.lit(BUCKETS)))
    load = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}  # one row per shard
    total = sum(load.values())
    goal = [total // shards + (k < total % shards) for k in range(shards)]
    numbered = running_total(placed, "shard", F.lit(1), "_at", bucket, [F.col("unit"), F.col("row")])
    # Rows beyond a shard's goal are counted through and fill the gaps of the others in turn.
    extra, shard, slot = F.lit(None).cast("long"), F.lit(None).cast("int"), F.lit(None).cast("long")
    passed = 0
    for k in range(shards):
        extra = F.when((F.col("shard") == k) & (F.col("_at") >= goal[k]), F.col("_at") - goal[k] + passed).otherwise(extra)
        passed += max(0, load.get(k, 0) - goal[k])
    filled = 0
    for k in range(shards):
        gap = max(0, goal[k] - load.get(k, 0))
        here = (F.col("_extra") >= filled) & (F.col("_extra") < filled + gap)
        shard = F.when(here, k).otherwise(shard)
        slot = F.when(here, F.col("_extra") - filled + load.get(k, 0)).otherwise(slot)
        filled += gap
    return numbered.withColumn("_extra", extra) \
        .withColumn("slot", F.coalesce(slot, "_at")).withColumn("shard", F.coalesce(shard, "shard")).drop("_extra", "_at")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: equal texts share a shard as far as equal row counts allow.

    ``size`` is the number of UTF-8 bytes of ``text`` plus 1; a NULL text counts
    as empty.  Shards differ by one row at most.  Rows that repeat an id are
    separate documents.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("_same")) \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    links = base.select("row", F.xxhash64("_same", "size", "text_crc32").alias("link"))
    return level(gather(propagate(base.drop("_same"), links, shards), shards), shards).select("doc_id", "size", "text_crc32", "shard", "slot")
