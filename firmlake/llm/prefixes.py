"""The tree of common beginnings of conversations, built by halving depths (van Emde Boas recursion).

A tree over sequences of up to ``2 ** k`` turns is cut at half depth.  The cut
prefixes get names; they end the upper tree, and every name is the root of a
lower tree of what follows.  All upper and lower trees are cut again at the same
time, until each is one turn high, so a tree of any depth takes a logarithmic
number of joins.  Two halves of a sequence are compared by digests, which are put
together from the digests of their own halves.

Totals take the same way back: on each level the totals of lower trees are
grafted onto the ends of the upper trees.

A node is named after the smallest conversation that runs through it, and its
depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.running import running_total
from firmlake.session import checkpoint_dir

RUN = 1024  # turns of one conversation that are numbered in one go
FAMILY = 100  # conversations that share their first turns
LONGEST_OPENING = 6
IDS_IN_A_PIECE = 4096


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, digest, chars)``: turns from 0 in the order of ``turn``, NULL first.

    Ties stand in the order of role, the text's first 64 characters, and digest.
    Rows without a ``conv_id`` are left out; a NULL role or text is empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
        F.length(text).cast("long").alias("chars"), role.alias("role"), F.substring(text, 1, 64).alias("start"))
    run = F.coalesce(F.floor(F.col("turn") / RUN), F.lit(-(1 << 62)))
    return running_total(rows, "conv_id", F.lit(1), "place", run, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("digest")]) \
        .select("conv_id", "place", "digest", "chars")


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Every conversation after its first turns were replaced by those of the first one of its hundred.

    Takes and returns rows of :func:`numbered_turns`; a conversation without any
    turn left has one row whose ``place`` is NULL.
    """
    own = F.crc32(F.col("conv_id").cast("string")) % LONGEST_OPENING
    opening = turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("place") < LONGEST_OPENING - 1)) \
        .groupBy(F.col("conv_id").alias("family")).agg(F.sort_array(F.collect_list(F.struct("place", "digest", "chars"))).alias("first"))
    convs = turns.groupBy("conv_id").agg(F.max("place").alias("last")) \
        .select("conv_id", "last", own.alias("cut"), (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("family")) \
        .join(opening, "family", "left") \
        .withColumn("first", F.slice(F.coalesce("first", F.array().cast("array<struct<place:bigint,digest:string,chars:bigint>>")), F.lit(1), F.col("cut").cast("int")))
    # A conversation's only turn-less row comes from here, so that none is lost.
    taken = convs.select("conv_id", F.explode_outer("first").alias("t"), (F.col("last") >= F.col("cut")).alias("more")) \
        .where("t is not null or not more").select("conv_id", "t.*")
    rest = turns.where(F.col("place") >= own).join(convs.select("conv_id", "cut", F.size("first").alias("had")).hint("rebalance"), "conv_id") \
        .select("conv_id", (F.col("place") - F.col("cut") + F.col("had")).alias("place"), "digest", "chars")
    return taken.unionByName(rest)


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]), 256)


def _halves(turns: DataFrame) -> list[DataFrame]:
    """Per level k the blocks of ``2 ** k`` turns: ``(conv, block, digest, left, more, whole)``.

    ``left`` is the digest of the first half, ``more`` tells of turns in the second
    half, ``whole`` whether no turn is missing.
    """
    none = F.lit(None).cast("string")
    levels = [turns.select(F.col("conv_id").alias("conv"), F.col("place").alias("block"), "digest", none.alias("left"),
                           F.lit(False).alias("more"), F.lit(True).alias("whole")).checkpoint()]
    while levels[-1].where("block > 0").limit(1).count():
        half = F.col("block") % 2
        first, second = (F.max(F.when(half == k, F.struct("digest", "whole"))) for k in (0, 1))
        levels.append(levels[-1].groupBy("conv", F.floor(F.col("block") / 2).alias("block")).agg(first.alias("a"), second.alias("b"))
                      .select("conv", "block", _digest(F.col("a.digest"), F.col("b.digest")).alias("digest"), F.col("a.digest").alias("left"),
                              F.col("b").isNotNull().alias("more"), F.coalesce("b.whole", F.lit(False)).alias("whole")).checkpoint())
    return levels


def _smallest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``name``, the smallest ``conv`` of each group; a crowded group can be split between tasks."""
    return rows.join(rows.groupBy(*keys).agg(F.min("conv").alias("name")).hint("rebalance"), keys)


def _paths(levels: list[DataFrame], sequences: DataFrame, root: int) -> tuple[list[DataFrame], DataFrame]:
    """Per level k, from 0, the distinct paths of trees of height ``2 ** k``: ``(conv, block, start, whole)``.

    A path belongs to the smallest conversation that takes it.  It starts at the
    node named ``start`` at depth ``block * 2 ** k``; a ``whole`` one ends at a node ``2 ** k`` deeper.
    The second table, ``(conv, end)``, lists sequences that end at a node of another name,
    since a smaller conversation goes on from there.
    """
    top = levels[-1].where("block = 0").join(sequences.select("conv"), "conv")
    ends = sequences.sparkSession.createDataFrame([], "conv long, end long")
    paths = [top.select("conv", "block", F.lit(root).alias("start"), "whole").checkpoint()]
    for level, blocks in reversed(list(zip(levels[:-1], levels[1:]))):
        cut = _smallest(paths[-1].drop("whole").join(blocks.select("conv", "block", "left", "more"), ["conv", "block"]),
                        ["block", "start", "left"]).checkpoint()
        upper = cut.where("conv = name").select("conv", (F.col("block") * 2).alias("block"), "start")
        lower = cut.where("more").select("conv", (F.col("block") * 2 + 1).alias("block"), F.col("name").alias("start"))
        paths.append(upper.unionByName(lower).join(level.select("conv", "block", "whole"), ["conv", "block"]).checkpoint())
        ends = ends.unionByName(cut.where("conv <> name and not more").select("conv", F.col("name").alias("end")))
    return paths[::-1], ends


def _grafted(weights: DataFrame, paths: list[DataFrame], sums: list[str]) -> DataFrame:
    """``(conv, depth, *sums)``: the sums of ``weights`` over every node's whole subtree."""
    # Edges of length 2 ** k, from the end of a path to its start.
    edges = [p.where("whole").select("conv", ((F.col("block") + 1) * (1 << k)).alias("depth"), F.col("start").alias("up")) for k, p in enumerate(paths)]
    added = [F.sum(s).alias(s) for s in sums]
    parts = [weights.checkpoint()]
    for k, edge in enumerate(edges):
        # Nodes whose depth is an odd multiple of 2 ** k move their totals up to the next even one.
        odd = F.col("depth") % (2 << k) != 0
        moved = parts[-1].join(edge, ["conv", "depth"], "left") \
            .select(F.when(odd, F.col("up")).otherwise(F.col("conv")).alias("conv"),
                    F.when(odd, F.col("depth") - (1 << k)).otherwise(F.col("depth")).alias("depth"), *sums)
        parts.append(moved.groupBy("conv", "depth").agg(*added).checkpoint())
    total = parts[-1]
    for k in reversed(range(len(edges))):
        odd = F.col("depth") % (2 << k) != 0
        # Lower trees are complete on the even depths; their totals are added to the ends of the trees above.
        lower = total.join(edges[k], ["conv", "depth"]).select(F.col("up").alias("conv"), (F.col("depth") - (1 << k)).alias("depth"), *sums)
        ends = parts[k].where(odd).unionByName(lower.where(odd)).groupBy("conv", "depth").agg(*added)
        total = total.unionByName(ends).checkpoint()
    return total


def _ends_digests(members: DataFrame) -> DataFrame:
    """``(conv, ends_sha256)``: SHA-256 of each group's conversation ids in ascending order, read as a stream."""
    pieces = members.groupBy("conv", F.floor(F.col("conv_id") / IDS_IN_A_PIECE).alias("piece")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None

        def out(rows: list[tuple[int, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.string())],
                                              names=["conv", "ends_sha256"])

        for batch in batches:
            done = []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if at == conv:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = at, hashlib.sha256()
                digest.update(ids.encode())
            yield out(done)
        if digest:
            yield out([(conv, digest.hexdigest())])

    return pieces.repartition("conv").sortWithinPartitions("conv", "piece").mapInArrow(digests, "conv long, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """Every node of the tree of beginnings of the conversations in ``turns``, and what sharing them would save.

    ``turns`` has ``conv_id, place, digest, chars``, as :func:`with_shared_openings`
    returns it.  A node of depth d is a distinct sequence of the first d turns;
    the root has none.  Returned are ``conv_id``, the smallest conversation that begins
    so, ``depth``, ``parent_conv_id``, the number of conversations and of children, the
    childless nodes below (or the node itself), ``saved_tokens``, the characters that need not
    be read again if every shared turn below is read once, and ``ends_sha256``, a digest of the
    conversations that end here.  Without conversations there is no node.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    turns = turns.checkpoint()
    root = turns.agg(F.min("conv_id")).first()[0]
    real = turns.where("place is not null")
    if root is None:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                                         "saved_tokens long, ends_sha256 string")
    levels = _halves(real)
    # Equal conversations are one sequence from here on, so thousands of copies weigh no more than one.
    whole = levels[-1].where("block = 0").select("conv", "digest")
    members = _smallest(whole, ["digest"]).select(F.col("name").alias("conv"), F.col("conv").alias("conv_id"))
    empty = turns.where("place is null").select(F.lit(root).alias("conv"), "conv_id").distinct()
    length = real.groupBy(F.col("conv_id").alias("conv")).agg((F.max("place") + 1).alias("depth"))
    sequences = members.groupBy("conv").agg(F.count(F.lit(1)).alias("ends")).join(length, "conv").checkpoint()
    paths, renamed = _paths(levels, sequences, root)
    sequences = sequences.join(renamed, "conv", "left").withColumn("end", F.coalesce("end", "conv")).checkpoint()

    run = running_total(real, "conv_id", F.col("chars"), "before", F.floor(F.col("place") / RUN), [F.col("place")]) \
        .select(F.col("conv_id").alias("conv"), (F.col("place") + 1).alias("depth"), "chars", (F.col("before") + F.col("chars")).alias("read"))
    steps = paths[0].select("conv", (F.col("block") + 1).alias("depth"), F.col("start").alias("parent"))
    children = steps.groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    none = F.lit(0).cast("long")
    top = spark.range(1).select(F.lit(root).cast("long").alias("conv"), none.alias("depth"), F.lit(None).cast("long").alias("parent"),
                                none.alias("chars"), none.alias("read"))
    at_root = empty.agg(F.count(F.lit(1)).alias("ends")).select(F.lit(root).cast("long").alias("conv"), none.alias("depth"), "ends")
    nodes = steps.join(run, ["conv", "depth"]).unionByName(top).join(children, ["conv", "depth"], "left") \
        .join(sequences.select(F.col("end").alias("conv"), "depth", "ends").unionByName(at_root), ["conv", "depth"], "left") \
        .select("conv", "depth", "parent", "chars", "read", F.coalesce("n_children", none).alias("n_children"), F.coalesce("ends", none).alias("ends")) \
        .checkpoint()
    weights = nodes.select("conv", "depth", F.col("ends").alias("n_convs"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                           (F.col("ends") * F.col("read")).alias("all_read"), F.col("chars").alias("once"))
    total = _grafted(weights, paths, ["n_convs", "n_leaves", "all_read", "once"])
    digests = _ends_digests(members).join(sequences, "conv").select(F.col("end").alias("conv"), "ends_sha256", "depth") \
        .unionByName(_ends_digests(empty).withColumn("depth", none))
    # Of all that the conversations below read, the turns above this node do not count, and one reading of each turn stays.
    saved = F.col("all_read") - F.col("n_convs") * (F.col("read") - F.col("chars")) - F.col("once")
    return nodes.select("conv", "depth", "parent", "chars", "read", "n_children").join(total, ["conv", "depth"]) \
        .join(digests, ["conv", "depth"], "left") \
        .select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
