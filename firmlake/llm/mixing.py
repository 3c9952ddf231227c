"""Mixing sources to target weights with a low-discrepancy schedule.

Every source has a weight; its target is its share of all words, but no source
is repeated more than a set number of times.  The mix is a sequence of slots.
Slot ``i`` looks at the point ``i * golden ratio`` (fractional part) on a line on
which each source owns an interval as long as its target, so any stretch of
slots holds the sources close to their targets.  A source's documents are
shuffled, laid end to end, repeated as often as needed and cut into blocks of
equal size, one for each of its slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.running import running_total, shuffled
from firmlake.llm.textbatch import packed_rows, unpacked
from firmlake.session import checkpoint_dir

GOLDEN = 0.6180339887498949
# Words per slot of the schedule; a source with a smaller target still gets one slot.
SLOT_WORDS = 100_000
# The line of targets is cut into cells, so that a slot finds its source by an equality join.
CELLS = 4096


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    blanks = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    starts = F.length(F.regexp_replace(blanks, " +", " ")) - F.length(F.replace(blanks, F.lit(" "), F.lit("")))
    edges = blanks.startswith(" ").cast("int") + blanks.endswith(" ").cast("int")
    words = F.when(F.length(F.replace(blanks, F.lit(" "), F.lit(""))) == 0, 0).otherwise(starts + 1 - edges)
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)``, one row per source.

    ``sized`` has ``source`` and ``size``.  Sources take the weights in turn, by
    code point, NULL last.  The targets sum to all words, unless every source is
    at its limit of ``most_repeats`` times its size; what a limited source leaves
    is shared again by weight.  Sharing again until nothing changes means that
    for one factor t each target is min(weight * t, limit); sources reach their
    limit in the order of limit / weight, so t follows from running sums.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)))
    limit = F.col("source_size") * most_repeats
    by_limit = Window.orderBy(limit / F.col("_w"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    factor = left / F.sum("_w").over(onward)  # t, if this source is the first that stays below its limit
    first_below = F.min(F.when(F.col("_t") * F.col("_w") < limit, F.struct("_order", "_t"))).over(everything)
    return ranked.withColumn("_t", factor).withColumn("_order", F.row_number().over(by_limit)) \
        .withColumn("_t", first_below["_t"]) \
        .select("source", "source_size", F.least(F.col("_w") * F.col("_t"), limit.cast("double")).alias("target"))


def schedule(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """``(slot, source, block, block_words, target_words)``, slots numbered from 0 in the order of the mix.

    ``block`` counts the source's slots: the slot takes the words from
    ``block * block_words`` on of the source's repeated stream, which ends at
    ``target_words``.  A source without words has no slot.
    """
    by_source = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    line = targets.withColumn("target_words", F.round("target").cast("long")).where("target_words > 0") \
        .withColumn("_all", F.sum("target_words").over(everything)) \
        .withColumn("_to", F.sum("target_words").over(by_source) / F.col("_all")) \
        .withColumn("_from", F.col("_to") - F.col("target_words") / F.col("_all")) \
        .withColumn("_number", F.row_number().over(by_source)).checkpoint()
    slots = line.agg(F.ceil(F.max("_all") / slot_words).alias("n")).first().n or 0
    cells = line.withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_from") * CELLS), F.floor(F.col("_to") * CELLS))))
    points = line.sparkSession.range(slots).withColumnRenamed("id", "slot") \
        .withColumn("_point", F.pmod(F.col("slot") * F.lit(GOLDEN), F.lit(1.0))) \
        .withColumn("_cell", F.floor(F.col("_point") * CELLS))
    columns = ["slot", "_number", "source", "target_words"]
    drawn = points.join(cells, "_cell").where("_point >= _from and _point < _to").select(*columns)
    # A source so small that no point hits it takes one slot after the others.
    missed = line.join(drawn.select("_number").distinct(), "_number", "left_anti") \
        .withColumn("slot", F.col("_number") + F.lit(slots)).select(*columns)
    all_slots = drawn.unionByName(missed)
    counts = all_slots.groupBy("_number").agg(F.count("*").alias("_slots"))
    return running_total(all_slots, "_number", F.lit(1), "block", F.floor(F.col("slot") / 100_000), [F.col("slot")]) \
        .join(counts, "_number") \
        .select("slot", "source", "block", F.ceil(F.col("target_words") / F.col("_slots")).alias("block_words"),
                "target_words")


def mix(docs: DataFrame, size: Column | None = None, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3,
        slot_words: int = SLOT_WORDS) -> DataFrame:
    """What every slot of the mix takes: ``(slot, doc_id, repeat, first_word, words)`` and the document's
    ``size``, ``source_size`` and ``target``.

    ``docs`` has ``doc_id``, ``source`` and ``text``, and ``size`` is a document's
    size, the number of its words if not given.  ``repeat`` counts the passes
    over the source.  A document of which nothing is taken stands once with a
    NULL slot and 0 words, also one with a NULL or empty text.  The result
    depends on the ids, sources and sizes only, so reruns agree.  Rows that
    repeat an id are separate documents of that id.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", (size if size is not None else n_words(F.col("text"))).alias("size")).checkpoint()
    targets = source_targets(sized, weights, most_repeats).checkpoint()
    slots = schedule(targets, slot_words).withColumnRenamed("source", "_source")
    blocks = slots.groupBy("_source").agg(F.first("block_words").alias("block_words"), F.first("target_words").alias("target_words"))
    # Rebalanced rows let adaptive execution split the join for a source with very many documents.
    known = targets.join(blocks, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source") \
        .withColumnRenamed("source", "_source").hint("rebalance")
    bucket, order = shuffled("doc_id")
    laid = running_total(sized, "source", F.col("size"), "_at", bucket, order) \
        .join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    begin = F.col("_at") + F.col("repeat") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.col("target_words"))
    passes = laid.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))) \
        .withColumn("_begin", begin).withColumn("_end", F.coalesce(end, F.lit(0))) \
        .withColumn("_taken", (F.col("size") > 0) & (F.col("_end") > F.col("_begin"))) \
        .where(F.col("_taken") | (F.col("repeat") == 0))
    pieces = passes.withColumn("block", F.explode(F.when(F.col("_taken"), F.sequence(
        F.floor(F.col("_begin") / F.col("block_words")), F.floor((F.col("_end") - 1) / F.col("block_words")))
    ).otherwise(F.array(F.lit(None).cast("long")))))
    slots = slots.select("slot", "_source", F.col("block").alias("_block"))
    first = F.greatest(F.col("_begin"), F.col("block") * F.col("block_words"))
    last = F.least(F.col("_end"), (F.col("block") + 1) * F.col("block_words"))
    return pieces.join(slots, (F.col("block") == F.col("_block")) & F.col("source").eqNullSafe(F.col("_source")), "left") \
        .select("slot", "doc_id", "source", "repeat", (first - F.col("_begin")).alias("first_word"),
                F.when(F.col("_taken"), last - first).otherwise(F.lit(0)).alias("words"), "size", "source_size", "target", F.col("_at").alias("position"))


def taken_words(mixed: DataFrame) -> DataFrame:
    """One row per document of a mix: its ``size``, ``source_size``, ``target``, the words ``taken`` in all, and the
    ``first_slot`` that takes some (NULL if none does)."""
    return mixed.groupBy("doc_id", "source", "position", "size", "source_size", "target") \
        .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot")).drop("source", "position")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them, with their columns unchanged: one row for each time one is taken.

    The rows stand in the order of the schedule, each where its first word is taken.
    Where a target ends inside a document, its last copy holds only the words taken, joined by single spaces.
    """
    copies = mix(docs, **options).where("words > 0").groupBy("doc_id", "position", "repeat", "size") \
        .agg(F.sum("words").alias("_words"), F.min("slot").alias("_slot")) \
        .select(F.col("doc_id").alias("_id"), "_words", F.col("size").alias("_size"), "_slot", "repeat", "position")
    text = F.col("_row")["text"]
    cut = F.array_join(F.slice(F.filter(F.split(text, "[ \t\n\x0b\f\r]+"), lambda w: w != ""), 1, F.col("_words")), " ")
    order = ["_slot", "repeat", "position", "_id"]
    laid = packed_rows(docs).join(copies, "_id").repartitionByRange(*order).sortWithinPartitions(*order)
    return unpacked(laid, docs.columns, F.when(F.col("_words") < F.col("_size"), cut).otherwise(text))
