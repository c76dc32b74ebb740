"""Mix sources to target weights with a low-discrepancy schedule.

The documents of a source, in an order shuffled by a hash, form one stream of words. The
mix takes each stream up to its target, from the start again where the target is larger
than the source, and cuts it into blocks of equally many words. Slots decide the order of
the blocks: the van der Corput point of a slot falls into the part of [0, 1) that belongs to
one source, so that every stretch of slots holds the sources near their target shares, and
the n-th slot of a source takes its n-th block. The few blocks for which the schedule has no
slot come last.

Targets share the size of all sources by weight. None is larger than ``most_repeats`` times its
source; what such sources leave is shared by the others, by weight again. Sizes count words
between white space. NULL sources form one source, NULL and empty texts have no words and no
place in the mix, and rows that repeat a ``doc_id`` are documents of their own. The result
depends on the rows only, not on their order or partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.sources.work_tables import stored

WORD = r"[^\x20\x09-\x0D]++"
BLOCK_WORDS = 1024
# Hot sources spread over this many stretches of the shuffled order.
ORDER_BITS = 14
SLOTS_PER_CHUNK = 1 << 16
POINT_BITS = 48
CELLS = 1024

_BEFORE = (Window.unboundedPreceding, -1)
_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """One row per source: ``number`` in name order (NULL last), ``source_size``, ``target`` and its part ``low`` to ``high`` of [0, 1).

    ``weights`` repeat along that order. Only sources, not documents, meet in one task.
    """
    by_name, whole = Window.orderBy(F.col("source").asc_nulls_last()), Window.rowsBetween(*_ALL)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") - 1) % len(weights) + 1))
               .withColumn("most", F.col("source_size") * most_repeats).withColumn("total", F.sum("source_size").over(whole)))
    # Sources with the least room for their weight fill up first.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "number")
    left = F.col("total") - F.coalesce(F.sum("most").over(by_room.rowsBetween(*_BEFORE)), F.lit(0))
    full = F.col("most") <= F.col("weight") * left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("full", full)
    level = F.try_divide(F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(whole),
                         F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole))
    sources = sources.withColumn("target", F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * level))
    sources = sources.withColumn("high", F.try_divide(F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, 0)), F.col("total")))
    return sources.select("source", "number", "source_size", "target", F.coalesce(F.lag("high").over(by_name), F.lit(0.0)).alias("low"), "high")


def place(documents: DataFrame, weights: Sequence[float], most_repeats: int = 3) -> DataFrame:
    """Every document with its ``size``, its source's figures and its place ``at`` in the source's stream (NULL without words)."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", "text").alias("order")), "document-sizes")
    sources = source_targets(sizes, weights, most_repeats)
    numbered = (sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
                .withColumn("stretch", F.shiftright("order", 64 - ORDER_BITS)))
    stretches = (numbered.groupBy("number", "stretch").agg(F.sum("size").alias("words"))
                 .select("number", "stretch", F.coalesce(F.sum("words").over(Window.partitionBy("number").orderBy("stretch").rowsBetween(*_BEFORE)), F.lit(0)).alias("before")))
    earlier = F.sum("size").over(Window.partitionBy("number", "stretch").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = numbered.withColumn("earlier", earlier).join(stretches, ["number", "stretch"])
    return stored(placed.withColumn("at", F.when(F.col("size") > 0, F.col("before") + F.col("earlier"))).drop("order", "stretch", "earlier", "before"), "placed-documents")


def point(slot: Column) -> Column:
    """The van der Corput point of a slot: its binary digits mirrored at the point."""
    return F.conv(F.reverse(F.lpad(F.bin(slot), POINT_BITS, "0")), 2, 10).cast("double") / 2.0 ** POINT_BITS


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``slot``, the ``number`` of its source and ``block``, its rank among the slots of that source."""
    last = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    parts = sources.where("high > low").select("number", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), last)).alias("cell"))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), point(F.col("id")).alias("point"))
    dealt = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(parts, "cell").where("point >= low AND point < high")
             .select("slot", "number", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk")))
    chunks = (dealt.groupBy("number", "chunk").count()
              .select("number", "chunk", F.coalesce(F.sum("count").over(Window.partitionBy("number").orderBy("chunk").rowsBetween(*_BEFORE)), F.lit(0)).alias("before")))
    rank = F.row_number().over(Window.partitionBy("number", "chunk").orderBy("slot")) - 1
    return dealt.withColumn("rank", rank).join(chunks, ["number", "chunk"]).select("slot", "number", (F.col("before") + F.col("rank")).alias("block"))


def mix(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: ``slot``, ``block``, ``doc_id``, first word ``begin`` and number of ``words``.

    ``number`` and ``at`` name the document's source and place. A block's pieces follow each other
    by ``round`` and ``at``, and blocks by ``slot``; a NULL ``slot`` comes after all others.
    """
    sources = placed.select("number", "source_size", "target", "low", "high").distinct()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    wanted = F.round("target").cast("long")
    rounds = placed.where((F.col("at") < wanted) & (F.col("source_size") > 0)).select(
        "*", wanted.alias("wanted"), F.explode(F.sequence(F.lit(0), F.floor((wanted - 1 - F.col("at")) / F.col("source_size")))).alias("round"))
    first = F.col("round") * F.col("source_size") + F.col("at")
    spans = rounds.withColumn("first", first).withColumn("end", F.least(F.col("first") + F.col("size"), "wanted"))
    pieces = spans.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("end") - 1) / block_words))))
    begin = F.greatest("first", F.col("block") * block_words)
    return (pieces.join(schedule(sources, -(-total // block_words)), ["number", "block"], "left")
            .select("slot", "number", "block", "round", "doc_id", "at", (begin - F.col("first")).alias("begin"),
                    (F.least("end", (F.col("block") + 1) * block_words) - begin).alias("words")))
