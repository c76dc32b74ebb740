"""Line dedup: drop lines whose template recurs across documents.

Lines are parsed like log messages with a tree of fixed depth: a line belongs to the leaf
given by its number of tokens (between white space) and its leading tokens, with tokens that hold a digit, an
``@`` or a link read as a variable field. In a leaf that many documents share, a token that
only a small share of them has at its place is a variable field too; what remains constant is
the template, and it must cover most of the line, variable fields included. Leaves can mix several kinds of lines, so a
line that fits no template at the first share is tried at the next, smaller one, and a line
that repeats word for word is a template of its own.

A template recurs when texts hold it that are not copies of each other. Equal texts are one,
and two texts are copies when they have most of their word pairs in common, which a passage
or footer that fills half of each does not reach. Copies keep the lines they share only with
each other, for document-level deduplication to handle.

Lines with fewer than ``least_tokens`` tokens are kept, unless they are long: many scripts
write whole sentences without blanks, and those lines count when they repeat exactly. NULL and empty texts stay as they
are; other texts keep their remaining lines in order, and become empty if none remains.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrace.operators.membership import marked_members, possible_members
from airtrace.sources.work_tables import scratch, stored

VARIABLE = r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*|[^\s:]*+://\S+)"
FIELD = "<*>"
SPACE = r"[ \t\f\r\x0B\u00A0\u3000]{2,}+|[\t\f\r\x0B\u00A0\u3000]"
# What a text must hold for ``SPACE`` to match; plain searches are much faster.
SPACED = ("  ", "\t", "\f", "\r", "\x0B", "\u00A0", "\u3000")
LONG_BYTES = 30
# Scripts that are written without blanks.
UNBROKEN = r"[\u0E00-\u0EFF\u3040-\u9FFF]"
SKETCH = 64
DEPTH = 4
SHARES = (0.5, 0.1)


def masked(text: Column) -> Column:
    """Read every variable field as the same token."""
    return F.regexp_replace(text, VARIABLE, FIELD)


def spaced() -> Column:
    """Whether ``text`` holds other white space than single blanks and line breaks."""
    return reduce(Column.__or__, [F.contains("text", F.lit(space)) for space in SPACED])


def texts_among(documents: DataFrame, hashes: DataFrame, name: str) -> DataFrame:
    """The texts whose hash is in column ``name`` of ``hashes``, and few others."""
    return possible_members(documents.select("text"), F.xxhash64("text"), hashes, F.col(name))


def parsed_lines(documents: DataFrame, least_tokens: int) -> DataFrame:
    """Lines of each text: ``text_hash``, ``at``, ``line``, its hash ``exact`` and its ``leaf`` (NULL for short lines).

    White space in ``line`` is evened out to single blanks.
    """
    evened = F.when(spaced(), F.regexp_replace("text", SPACE, " ")).otherwise(F.col("text"))
    lines = documents.where("text IS NOT NULL").select(
        F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(evened, "\n")).alias("at", "line")).withColumn("line", F.trim("line"))
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    leaf = F.xxhash64(tokens, masked(F.substring_index("line", " ", DEPTH)))
    counts = tokens >= least_tokens
    return lines.withColumns({"exact": F.when(counts | (F.octet_length("line") >= LONG_BYTES), F.xxhash64("line")),
                              "leaf": F.when(counts, leaf)})


def sketches(documents: DataFrame) -> DataFrame:
    """``text_hash`` and ``sketch``: the least hashes of each text's word pairs."""
    unbroken = (F.octet_length("text") > F.length("text")) & F.rlike("text", F.lit(UNBROKEN))
    words = (F.when(unbroken, F.split("text", rf"\s+|(?<={UNBROKEN})")).when(spaced(), F.split("text", r"\s+"))
             .otherwise(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")))
    words = documents.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_hash"), words.alias("words"))
    pairs = F.transform("words", lambda word, at: F.hash(word, F.get("words", at + 1)))
    return words.select("text_hash", F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH).alias("sketch"))


def likeness(one: Column, other: Column) -> Column:
    """The share of word pairs that two texts have in common, estimated from their sketches."""
    least = F.slice(F.sort_array(F.array_union(one, other)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(least, one), other)) / F.size(least)


def crowded_lines(lines: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row for each different line of the leaves where several texts have different lines.

    ``weight`` is the number of texts with the line; a text with several lines in the leaf is
    shared out among them. ``in_leaf`` is the number of texts in the leaf.
    """
    members = lines.where("leaf IS NOT NULL").select("leaf", "text_hash", "exact").distinct()
    own = members.groupBy("leaf", "text_hash").agg((1 / F.count("*")).alias("part"))
    different = store(members.join(own, ["leaf", "text_hash"]).groupBy("leaf", "exact").agg(
        F.sum("part").alias("weight"), F.min("text_hash").alias("first"), F.max("text_hash").alias("last")))
    leaves = (different.groupBy("leaf").agg(F.sum("weight").alias("in_leaf"), F.count("*").alias("kinds"), F.min("first").alias("one"), F.max("last").alias("other"))
              .where("kinds > 1 AND one != other").select("leaf", "in_leaf"))
    return different.join(leaves, "leaf")


def templates(lines: DataFrame, crowded: DataFrame, constant_share: float, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``exact`` and ``template`` of the ``crowded`` lines that fit a template of their leaf."""
    key = F.xxhash64("first", "exact")
    # Of all lines, only one copy of each crowded one has to travel with its text.
    texts = possible_members(lines.select(F.col("text_hash").alias("first"), "exact", "line"), key, crowded, key)
    # Spread anew, as few large partitions would hold the rows of all lines.
    split = store(crowded.join(texts, ["first", "exact"]).dropDuplicates(["exact"]).repartition("exact")
                  .withColumn("tokens", F.split(masked(F.col("line")), " ")).drop("line"))
    tokens = (split.select("leaf", "exact", "in_leaf", "weight", "first", "last", F.size("tokens").alias("n"), F.posexplode("tokens").alias("place", "token"))
              .where(~F.col("token").contains(FIELD)).withColumn("constant", F.xxhash64("leaf", "place", "token")))
    shared = (tokens.groupBy("constant").agg(F.sum("weight").alias("texts"), F.min("first").alias("one"), F.max("last").alias("other"))
              .where("one != other").select("constant", "texts"))
    known = tokens.select("leaf", "exact", "in_leaf", "n", "constant").join(store(shared), "constant")
    found = []
    for share in SHARES:
        constant = F.when(F.col("texts") > share * F.col("in_leaf") - 1e-6, F.col("constant"))
        found.append((F.count(constant), F.bit_xor(constant)))
    template = F.coalesce(*[F.when(n >= constant_share * F.first("n"), F.xxhash64(F.first("leaf"), n, all_of_them)) for n, all_of_them in found])
    return known.groupBy("exact").agg(template.alias("template")).where("template IS NOT NULL")


def recurring_lines(documents: DataFrame, least_tokens: int = 3, constant_share: float = 0.8, copy_share: float = 0.5) -> DataFrame:
    """``text_hash`` and ``dropped``: the places of the lines to drop from that text.

    Every holder of a template is compared with the same one of them, so the work grows
    with the number of holders.
    """
    with scratch(documents.sparkSession, "lines") as store:
        lines = store(parsed_lines(documents, least_tokens).select("text_hash", "at", "leaf", "exact").distinct())
        exact = lines.where("exact IS NOT NULL").select("text_hash", "at", F.col("exact").alias("template"))
        crowded = store(crowded_lines(lines, store))
        found = store(templates(parsed_lines(texts_among(documents, crowded, "first"), least_tokens), crowded, constant_share, store))
        fitted = lines.join(found, "exact").select("text_hash", "at", "template").union(exact)
        first = (fitted.groupBy("template").agg(F.min("text_hash").alias("first"), F.max("text_hash").alias("last"))
                 .where("first != last").select("template", "first"))
        repeated = store(fitted.join(store(first), "template"))
        pairs = repeated.where("text_hash != first").select("text_hash", "first").distinct()
        held = repeated.select("text_hash").distinct()
        known = store(sketches(texts_among(documents, repeated, "text_hash")).join(held, "text_hash", "left_semi").dropDuplicates(["text_hash"]))
        unlike = (pairs.join(known, "text_hash")
                  .join(known.select(F.col("text_hash").alias("first"), F.col("sketch").alias("other")), "first")
                  .where(likeness(F.col("sketch"), F.col("other")) < copy_share).select("text_hash", "first"))
        boilerplate = store(repeated.join(unlike, ["text_hash", "first"]).select("template").distinct())
        return stored(repeated.join(boilerplate, "template", "left_semi")
                      .groupBy("text_hash").agg(F.collect_set("at").alias("dropped")), "recurring-lines")


def drop_recurring_lines(documents: DataFrame, **limits) -> DataFrame:
    """The documents without recurring lines; all rows and columns stay. ``limits`` as above.

    ``documents`` are read several times and must hold the same rows each time. Only those that
    may lose lines are shuffled; the others pass as they are.
    """
    found = recurring_lines(documents.select("text"), **limits)
    # Rows travel as one column each, so that no column name of theirs can clash.
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    marked = marked_members(rows, F.col("text_hash"), found, F.col("text_hash"))
    kept = F.filter(F.split("row.text", "\n"), lambda line, at: ~F.array_contains("dropped", at))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    columns = lambda text: [text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns]
    return (marked.where("possible").join(found, "text_hash", "left").select(*columns(text))
            .union(marked.where("NOT possible").select(*columns(F.col("row.text")))))
