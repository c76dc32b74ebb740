"""Benchmark decontamination: find windows of benchmark items inside documents.

A window is a run of ``window`` consecutive words of an item; an item with fewer words
is one window. Windows are matched exactly by a prefix-filtered join: words are ordered
by how rare they are in the documents, and the rarest word of every window (its
necessary prefix under exact containment) is joined with the documents' words. Bounds on
length and position discard meetings that can't hold a whole window, and the words to
both sides decide how far document and item agree.

Documents are scanned with bounded lists of words, so a large benchmark costs more
passes, not more memory. NULL texts have no words; items without words match
nothing; items may repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrace.sources.work_tables import stored

# Letters A to Z in both cases, digits and everything beyond ASCII make up words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS_PER_SCAN = 20_000


def word_list(text: str | Column) -> Column:
    """The words of a text, in their own case."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def _among(words: list[str]) -> Callable[[Column], Column]:
    return lambda word: word.isin(words)


def word_slices(words: DataFrame) -> Iterator[list[str]]:
    """The distinct values of a one-column table as lists of about ``WORDS_PER_SCAN``."""
    words = words.toDF("word").distinct()
    slices = max(1, -(-words.count() // WORDS_PER_SCAN))
    for k in range(slices):
        yield [row.word for row in words.where(F.pmod(F.xxhash64("word"), F.lit(slices)) == k).collect()]


def _plain(words: Column) -> Column:
    """Lower-case A to Z in an array of words."""
    return F.split(F.translate(F.array_join(words, " "), UPPER, LOWER), " ")


def _agreement(one: Column, other: Column) -> Column:
    """How many leading elements two arrays share."""
    differs = F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs == 0, F.size(one)).otherwise(differs - 1).cast("int")


def rare_words(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """One row per place in an item whose word is the rarest of some window.

    Holds the word, its place, the item's length, and the words before (nearest first)
    and after it that a shared window can reach.
    """
    items = benchmark.select("item_id", _plain(word_list("text")).alias("item_words")).where("item_words[0] != ''")
    items = stored(items.dropDuplicates(), "benchmark-words")
    folded = F.split(F.lower("text"), BETWEEN_WORDS)
    frequency = stored(reduce(DataFrame.union, [
        documents.select(F.explode(F.filter(folded, _among(own))).alias("folded"))
        .groupBy("folded").agg(F.count("*").alias("n"))
        for own in word_slices(items.select(F.explode(F.transform("item_words", F.lower))))]), "word-counts")
    placed = (items.select("item_id", "item_words", F.posexplode("item_words").alias("at", "word"))
              .withColumn("folded", F.lower("word")).join(frequency, "folded", "left"))
    ranked = (placed.groupBy("item_id", "item_words")
              .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n")))).alias("ranks")))
    length = F.size("item_words")
    windows = F.sequence(F.lit(0), F.greatest(F.lit(0), length - window))
    rarest = F.transform(windows, lambda i: F.array_min(F.transform(
        F.slice("ranks", i + 1, F.lit(window)), lambda r: F.struct(r["n"].alias("n"), r["at"].alias("at"))))["at"])
    anchors = ranked.select("item_id", "item_words", length.alias("item_length"), F.explode(F.array_distinct(rarest)).alias("item_at"))
    reach = F.least(F.col("item_at"), F.lit(window - 1))
    return anchors.select(
        "item_id", "item_length", "item_at", F.expr("item_words[item_at]").alias("word"),
        F.reverse(F.slice("item_words", F.col("item_at") - reach + 1, reach)).alias("item_before"),
        F.slice("item_words", F.col("item_at") + 2, F.lit(window - 1)).alias("item_after"))


def scan(documents: DataFrame, words: list[str], window: int) -> DataFrame:
    """Every document's ``n_words`` and its ``met`` words of a list, each with the words around it."""
    own = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_list("text").alias("doc_words"))
    places = F.filter(F.transform("doc_words", lambda w, at: F.when(F.lower(w).isin(words), at)), lambda at: at.isNotNull())

    def around(at: Column) -> Column:
        before = F.least(at, F.lit(window - 1))
        return F.struct(
            at.alias("at"), F.translate(F.get("doc_words", at), UPPER, LOWER).alias("word"),
            F.reverse(_plain(F.slice("doc_words", at - before + 1, before))).alias("before"),
            _plain(F.slice("doc_words", at + 2, F.lit(window - 1))).alias("after"))

    return own.select("doc_id", "text_hash", F.coalesce(F.size("doc_words"), F.lit(0)).cast("long").alias("n_words"),
                      F.transform(places, around).alias("met"))


def matches(scanned: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """Runs of words that a document and an item share and that hold a whole window."""
    met = scanned.select("doc_id", "text_hash", "n_words", F.explode("met").alias("m")).select("doc_id", "text_hash", "n_words", "m.*")
    need = F.least(F.lit(window), F.col("item_length"))
    before = F.least(F.size("item_before"), F.col("at"))
    after = F.least(F.size("item_after"), F.col("n_words") - 1 - F.col("at"))
    return (met.join(anchors, "word").where(before + after + 1 >= need)
            .withColumn("left", _agreement(F.col("item_before"), F.col("before")))
            .withColumn("right", _agreement(F.col("item_after"), F.col("after")))
            .where(F.col("left") + F.col("right") + 1 >= need)
            .select("doc_id", "text_hash", "item_id", (F.col("at") - F.col("left")).alias("start"),
                    (F.col("at") + F.col("right") + 1).alias("end")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every row of ``documents``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside matched windows and ``items`` lists the items they
    come from. Rows that repeat an id with another text stay apart.
    """
    anchors = stored(rare_words(documents, benchmark, window), "rare-words")
    scans = [stored(scan(documents, own, window), "scanned") for own in word_slices(anchors.select(F.lower("word")))]
    matched = reduce(DataFrame.union, [matches(scanned, anchors, window) for scanned in scans])
    covered = F.aggregate(
        F.array_sort("runs"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda seen, run: F.struct(
            (seen["n"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["start"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], run["end"]).alias("end")),
        lambda seen: seen["n"])
    found = matched.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("runs"), F.collect_set("item_id").alias("items"),
    ).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), covered.alias("n_hit"), "items")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return scans[0].select("doc_id", "text_hash", "n_words").join(found, same, "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop every document that holds a window of a benchmark item."""
    found = contamination(documents, benchmark, window).where("n_hit > 0").select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(documents["text"]) == found["found_hash"])
    return documents.join(found, same, "left_anti")
