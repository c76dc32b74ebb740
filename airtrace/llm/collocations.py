"""Phrases whose words occur together more often than their parts suggest.

Texts are lower-cased (A to Z), cut into pieces at punctuation and line breaks, and pieces into
words at blanks and tabs. A phrase is two to five words of a piece that occur at least
``least`` times in its language. Cut in two, it scores ``1000 * count * words / (count of one part *
count of the other)``, rounded down; its weakest cut decides. Phrases that only ever occur inside a
longer phrase are dropped.

Single words are counted with their text. Longer phrases are counted as packed word ids in
counting quotient filters: every task writes sorted filters of what it has read, and the
filters of a quotient are merged wherever Spark puts them. A phrase can only be frequent if
its parts are, so tasks skip n-grams with a part that a bitmap of frequent parts rules out. The
bitmap has a fixed size; if it fills up, more n-grams are counted, and the result is the same.

NULL languages are ``und``; NULL and empty texts have no words.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.llm import quotient_filter, utf8
from airtrace.sources.work_tables import stored

LONGEST = 5
BITMAP_BITS = 27
# N-grams that a task gathers before it writes their filters.
GATHERED = 1 << 21
# One filter quotient for about so many words.
WORDS_PER_QUOTIENT = 1 << 22
_BLANK, _BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"
_BETWEEN = np.isin(np.arange(256), list(_BLANK + _BREAK))
_BREAKS = np.isin(np.arange(256), list(_BREAK))
_WORDS = pa.schema([("id", pa.int64()), ("lang", pa.string()), ("word", pa.binary()), ("count", pa.int64())])


def word_ids(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """``(data, bounds, starts, ids, piece, text)`` for runs of texts in a batch of languages and texts.

    An id stands for a word of one language. Words next to each other share a phrase if
    they share their ``piece``. ``text`` counts from the start of the batch.
    """
    names = batch.column(0).dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names.dictionary.to_pylist()], np.uint64)
    salts, done = salts[names.indices.to_numpy()], 0
    for data, bounds in utf8.chunks(batch.column(1)):
        data = utf8.lower_ascii(data)
        starts, hashes, text = utf8.words(data, bounds, _BETWEEN)
        yield data, bounds, starts, utf8.mixed(hashes ^ salts[done + text]), np.cumsum(_BREAKS[data])[starts] + text, text + done
        done += len(bounds) - 1


def word_texts(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The words that start at ``starts``."""
    stops = np.union1d(np.flatnonzero(_BETWEEN[data]), bounds[1:])
    lengths = stops[np.searchsorted(stops, starts, "right")] - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])


def count_words(texts: DataFrame) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``count`` of every word in ``lang`` and ``text``."""
    def summed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        _, first, owner = np.unique(rows["id"].to_numpy(), return_index=True, return_inverse=True)
        counts = np.bincount(owner, rows["count"].to_numpy(), len(first)).astype(np.int64)
        return rows.take(pa.array(first)).set_column(3, "count", pa.array(counts)).combine_chunks().to_batches()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for data, bounds, starts, ids, _, text in word_ids(batch):
                found, first, counts = np.unique(ids, return_index=True, return_counts=True)
                if len(found):
                    parts.append(pa.record_batch([pa.array(found.view(np.int64)), batch.column(0).take(pa.array(text[first])),
                                                  word_texts(data, bounds, starts[first]), pa.array(counts)], schema=_WORDS))
                if sum(map(len, parts)) > GATHERED:
                    parts = [summed(parts)]
                    if len(parts[0]) > GATHERED // 2:
                        yield parts.pop()
        if parts:
            yield summed(parts)

    return (texts.mapInArrow(count, "id long, lang string, word binary, count long")
            .groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").cast("string").alias("word"), F.sum("count").alias("count")))


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``BITMAP_BITS`` address bits with the leading bits of every ``key``."""
    place, page = F.shiftrightunsigned("key", 64 - BITMAP_BITS), 1 << 15
    pages = keys.groupBy((place / page).cast("int").alias("page")).agg(F.bitmap_construct_agg(place % page).alias("bits"))
    bits = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in pages.toLocalIterator():
        bits[row.page * page // 8:(row.page + 1) * page // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def count_phrases(texts: DataFrame, sizes: range, part_size: int, parts: np.ndarray, least: int, quotient_bytes: int) -> DataFrame:
    """``ids``, ``count`` and filter ``key`` of n-grams of these sizes with ``least`` occurrences or more.

    ``parts`` is the bitmap of n-grams of ``part_size`` that are frequent.
    """
    shared = texts.sparkSession.sparkContext.broadcast(parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {size: [] for size in sizes}
        bits = shared.value
        for batch in batches:
            for _, _, _, ids, piece, _ in word_ids(batch):
                grams = lambda size: np.stack([ids[k:max(k, len(ids) - size + 1 + k)] for k in range(size)])
                place = quotient_filter.permuted(grams(part_size))[0] >> np.uint64(64 - BITMAP_BITS)
                frequent = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                for size in sizes:
                    starts = np.arange(max(0, len(ids) - size + 1))
                    starts = starts[piece[starts] == piece[starts + size - 1]]
                    for k in range(size - part_size + 1):
                        starts = starts[frequent[starts + k]]
                    found[size].append(ids[starts + np.arange(size)[:, None]])
                    if sum(f.shape[1] for f in found[size]) > GATHERED:
                        yield from quotient_filter.filters(np.concatenate(found[size], axis=1), quotient_bytes)
                        found[size].clear()
        for some in found.values():
            if some:
                yield from quotient_filter.filters(np.concatenate(some, axis=1), quotient_bytes)

    def merge(rows: pa.Table) -> pa.Table:
        ngrams, counts = quotient_filter.merged(rows, quotient_bytes)
        kept = counts >= least
        ngrams, counts = ngrams[:, kept], counts[kept]
        size, n = ngrams.shape
        ids = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * size), pa.array(np.ascontiguousarray(ngrams.T).view(np.int64).ravel()))
        return pa.table({"ids": ids, "count": counts, "key": quotient_filter.permuted(ngrams)[0].view(np.int64)})

    filters = texts.mapInArrow(gather, quotient_filter.SCHEMA)
    return filters.groupBy("size", "quotient").applyInArrow(merge, "ids array<long>, count long, key long")


def cut_score(count: str, words: str, left: str, right: str) -> Column:
    """``floor(1000 * count * words / (left * right))``, exact beyond 64 bits."""
    wide = lambda name: f"CAST({name} AS DECIMAL(20, 0))"
    return F.expr(f"({wide(count)} * {wide(words)} * 1000BD) DIV ({wide(left)} * {wide(right)})")


def phrases(documents: DataFrame, least: int = 100) -> DataFrame:
    """``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its weakest cut, ``n`` and ``score``."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_words(texts), "words")
    totals = stored(words.groupBy("lang").agg(F.sum("count").alias("n")), "language-totals")
    quotients = (totals.agg(F.sum("n")).first()[0] or 0) / WORDS_PER_QUOTIENT
    quotient_bytes = 1 if quotients <= 1 << 8 else 2 if quotients <= 1 << 16 else 3
    known = words.where(F.col("count") >= least)
    pairs = stored(count_phrases(texts, range(2, 3), 1, bitmap(known.select(F.col("id").alias("key"))), least, quotient_bytes), "word-pairs")
    longer = stored(count_phrases(texts, range(3, LONGEST + 1), 2, bitmap(pairs), least, quotient_bytes), "longer-phrases")

    found = pairs.union(longer).select("ids", F.col("count").alias("a"))
    inside = [longer.select(F.slice("ids", k, F.size("ids") - 1).alias("ids"), F.col("count").alias("a")) for k in (1, 2)]
    kept = found.join(inside[0].union(inside[1]).distinct(), ["ids", "a"], "left_anti")
    spelled = (kept.select("ids", "a", F.posexplode("ids").alias("at", "id")).join(known.select("id", "lang", "word"), "id")
               .groupBy("ids", "a").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    spelled = spelled.join(totals, "lang").select("lang", F.array_join("words.word", " ").alias("phrase"), "ids", "a", "n")

    counts = found.union(known.select(F.array("id"), "count"))
    size = F.size("ids")
    cuts = (spelled.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"left": F.slice("ids", F.lit(1), F.col("cut")), "right": F.slice("ids", F.col("cut") + 1, size - F.col("cut"))})
            .join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right"))
    weakest = F.min(F.struct(cut_score("a", "n", "l", "r").alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def strongest(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` phrases of each language with the highest score, then count, then in the order of their text, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Parts of a language drop what can't be among its first before it meets in one task.
    in_part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order))
    some = found.withColumn("rank", in_part).where(F.col("rank") <= most)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
