"""SimHash near-duplicate detection with pigeonring filtering.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of
its word shingles. Two texts are linked when their fingerprints differ in few bits,
and classes are the connected components of the links.

Links are found without comparing all pairs. The fingerprint is cut into one segment
more than the allowed differences, arranged in a ring. By the pigeonring principle a
linked pair has a start from which every chain of ``n`` consecutive segments holds at
most ``n - 1`` differences: the first segment is equal and the second differs in at
most one bit. Fingerprints meet when the first segment and two of three parts of the
second agree; longer chains prune what meets, and the full comparison decides.

Equal fingerprints are one node, so copies cost nothing. Inside a group of many
similar fingerprints each one that is reached leaves the search, so the work stays
near the group's size and only a spanning forest of links is written, which keeps the
classes exact. Groups too large for one task are dealt out as pairs of blocks.

NULL and texts without words have fingerprint zero. Rows with a NULL ``doc_id`` take
part, and a class of such rows alone has a NULL ``component_id``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.operators.graphs import connected_components
from airtrace.sources.work_tables import stored

BITS = 64
HASH_SEED = 42
BLOCK = 20_000
SMALL_GROUP = 8


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of one text: the majority bit over XXH64 of its shingles."""
    import xxhash

    found = text.lower().split()
    if not found:
        return 0
    votes, total = np.zeros(BITS, np.int64), max(1, len(found) - words + 1)
    for first in range(0, total, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(found[i:i + words]), HASH_SEED)
                           for i in range(first, min(total, first + (1 << 16)))], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column = "text", words: int = 4) -> Column:
    """The fingerprint of each whole text, as a signed 64-bit number."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return simhash(text)


def segment_masks(max_bits: int) -> list[int]:
    """Masks of ``max_bits + 1`` consecutive segments that cover the fingerprint."""
    cuts = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _parts(mask: int, parts: int = 3) -> list[int]:
    bits = [i for i in range(BITS) if mask >> i & 1]
    return [sum(1 << b for b in bits[k * len(bits) // parts:(k + 1) * len(bits) // parts]) for k in range(parts)]


def meeting_masks(max_bits: int) -> list[tuple[int, int]]:
    """``(start segment, mask)``: a linked pair agrees under one of the masks at least."""
    segments = segment_masks(max_bits)
    if max_bits == 0:
        return [(0, segments[0])]
    return [(i, mask | (segments[(i + 1) % len(segments)] & ~part))
            for i, mask in enumerate(segments) for part in _parts(segments[(i + 1) % len(segments)])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def linked(one: np.ndarray, other: np.ndarray, start: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Positions of the pairs that differ in at most ``max_bits`` bits, pruned chain by chain."""
    segments = np.array(segment_masks(max_bits), np.uint64)
    differ, at = one ^ other, np.arange(len(other))
    start = np.broadcast_to(start, len(other))
    chain = segments[start]
    for more in range(1, max_bits + 1):
        chain = chain | segments[(start + more) % len(segments)]
        keep = np.bitwise_count(differ & chain) <= more
        differ, at, start, chain = differ[keep], at[keep], start[keep], chain[keep]
    return at[np.bitwise_count(differ) <= max_bits]


def spanning_links(values: np.ndarray, start: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one group; each value leaves once reached."""
    rest, links = values, []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            value = waiting.pop()
            near = linked(value, rest, start, max_bits)
            if len(near):
                links.append((np.full(len(near), value), rest[near]))
                waiting.extend(rest[near])
                rest = np.delete(rest, near)
    return links


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``value`` that connect every class.

    Not every linked pair is listed: within a group, a spanning forest.
    """
    masks = meeting_masks(max_bits)
    starts = [start for start, _ in masks]
    keys = distinct.select("value", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("value").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, (_, m) in enumerate(masks)])).alias("k")).select("value", "k.*")
    crowded = keys.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("value"), F.col("blocks"))
    met = (keys.join(crowded, ["mask", "key"])
           .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
           .withColumn("own", own)
           .select("mask", "key", "value", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"), "own")
           .select("mask", "key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "value"))
    group = ["mask", "key", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            columns = columns if held is None else np.concatenate([held, columns])
            last = np.flatnonzero((columns[1:, :4] != columns[:-1, :4]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            held = columns[cut:]
            if cut:
                yield within(columns[:cut])
        if held is not None:
            yield within(held)

    def within(columns: np.ndarray) -> pa.RecordBatch:
        values = columns[:, 4].astype(np.int64).view(np.uint64)
        start = np.array(starts)[columns[:, 0]]
        edge = np.flatnonzero((columns[1:, :4] != columns[:-1, :4]).any(axis=1)) + 1
        bounds = np.concatenate([[0], edge, [len(values)]])
        sizes = np.diff(bounds)
        found = []
        end = np.repeat(np.where(sizes <= SMALL_GROUP, bounds[1:], 0), sizes)
        for step in range(1, SMALL_GROUP):
            one = np.flatnonzero(np.arange(len(values)) + step < end)
            if not len(one):
                break
            near = one[linked(values[one], values[one + step], start[one], max_bits)]
            found.append((values[near], values[near + step]))
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            found += spanning_links(np.unique(values[bounds[k]:bounds[k + 1]]), start[bounds[k]], max_bits)
        empty = np.zeros(0, np.uint64)
        return pa.record_batch({name: pa.array(np.concatenate([empty, *[f[i] for f in found]]).view(np.int64)) for i, name in enumerate("ab")})

    return met.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long")


def near_duplicate_classes(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (signed), ``component_id`` and ``root`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` among all documents reachable over links;
    ``root`` tells classes apart that share it because an id repeats.
    """
    marked = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints("text", words).alias("value")), "fingerprints")
    nodes = marked.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(links(nodes.select("value"), max_bits))
    rooted = (nodes.join(members.withColumnRenamed("node", "value"), "value", "left")
              .select("value", "first_id", F.coalesce("component", "value").alias("root")))
    classes = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (marked.join(classes.select("value", "component_id", "root"), "value")
            .select("doc_id", "text_hash", F.col("value").alias("fingerprint"), "component_id", "root"))


def keep_one_of_each_class(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Of rows of a class that repeat this id one stays, and unrelated texts under one id all
    stay. Rows without an id are outside the classes, and one of each text stays.
    """
    found = near_duplicate_classes(documents, words, max_bits)
    first_text = F.min("text_hash").over(Window.partitionBy("doc_id", "root"))
    surplus = (found.where("doc_id IS NOT NULL").withColumn("first_text", first_text)
               .where("doc_id != component_id OR text_hash != first_text")
               .select(F.col("doc_id").alias("surplus_id"), F.col("text_hash").alias("surplus_hash")).distinct())
    same = (documents["doc_id"] == surplus["surplus_id"]) & (F.xxhash64(documents["text"]) == surplus["surplus_hash"])
    return documents.join(surplus, same, "left_anti").dropDuplicates(["doc_id", "text"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
