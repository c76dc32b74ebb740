"""Approximate nearest neighbours by cosine with multi-index hashing.

Vectors become binary codes: signs after rotations that are learned (iterative
quantization) on a bounded sample so that signs lose little. A code is cut into
substrings of eight bits, each with its own inverted index. By the pigeonhole principle
a code within ``r`` bits of a query is within ``r / substrings`` bits of it in one
substring, so probing the indexes to that radius retrieves every such code. The radius
follows from the nearest vectors found so far: the bits at which an equally near vector
is expected to differ, with a margin. All codes within it are reranked on the original
vectors in double precision.

Vectors and queries meet in blocks of bounded size, which Spark deals out evenly; nothing
grows with the data in one task. NULL vectors, zero vectors and vectors with NULL or
non-finite components take no part, nor do vectors of another length than most. Repeated
rows count once; a query never finds its own id; ties go to the smaller id.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrace.sources.work_tables import stored

SAMPLE = 20_000
BLOCK = 8192
QUERY_BLOCK = 1024
_NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])


def usable(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``v`` (doubles) of the vectors that have a direction, each row once."""
    rows = vectors.select(F.col(vector_id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(sound).dropDuplicates()
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def learn_rotations(rows: DataFrame, rotations: int = 4, rounds: int = 20, seed: int = 11) -> np.ndarray:
    """Rotations side by side, learned on the ``SAMPLE`` vectors with the smallest id hashes."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()
    unit = _unit(_matrix(sample["v"])) if len(sample) else np.zeros((0, 1))
    rng, found = np.random.default_rng(seed), []
    for _ in range(rotations):
        rotation = np.linalg.qr(rng.normal(size=(unit.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(unit.T @ np.sign(unit @ rotation))
            rotation = left @ right
        found.append(rotation)
    return np.concatenate(found, axis=1)


@dataclass
class SubstringIndex:
    """The codes of a block and, per substring, its rows in the order of the substring's value."""

    codes: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> SubstringIndex:
        order = np.argsort(codes, axis=0, kind="stable").T
        counts = np.stack([np.bincount(c, minlength=256) for c in codes.T])
        return cls(codes, order, np.concatenate([np.zeros((len(counts), 1), np.int64), counts.cumsum(axis=1)], axis=1))

    def within(self, code: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Every row whose code differs from ``code`` in at most ``radius`` bits, and its distance."""
        substrings = len(self.order)
        probed = np.zeros(len(self.codes), bool)
        for j in range(substrings):
            hit = _NEAR[code[j]] <= radius // substrings
            probed[self.order[j][np.repeat(hit, np.diff(self.starts[j]))]] = True
        rows = np.flatnonzero(probed)
        distance = np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64)
        return rows[distance <= radius], distance[distance <= radius]


def encode(unit: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Binary codes, eight bits to a byte."""
    return np.packbits(unit @ rotations > 0, axis=1)


def nearest(index: SubstringIndex, unit: np.ndarray, ids: np.ndarray, code: np.ndarray, query: np.ndarray,
            query_id: int, k: int, first: int = 64, margin: float = 2.5) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the ``k`` nearest rows of a block, best first."""
    bits, substrings = 8 * len(code), len(code)
    radius = substrings - 1
    while True:
        rows, distance = index.within(code, radius)
        other = ids[rows] != query_id
        rows, distance = rows[other], distance[other]
        if len(rows) >= first or radius >= bits:
            break
        radius += substrings
    if radius < bits:
        closest = rows[np.argpartition(distance, first - 1)[:first]]
        reached = np.sort(unit[closest] @ query)[-min(k, first)]
        share = np.arccos(np.clip(reached, -1, 1)) / np.pi
        rows, _ = index.within(code, int(np.ceil(bits * share + margin * np.sqrt(bits * share * (1 - share)) + 1)))
        rows = rows[ids[rows] != query_id]
    cosine = unit[rows] @ query
    best = np.lexsort((ids[rows], -cosine))[:k]
    return ids[rows][best], cosine[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest found vectors.

    With fewer than ``k`` other vectors, a query returns them all.
    """
    rows, asked = stored(usable(vectors, vector_id, vector), "vectors"), stored(usable(queries, vector_id, vector), "queries")
    rotations = learn_rotations(rows)
    blocks, query_blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, BLOCK), (asked, QUERY_BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("id", "v", F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias("i"), every(query_blocks).alias("j"))
    met = asked.select("id", "v", every(blocks).alias("i"), F.pmod(F.xxhash64("id", "v"), F.lit(query_blocks)).cast("int").alias("j"))

    def compare(block: pa.Table, questions: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(questions):
            ids, unit = block["id"].to_numpy(), _unit(_matrix(block["v"]))
            index = SubstringIndex.of(encode(unit, rotations))
            wanted = _unit(_matrix(questions["v"]))
            for query_id, query, code in zip(questions["id"].to_numpy(), wanted, encode(wanted, rotations)):
                near, score = nearest(index, unit, ids, code, query, query_id, k)
                found.append((np.full(len(near), query_id), near, score))
        columns = [np.concatenate([np.zeros(0, kind), *[f[c] for f in found]]) for c, kind in enumerate((np.int64, np.int64, np.float64))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = (dealt.groupBy("i", "j").cogroup(met.groupBy("i", "j"))
             .applyInArrow(compare, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
