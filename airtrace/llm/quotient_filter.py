"""Counting quotient filters of packed n-grams.

An n-gram of word ids is one number of 64 bits a word. An invertible step mixes its first
lane with the others, so that its leading bytes, the quotient, spread evenly even where many
n-grams share words. A filter lists, for one quotient, the sorted remainders (all other bits)
and their counts. Nothing is rounded or hashed away: quotient and remainder give back the
n-gram, and merged filters hold exact sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from airtrace.llm.utf8 import mixed

SCHEMA = "size int, quotient long, remainders binary, counts binary, large binary"
_FILTER = pa.schema([("size", pa.int32()), ("quotient", pa.int64()), ("remainders", pa.binary()), ("counts", pa.binary()), ("large", pa.binary())])
# A count of this or more stands in ``large``.
_LARGE = 255


def permuted(ngrams: np.ndarray) -> np.ndarray:
    """Mix the first lane of ``(lanes, n)`` n-grams with the others; a second call undoes it."""
    mask = np.zeros(ngrams.shape[1], np.uint64)
    for lane in ngrams[:0:-1]:
        mask = mixed(mask * np.uint64(3) + lane)
    return np.concatenate([ngrams[:1] ^ mask, ngrams[1:]])


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and how often each occurs or what its counts add up to."""
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    first = np.ones(keys.shape[1], bool)
    first[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    starts = np.flatnonzero(first)
    if counts is None:
        return keys[:, starts], np.diff(np.append(starts, keys.shape[1]))
    return keys[:, starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def filters(ngrams: np.ndarray, quotient_bytes: int) -> Iterator[pa.RecordBatch]:
    """Filters of the ``(lanes, n)`` n-grams, one row for each quotient."""
    keys, counts = summed(permuted(ngrams))
    size, n = keys.shape
    if not n:
        return
    quotients = keys[0] >> np.uint64(64 - 8 * quotient_bytes)
    starts = np.flatnonzero(np.append(True, quotients[1:] != quotients[:-1]))
    remainders = np.ascontiguousarray(keys.T.astype(">u8")).view(np.uint8).reshape(n, 8 * size)[:, quotient_bytes:].tobytes()
    small, width = np.minimum(counts, _LARGE).astype(np.uint8), 8 * size - quotient_bytes
    rows = [(size, int(quotients[a]), remainders[a * width:b * width], small[a:b].tobytes(), counts[a:b][counts[a:b] >= _LARGE].astype("<i8").tobytes())
            for a, b in zip(starts, np.append(starts[1:], n))]
    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _FILTER)], schema=_FILTER)


def merged(rows: pa.Table, quotient_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in filters of one size and quotient, and their summed counts."""
    size, quotient = rows["size"][0].as_py(), rows["quotient"][0].as_py()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8).astype(np.int64)
    counts[counts == _LARGE] = np.frombuffer(b"".join(rows["large"].to_pylist()), "<i8")
    lanes = np.empty((len(counts), 8 * size), np.uint8)
    lanes[:, :quotient_bytes] = np.frombuffer(quotient.to_bytes(quotient_bytes, "big"), np.uint8)
    lanes[:, quotient_bytes:] = np.frombuffer(b"".join(rows["remainders"].to_pylist()), np.uint8).reshape(len(counts), -1)
    keys, counts = summed(np.ascontiguousarray(lanes.view(">u8").astype(np.uint64).T), counts)
    return permuted(keys), counts


cloudpickle.register_pickle_by_value(sys.modules[__name__])
