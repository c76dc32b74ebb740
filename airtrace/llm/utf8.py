"""Vectorised access to the bytes of Arrow text columns."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

CHUNK_BYTES = 1 << 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(data, bounds)`` for runs of whole texts of about ``most`` bytes; NULL is empty.

    Text ``i`` of a run is ``data[bounds[i]:bounds[i + 1]]``. A text longer than
    ``most`` comes alone.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        last = min(last, len(texts))
        own = bounds[first:last + 1]
        yield data[own[0]:own[-1]], own - own[0]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and leave every other byte as it is."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, hashes, text)`` of the words between white-space bytes, or those marked in ``between``.

    ``hashes`` are 64-bit polynomial hashes of the words' bytes and lengths,
    ``text`` is the index of the text that holds the word.
    """
    space = between[data]
    first, last = ~space, ~space
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first[inner] = ~space[inner]
    last[inner - 1] = ~space[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, starts, "right") - 1
    if not len(starts):
        return starts, np.zeros(0, np.uint64), text
    lengths = ends - starts
    # Each byte counts by the power of its place in the word.
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR, np.uint64))
    data, space = data[starts[0]:], space[starts[0]:]
    from_first = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(from_first, np.diff(np.append(from_first, len(data))))
    value = (data.astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, len(powers) - 1)]
    value[space] = 0
    return starts, mixed(np.add.reduceat(value, from_first) + lengths.astype(np.uint64)), text


cloudpickle.register_pickle_by_value(sys.modules[__name__])
