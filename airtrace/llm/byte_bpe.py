"""Byte-level BPE encoding and decoding with a local rank file.

The rank file is read on the driver and travels to the tasks (its size is fixed by
the vocabulary), so executors need no copy. Long texts are cut before encoding at
places where the split pattern always ends a match, which gives the same ids as the
whole text at once and keeps each piece small. NULL encodes like the empty text, to
no ids; no special tokens are recognised.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrace.llm.worker_cache import worker_cache

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16

# A run of white space starts a match after any other character, and its last
# character starts one when something follows: cutting there changes no match.
_CUT = re.compile(r"(?<=\S)(?=\s)|(?<=\s)(?=\s\S)")


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, for ``encode`` and ``decode``."""
    with open(path, "rb") as file:
        return file.read()


def _encoding(ranks: bytes):
    loaded, key = worker_cache("byte_bpe"), hashlib.sha256(ranks).digest()
    if key not in loaded:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        loaded[key] = tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return loaded[key]


def pieces(text: str, most: int = PIECE_CHARS) -> list[str]:
    """Cut a text at safe places into pieces of about ``most`` characters."""
    found, start = [], 0
    while len(text) - start > most:
        cut = _CUT.search(text, start + most)
        if not cut:
            break
        found.append(text[start:cut.start()])
        start = cut.start()
    return [*found, text[start:]]


def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    encode_piece = _encoding(ranks).encode_ordinary

    def encode_text(text: str) -> list[int]:
        if len(text) <= PIECE_CHARS:
            return encode_piece(text)
        return [i for piece in pieces(text) for i in encode_piece(piece)]

    return encode_text


def encode(ranks: bytes, text: str | Column = "text") -> Column:
    """Token ids of each whole text."""
    @F.arrow_udf("array<int>")
    def byte_bpe_ids(texts: pa.Array) -> pa.Array:
        to_ids = encoder(ranks)
        ids = [np.array(to_ids(t.as_py() or ""), dtype=np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return byte_bpe_ids(text)


def decode(ranks: bytes, ids: str | Column = "ids") -> Column:
    """The raw bytes that each id array stands for; NULL decodes to no bytes."""
    @F.arrow_udf("binary")
    def byte_bpe_bytes(arrays: pa.Array) -> pa.Array:
        to_bytes = _encoding(ranks).decode_bytes
        return pa.array([to_bytes(a.values.to_numpy(zero_copy_only=False).tolist()) if a.is_valid else b"" for a in arrays], pa.binary())

    return byte_bpe_bytes(ids)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
