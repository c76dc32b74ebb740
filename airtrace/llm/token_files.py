"""Token-id files: every document compressed on its own with one shared dictionary.

A file set has two Parquet tables. ``dictionary`` holds a zstandard dictionary trained on
serialized id arrays and its hash. ``blocks`` holds blocks of documents in ascending
``doc_id`` order: the dictionary's hash, the compressed documents one after another
(``frames``), where each of them starts (``offsets``), their ids and their token counts. A
short document is read by decompressing its own slice of ``frames``.

Spark writes the tables, so a set appears in any file system Spark reaches and a lost
executor leaves no half-written block. NULL and empty texts hold only the end id. Rows that
repeat a ``doc_id`` follow each other in the order of a hash of their text; NULL ids come first.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.llm.language import runs
from airtrace.llm.worker_cache import worker_cache

BLOCK_BYTES = 4 << 20
SAMPLE = 2000
SAMPLE_BYTES = 1 << 15
DICTIONARY_BYTES = 1 << 16
REMEMBERED_WORDS = 1_000_000
# Words of visible ASCII and of letters with accents that have one form only.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# A byte-level model writes bytes without a visible character as the code points from 256 on, in order.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}
BLOCKS = ("part int, block int, first_token long, dictionary_hash string, doc_ids array<long>, "
          "n_tokens array<long>, offsets array<long>, frames binary")


def cut_pattern(tokenizer: bytes) -> regex.Pattern | None:
    """The pattern by which a tokenizer cuts lower-cased words into pieces, if it works that way."""
    parts = json.loads(tokenizer)
    steps = [s["type"] for s in (parts.get("normalizer") or {}).get("normalizers", [])]
    cutters = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cutters] != ["Split", "ByteLevel"] or cutters[1]["use_regex"]:
        return None
    return regex.compile(cutters[0]["pattern"]["Regex"]) if cutters[0]["invert"] else None


class KnownWords(dict):
    """The ids of words, as little-endian 32-bit integers; a word that is missing is encoded.

    Most new words are new spellings of known pieces, with a capital or a comma, and cost no
    encoding. When ``most`` words are known, the dictionary starts anew; the pieces used
    lately stay.
    """

    def __init__(self, tokenizer: bytes, most: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.model = Tokenizer.from_buffer(tokenizer)
        self.model.encode_special_tokens = True
        self.tokenize = self.model.model.tokenize
        self.cut, self.most = cut_pattern(tokenizer), most
        self.pieces, self.older_pieces = {}, {}

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.older_pieces.get(piece)
            if ids is None:
                letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids = array("I", [token.id for token in self.tokenize(letters)]).tobytes()
            if len(self.pieces) >= self.most // 2:
                self.older_pieces, self.pieces = self.pieces, {}
            self.pieces[piece] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self.cut and _PLAIN.fullmatch(text):
            ids = b"".join(map(self.piece, self.cut.findall(text.lower())))
        else:
            ids = array("I", self.model.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids


def text_encoder(tokenizer: bytes, end_id: int) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids and ``end_id`` as little-endian 32-bit integers.

    The tokenizer must drop white space and never look across it; a worker then encodes each
    distinct word once, as long as it remembers it.
    """
    kept = worker_cache(f"tokenizer-{hashlib.sha256(tokenizer).hexdigest()}")
    if not kept:
        kept["known"] = KnownWords(tokenizer, REMEMBERED_WORDS)
    ids_of, end = kept["known"].__getitem__, np.uint32(end_id).tobytes()
    return lambda texts: [b"".join(map(ids_of, (t or "").encode("utf-8", "replace").split())) + end for t in texts]


def train_dictionary(documents: DataFrame, tokenizer: bytes, end_id: int) -> bytes:
    """Train on the starts of ``SAMPLE`` documents with the smallest id hashes (a bounded sample).

    With too few documents to train on, their ids themselves serve as dictionary.
    """
    import zstandard

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, end_id)
        for batch in batches:
            yield pa.record_batch({"ids": pa.array([ids[:SAMPLE_BYTES] for run in runs(batch.column(0).to_pylist()) for ids in encode(run)], pa.binary())})

    # Only documents with small hashes travel: about twice as many as are taken.
    hashed = documents.select("text", F.xxhash64("doc_id", F.length("text")).alias("h"))
    share = min(1.0, 2 * SAMPLE / max(1, documents.count()))
    some = hashed.where(F.col("h") / 2.0**63 <= 2 * share - 1)
    sample = some.select(F.substring("text", 1, SAMPLE_BYTES).alias("text"), "h").orderBy("h").limit(SAMPLE)
    samples = [row.ids for row in sample.select("text").mapInArrow(ids, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(s) for s in samples]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(map(bytes, samples))[:DICTIONARY_BYTES].ljust(8, b"\0")


def write(documents: DataFrame, path: str, tokenizer: bytes, end_id: int, level: int = 3) -> None:
    """Encode ``text`` and write a file set to the new folder ``path``."""
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, tokenizer, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encode = text_encoder(tokenizer, end_id)
        compress = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        part, block, first, size = TaskContext.get().partitionId(), 0, 0, 0
        ids, counts, frames = [], [], []

        def row() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            values = [part, block, first, name, ids, counts, offsets.tolist(), b"".join(frames)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], names=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            encoded = (data for run in runs(batch.column(1).to_pylist()) for data in encode(run))
            for doc_id, data in zip(batch.column(0).to_pylist(), encoded):
                ids.append(doc_id)
                counts.append(len(data) // 4)
                frames.append(compress(data))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield row()
                    block, first, size = block + 1, first + sum(counts), 0
                    ids, counts, frames = [], [], []
        if ids:
            yield row()

    order = ["doc_id", F.xxhash64("text")]
    (documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(pack, BLOCKS).write.parquet(f"{path}/blocks"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before) and ``ids`` of every document.

    ``ids`` are bytes: little-endian unsigned 32-bit integers.
    """
    dictionaries = {row.hash: bytes(row.dictionary) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("tokens"))
    # One row per writing task.
    before = parts.select("part", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        readers = {h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)).decompress for h, d in dictionaries.items()}
        for batch in batches:
            for row in range(len(batch)):
                start, name, ids, counts, offsets, frames = (batch.column(c)[row] for c in range(6))
                counts, offsets, data = counts.values.to_numpy(), offsets.values.to_numpy(), frames.as_buffer()
                texts = [readers[name.as_py()](data[a:b]) for a, b in zip(offsets, offsets[1:])]
                starts = start.as_py() + np.cumsum(counts) - counts
                yield pa.record_batch({"doc_id": ids.values, "start": pa.array(starts), "ids": pa.array(texts, pa.binary())})

    return (blocks.join(F.broadcast(before), "part")
            .select((F.col("before") + F.col("first_token")).alias("start"), "dictionary_hash", "doc_ids", "n_tokens", "offsets", "frames")
            .mapInArrow(unpack, "doc_id long, start long, ids binary"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, or of each row that had this ``doc_id``.

    Only the slices of this document are cut from their blocks and decompressed.
    """
    import zstandard

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id)))
    places = F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda at: F.get("doc_ids", at) == doc_id)
    slices = blocks.select("dictionary_hash", "frames", "offsets", F.explode(places).alias("at")).select(
        F.col("dictionary_hash").alias("hash"), F.expr("substring(frames, CAST(offsets[at] + 1 AS INT), CAST(offsets[at + 1] - offsets[at] AS INT))").alias("frame"))
    found = slices.join(spark.read.parquet(f"{path}/dictionary"), "hash").collect()
    return [np.frombuffer(zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(r.dictionary))).decompress(bytes(r.frame)), "<u4") for r in found]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
