"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every character n-gram of the lower-cased text, with runs of other characters than
letters read as one blank, is hashed to a bucket. Training counts buckets per
language on Spark; the table of log probabilities (languages x buckets) is small and
travels with the tasks, which score batches of texts at once. Texts that are NULL or
hold no letter are ``und`` with score 0. Rows with a NULL language or text teach
nothing. If no row teaches anything, every text is ``und``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrace.llm.worker_cache import worker_cache

UNKNOWN = "und"
ORDERS = (1, 2, 3)
CHUNK_CHARS = 1 << 20


def _letter_table() -> np.ndarray:
    """Lower-case code point of every letter, a blank for all other characters."""
    kept = worker_cache("letters")
    if not kept:
        table = np.full(0x110000, 32, dtype=np.uint32)
        for point in range(0x110000):
            if not 0xD800 <= point < 0xE000 and (c := chr(point)).isalpha():
                table[point] = ord(c.lower()[0])
        kept["table"] = table
    return kept["table"]


def runs(texts: list[str | None], most: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Cut a list of texts into runs of about ``most`` characters, whole texts each."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text or "") > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text or "")
    if run:
        yield run


def ngram_buckets(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, text index)`` of every n-gram; each text is read between two blanks."""
    chars = _letter_table()[np.frombuffer((" " + "  ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32) | (owner[1:] != owner[:-1])
    chars, owner = chars[keep], owner[keep]
    found, owners = [], []
    for n in ORDERS:
        count = len(chars) - n + 1
        if count <= 0:
            continue
        gram = np.full(count, n, dtype=np.uint32)
        for i in range(n):
            gram = (gram ^ chars[i:i + count]) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
        whole = owner[:count] == owner[n - 1:]
        found.append((gram % np.uint32(buckets))[whole])
        owners.append(owner[:count][whole])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[bucket, language]`` and the log share of each language."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most probable language of each text and its posterior probability."""
        names, scores = [], []
        for run in runs([t or "" for t in texts]):
            if not self.languages:
                names += [UNKNOWN] * len(run)
                scores.append(np.zeros(len(run)))
                continue
            bucket, owner = ngram_buckets(run, len(self.log_probability))
            total = np.repeat(self.log_prior[None, :], len(run), axis=0)
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(owner, self.log_probability[bucket, k], len(run))
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            letters = np.array([any(map(str.isalpha, t)) for t in run])
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            scores.append(np.where(letters, share, 0.0))
        return names, np.concatenate([np.zeros(0), *scores])


def fit(documents: DataFrame, buckets: int = 1 << 15, smoothing: float = 0.1) -> LanguageModel:
    """Learn from every document that has both a text and a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                # Place ``buckets`` counts the documents.
                total = counts.setdefault(lang, np.zeros(buckets + 1, np.int64))
                total[buckets] += len(texts)
                for run in runs(texts):
                    total[:buckets] += np.bincount(ngram_buckets(run, buckets)[0], minlength=buckets)
        for lang, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": pa.array(at.astype(np.int32)), "n": pa.array(total[at])})

    taught = documents.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = (taught.mapInArrow(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.zeros((buckets + 1, len(languages)))
    table[counted["bucket"], np.searchsorted(languages, counted["lang"]) if languages else []] = counted["n"]
    grams, documents_of = table[:-1] + smoothing, table[-1]
    return LanguageModel(languages, np.log(documents_of / max(documents_of.sum(), 1)), np.log(grams / grams.sum(axis=0)))


def predict(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def language_of(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return language_of(text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
