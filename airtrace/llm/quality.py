"""Quality classifier: a kernel ridge model over document statistics, with calibrated scores.

Each text is described by a few statistics of its bytes, words and lines. Random
Fourier features of the standardised statistics approximate a Gaussian kernel, so
kernel ridge regression becomes a linear solve: partitions sum their part of the
normal equations and only the summed matrix, whose size does not depend on the
data, reaches the driver. Isotonic regression then turns ridge values into the
share of good documents.

NULL and empty texts have defined statistics (all zero) and are scored like any
other. Labels may repeat: a document counts once, with the mean of its labels;
NULL labels and labels of unknown documents are ignored. Without any usable label
every score is 0.5.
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
from pyspark.sql.types import ArrayType, DoubleType

from airtrace.llm import utf8
from airtrace.sources.work_tables import scratch

STATISTICS = (
    "words", "word_length", "upper", "digit", "line_breaks", "sentence_marks", "symbols",
    "non_ascii", "repeated_neighbours", "distinct_words",
)
_UPPER, _DIGIT, _BREAK, _MARK, _SYMBOL, _HIGH, _OTHER = range(7)
_CLASSES = np.full(256, _OTHER, dtype=np.int64)
_CLASSES[33:127] = _SYMBOL
_CLASSES[97:123] = _OTHER
_CLASSES[65:91] = _UPPER
_CLASSES[48:58] = _DIGIT
_CLASSES[10] = _BREAK
_CLASSES[[ord(c) for c in ".,;:'\"?-()"]] = _MARK
_CLASSES[128:] = _HIGH


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, over the whole text."""
    rows = [np.zeros((0, len(STATISTICS)))]
    for data, bounds in utf8.chunks(texts):
        n = len(bounds) - 1
        size = np.diff(bounds)
        owner = np.repeat(np.arange(n), size)
        by_class = np.bincount(owner * 7 + _CLASSES[data], minlength=7 * n).reshape(n, 7)
        _, hashes, text = utf8.words(data, bounds)
        count = np.bincount(text, minlength=n)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        order = np.lexsort((hashes, text))
        first = np.ones(len(hashes), bool)
        first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        per_byte = by_class[:, :6] / np.maximum(size, 1)[:, None]
        per_word = np.maximum(count, 1)
        rows.append(np.column_stack([
            np.log1p(count), np.log1p(size / per_word) * (count > 0), np.sqrt(per_byte),
            np.bincount(text, same, n) / per_word,
            np.bincount(text[order], first, n) / per_word,
        ]))
    return np.concatenate(rows)


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """The document statistics of a text column."""
    values = text_statistics(texts)
    width = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * width),
                                    pa.array(values.ravel()))


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters; a few hundred kilobytes whatever the number of documents."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_knots: np.ndarray
    score_knots: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        waves = np.cos((values - self.mean) / self.spread @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(values))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def scores(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), self.raw_knots, self.score_knots)


def isotonic(x: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: knots of the rising curve that best fits bins at rising ``x``.

    ``total`` is the sum of labels in each bin and ``count`` the number of rows.
    """
    blocks: list[list[float]] = []
    for at, s, n in zip(x, total, count):
        blocks.append([at * n, s, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return (np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks]))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", features: int = 384,
        ridge: float = 1e-3, bandwidth: float = 0.25, seed: int = 7) -> QualityModel:
    """Fit on the documents that have a label, read whole.

    ``bandwidth`` is the standard deviation of the kernel's frequencies over
    standardised statistics. A fifth of the labelled documents, chosen by a hash of
    their id, calibrates the scores and takes no part in the ridge fit.
    """
    rng = np.random.default_rng(seed)
    known = (labels.select(F.col("doc_id").alias("label_id"), F.col(label).cast("double").alias("y"))
             .where("label_id IS NOT NULL AND y IS NOT NULL")
             .groupBy("label_id").agg(F.avg("y").alias("y")))
    rows = documents.select(F.col("doc_id").alias("label_id"), statistics("text").alias("x"))
    rows = rows.join(known, "label_id").select(
        "x", "y", (F.pmod(F.xxhash64("label_id"), F.lit(5)) == 0).alias("calibrates"))
    with scratch(documents.sparkSession, "quality-fit") as store:
        rows = store(rows)
        moments = (rows.select(F.posexplode("x").alias("i", "v")).groupBy("i")
                   .agg(F.avg("v"), F.stddev_pop("v")).orderBy("i").collect())
        width = len(STATISTICS)
        mean, spread = (np.array([r[k] for r in moments]) if moments else np.ones(width) for k in (1, 2))
        model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0),
                             rng.normal(0, bandwidth, (width, features)), rng.uniform(0, 2 * np.pi, features),
                             np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
        model = _solve(model, rows.where("NOT calibrates"), ridge)
        return _calibrate(model, rows)


def _solve(model: QualityModel, rows: DataFrame, ridge: float) -> QualityModel:
    size = len(model.weights)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            z = model.features(x)
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
        for i in range(size):
            yield pa.record_batch({"i": pa.array(np.full(size + 1, i, np.int32)),
                                   "j": pa.array(np.arange(size + 1, dtype=np.int32)),
                                   "v": pa.array(total[i])})

    summed = (rows.select("x", "y").mapInArrow(equations, "i int, j int, v double")
              .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    system = np.zeros((size, size + 1))
    system[summed["i"], summed["j"]] = summed["v"]
    n = max(system[-1, -2], 1.0)
    penalty = ridge * n / size * np.eye(size)
    penalty[-1, -1] = 1e-9
    return QualityModel(**{**vars(model), "weights": np.linalg.solve(system[:, :-1] + penalty, system[:, -1])})


def _calibrate(model: QualityModel, rows: DataFrame) -> QualityModel:
    @F.arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(model.raw(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)))

    # Bins of a thousandth keep what reaches the driver small.
    bins = (rows.select(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("x"))), 3).alias("at"), "y", "calibrates")
            .groupBy("calibrates", "at").agg(F.sum("y").alias("y"), F.count("*").alias("n")).toPandas())
    if not len(bins):
        return model
    held = bins[bins["calibrates"]] if bins["calibrates"].any() else bins
    held = held.sort_values("at")
    knots = isotonic(held["at"].to_numpy(), held["y"].to_numpy(), held["n"].to_numpy())
    return QualityModel(**{**vars(model), "raw_knots": knots[0], "score_knots": knots[1]})


def score(model: QualityModel, text: str | Column = "text") -> Column:
    """The calibrated score (0 to 1) of a text column; higher means more like a good document."""
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.scores(text_statistics(texts)), 0.0, 1.0))

    return quality_score(text)


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """Drop the documents that score under ``least``; columns stay as they are."""
    return documents.where(score(model, documents["text"]) >= least)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
