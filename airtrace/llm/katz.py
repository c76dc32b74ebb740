"""Katz backoff language model over words: count n-grams and score whole texts.

A text's tokens are its words in lower-case A to Z and one end token. The model knows
n-grams of one token up to ``order`` tokens; before a text stand as many start marks as the
longest context needs. Counts up to ``KEEP_FROM`` are discounted by Good-Turing's estimate;
the mass that this frees after a context goes to the tokens not seen there, shared out by
the context without its first token, and so on down to single tokens, with weights that make
every context's probabilities sum to one exactly. Tokens never seen in training are one more
kind of token.

Texts are tokenized once into blocks of bounded size. A block asks for what it needs by
sorted 64-bit hashes, split into key ranges: each range of the count tables sums what all
blocks hold of a key and answers every block in the order it asked. A key appears once per
block, so frequent words and n-grams weigh no more than rare ones, and each token's
probability is then found inside its block by recursion: the n-gram if it was seen, or else
the context's backoff weight times the probability after the shorter context. Backoff
weights are found from the shortest context to the longest, as each needs those below it.

NULL and empty texts hold only the end token. Rows count as documents of their own even if
they repeat an id.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrace.llm import utf8
from airtrace.sources.work_tables import scratch, stored

KEEP_FROM = 5
BLOCK_TOKENS = 800_000
RANGE_KEYS = 1 << 20
END, START = np.uint64(1), np.uint64(2)
# Kinds of rows that meet at a block: its text, counts of n-grams (n) and weights of the contexts before the n-th token (-n).
TEXT = 0
_ANSWER = "block long, kind int, part int, data binary, first binary"


@dataclass(frozen=True)
class Spectrum:
    """Sum and number of the counts of one order, and how many keys have each small count."""

    total: float
    kinds: float
    small: np.ndarray

    def discounts(self) -> np.ndarray:
        """Katz's factor for counts 0 to ``KEEP_FROM``; half a count less where the estimate fails."""
        r, n = np.arange(1, KEEP_FROM + 1), self.small
        with np.errstate(divide="ignore", invalid="ignore"):
            over = (KEEP_FROM + 1) * n[KEEP_FROM + 1] / n[1]
            factor = ((r + 1) * n[2:KEEP_FROM + 2] / (r * n[1:KEEP_FROM + 1]) - over) / (1 - over)
        return np.append(0.0, np.where((factor > 0) & (factor < 1), factor, (r - 0.5) / r))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Counts after the discount."""
        return counts * np.where(counts > KEEP_FROM, 1.0, self.discounts()[np.minimum(counts, KEEP_FROM).astype(int)])

    def unknown(self) -> float:
        """What is left of the total for the unknown token."""
        r = np.arange(KEEP_FROM + 1)
        return float((self.small[:-1] * r * (1 - self.discounts())).sum())


def tokenized(documents: DataFrame, trains: Column) -> DataFrame:
    """Blocks of documents: token codes (``data``), the hashes they stand for (``first``) and the documents."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            words, codes, counts = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True, return_counts=True)
            # Small codes for frequent words, stored byte by byte, compress well.
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(words), "<u4")
            rank[order] = np.arange(len(words))
            planes = rank[codes].view(np.uint8).reshape(-1, 4).T
            lists = [pa.chunked_array([h[i] for h in held]).combine_chunks() for i in (1, 2, 3)]
            return pa.record_batch({
                "block": [number], "kind": pa.array([TEXT], pa.int32()), "part": pa.array([0], pa.int32()),
                "data": pa.array([planes.tobytes()]), "first": pa.array([words[order].tobytes()]),
                **{name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in zip(("doc_ids", "trains", "sizes"), lists)}})

        for batch in batches:
            at = 0
            for data, bounds in utf8.chunks(batch.column(1)):
                n = len(bounds) - 1
                _, hashes, text = utf8.words(utf8.lower_ascii(data), bounds)
                sizes = np.bincount(text, minlength=n) + 1
                tokens = np.full(len(hashes) + n, END)
                tokens[np.arange(len(hashes)) + text] = hashes
                held.append((tokens, batch.column(0)[at:at + n], batch.column(2)[at:at + n], pa.array(sizes)))
                at, size = at + n, size + len(tokens)
                if size >= BLOCK_TOKENS:
                    yield row()
                    number, held, size = number + 1, [], 0
        if held:
            yield row()

    return documents.select("doc_id", "text", trains.alias("trains")).mapInArrow(
        blocks, _ANSWER + ", doc_ids array<long>, trains array<boolean>, sizes array<long>")


@dataclass
class Grams:
    """The distinct n-grams of one length in a block.

    ``place`` gives each token's n-gram. ``context`` and ``shorter`` give, per n-gram, what comes
    before its last token (an index into ``contexts``) and the n-gram without its first token.
    """

    keys: np.ndarray
    place: np.ndarray
    contexts: np.ndarray | None = None
    context: np.ndarray | None = None
    shorter: np.ndarray | None = None


class Block:
    """One block's tokens and its distinct n-grams by length, in the order in which it asks for them."""

    def __init__(self, row: dict, order: int):
        self.doc_ids, self.sizes = row["doc_ids"].values, row["sizes"].values.to_numpy()
        codes = np.frombuffer(row["data"].as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        words = np.frombuffer(row["first"].as_buffer(), np.uint64)
        self.trains = np.repeat(row["trains"].values.to_numpy(zero_copy_only=False).astype(bool), self.sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.grams = {1: Grams(words, codes)}
        for n in range(2, order + 1):
            lower = self.grams[n - 1]
            # Contexts are the shorter n-grams and, after them, the start of a text.
            before = np.roll(lower.place, 1).astype(np.int64)
            before[self.first] = len(lower.keys)
            contexts = np.append(lower.keys, START)
            found, place = np.unique(before * len(words) + codes, return_inverse=True)
            context, word = np.divmod(found, len(words))
            shorter = np.empty(len(found), np.int64)
            shorter[place] = lower.place
            self.grams[n] = Grams(utf8.mixed(contexts[context] * np.uint64(0xC2B2AE3D27D4EB4F) + words[word]), place, contexts, context, shorter)


@dataclass(frozen=True)
class Estimate:
    """What the model knows beside its tables: the spectrum of each length and the number of training texts."""

    spectra: dict[int, Spectrum]
    starts: int

    def chances(self, block: Block, answers: dict, n: int) -> np.ndarray:
        """The probability of the last token of each n-gram of a block, given those before it."""
        count = answers[n][0][:, 0]
        if n == 1:
            one = self.spectra[1]
            spare = max(one.unknown(), 0.5)
            return np.where(count > 0, one.kept(count), spare) / (one.total - one.unknown() + spare)
        grams, weight = block.grams[n], answers[-n][0][:, 0]
        followed = np.append(answers[n - 1][0][:, 0], self.starts) + (weight < 0)
        lower = self.chances(block, answers, n - 1)[grams.shorter]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(count > 0, self.spectra[n].kept(count) / followed[grams.context], np.abs(weight)[grams.context] * lower)


def ask(block: int, keys: np.ndarray, values: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """A block's values by key, as one row per key range."""
    order = np.argsort(keys)
    keys, values = keys[order], np.stack(values, axis=1)[order]
    cuts = np.searchsorted(keys >> np.uint64(40), np.arange(parts + 1) * (1 << 24) // parts)
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield pa.record_batch({"block": [block], "part": pa.array([part], pa.int32()), "keys": pa.array([keys[a:b].tobytes()]),
                                   "data": pa.array([values[a:b].tobytes()])})


def backoff_weights(sums: np.ndarray) -> np.ndarray:
    """The backoff weight of contexts from their count, discounted count and the lower order's mass.

    A context whose n-grams are all too frequent for a discount gets one count more to share
    out, which a negative sign tells.
    """
    count, kept, covered = sums.T
    full = count - kept < 1e-6
    with np.errstate(divide="ignore", invalid="ignore"):
        weight = np.where(count > 0, (1 - kept / (count + full)) / (1 - covered), 1.0)
    return np.where(full & (count > 0), -weight, weight)[:, None]


def summed(asked: DataFrame, kind: int, width: int = 1, finish: Callable = lambda sums: sums) -> DataFrame:
    """Sum each key's values over all blocks; answer every block, marking the first that has a key."""
    def answer(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in rows["keys"]]
        values = np.concatenate([np.frombuffer(v.as_buffer()).reshape(-1, width) for v in rows["data"]])
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = finish(np.stack([np.bincount(place, v) for v in values.T], axis=1))[place]
        leads = np.zeros(len(place), bool)
        leads[first] = True
        cuts = np.cumsum([0, *map(len, keys)])
        return pa.table({
            "block": rows["block"], "kind": pa.array([kind] * len(keys), pa.int32()), "part": rows["part"],
            "data": pa.array([sums[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "first": pa.array([leads[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return asked.groupBy("part").applyInArrow(answer, _ANSWER)


def spectrum(answers: DataFrame) -> Spectrum:
    """Counts of counts over all keys of an order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, first in zip(batch.column(0), batch.column(1)):
                own = np.frombuffer(data.as_buffer())[np.frombuffer(first.as_buffer(), bool)]
                small = np.bincount(np.minimum(own, KEEP_FROM + 2).astype(int), minlength=KEEP_FROM + 3)
                yield pa.record_batch({"at": pa.array(np.arange(KEEP_FROM + 5)), "n": pa.array(np.concatenate([small, [own.sum(), (own > 0).sum()]]).astype(float))})

    rows = answers.select("data", "first").mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(KEEP_FROM + 5)
    for row in rows:
        n[row.at] = row.n
    return Spectrum(n[-2], n[-1], n[:KEEP_FROM + 2])


def in_blocks(tables: list[DataFrame], order: int, work: Callable, schema: str) -> DataFrame:
    """Run ``work(number, block, answers)`` where a block and the answers to it meet."""
    def meet(rows: pa.Table) -> pa.Table:
        found: dict[int, list] = {}
        for row in sorted(range(len(rows)), key=lambda i: rows["part"][i].as_py()):
            found.setdefault(rows["kind"][row].as_py(), []).append(row)
        block = Block({name: rows[name][found[TEXT][0]] for name in rows.column_names}, order)
        whole = lambda kind, name, dtype: np.concatenate([np.frombuffer(rows[name][i].as_buffer(), dtype) for i in found[kind]])
        answers = {}
        for kind in found.keys() - {TEXT}:
            keys = block.grams[kind].keys if kind > 0 else block.grams[-kind].contexts
            place = np.argsort(keys)
            sums, leads = np.empty((len(keys), 1)), np.empty(len(keys), bool)
            sums[place], leads[place] = whole(kind, "data", float).reshape(-1, 1), whole(kind, "first", bool)
            answers[kind] = (sums, leads)
        return pa.Table.from_batches(work(rows["block"][0].as_py(), block, answers))

    together = tables[0]
    for table in tables[1:]:
        together = together.unionByName(table, allowMissingColumns=True)
    return together.groupBy("block").applyInArrow(meet, schema)


def score(documents: DataFrame, trains: Column, order: int = 2) -> DataFrame:
    """Learn from the rows where ``trains`` holds and score every row with n-grams of up to ``order`` tokens.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under single tokens with one count added to each) and
    ``score`` (log10 probability under the model).
    """
    asked = "block long, part int, keys binary, data binary"
    lengths = range(1, order + 1)
    with scratch(documents.sparkSession, "katz") as store:
        blocks = store(tokenized(documents, trains))
        tokens = blocks.select(F.sum(F.length("data") / 4)).first()[0] or 0
        parts = max(1, -(-int(tokens) // RANGE_KEYS))

        def counts(n: int) -> Callable:
            def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for i in range(len(batch)):
                        block = Block({name: batch[name][i] for name in batch.schema.names}, n)
                        grams = block.grams[n]
                        yield from ask(batch["block"][i].as_py(), grams.keys, [np.bincount(grams.place, block.trains, len(grams.keys))], parts)
            return ask_counts

        def context_mass(n: int) -> Callable:
            def ask_mass(number: int, block: Block, answers: dict) -> Iterator[pa.RecordBatch]:
                grams, (count, leads) = block.grams[n], answers[n]
                own = leads & (count[:, 0] > 0)
                count, covered = count[own, 0], estimate.chances(block, answers, n - 1)[grams.shorter[own]]
                return ask(number, grams.contexts, [np.bincount(grams.context[own], v, len(grams.contexts))
                                                    for v in (count, estimate.spectra[n].kept(count), covered)], parts)
            return ask_mass

        def text_scores(number: int, block: Block, answers: dict) -> Iterator[pa.RecordBatch]:
            count, one = answers[1][0][:, 0], estimate.spectra[1]
            of_text = lambda values, n: np.add.reduceat(values[block.grams[n].place], block.first)
            yield pa.record_batch({
                "doc_id": block.doc_ids, "n_tokens": pa.array(block.sizes), "n_known": pa.array(of_text((count > 0).astype(np.int64), 1)),
                "train_tokens": pa.array(np.full(len(block.first), int(one.total))),
                "base_score": pa.array(of_text(np.log10((count + 1) / (one.total + one.kinds + 1)), 1)),
                "score": pa.array(of_text(np.log10(estimate.chances(block, answers, order)), order))})

        counted = [store(summed(blocks.mapInArrow(counts(n), asked), n)) for n in lengths]
        estimate = Estimate({n: spectrum(table) for n, table in zip(lengths, counted)}, documents.where(trains).count())
        weights = []
        for n in lengths[1:]:
            with scratch(documents.sparkSession, "katz-mass") as store_mass:
                mass = store_mass(in_blocks([blocks, *counted[:n], *weights], n, context_mass(n), asked))
                weights.append(store(summed(mass, -n, 3, backoff_weights)))
        return stored(in_blocks([blocks, *counted, *weights], order, text_scores,
                                "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "katz-scores")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
