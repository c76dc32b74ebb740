"""Prefix trie, source mix and phrases against plain computations, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtrace.llm import collocations, jobs, prefix_trie, quotient_filter, source_mixing

TURNS = "conv_id long, turn long, role string, text string, node int"
DOCS = "doc_id long, lang string, source string, text string, size int"


def plain_trie(rows, ids):
    """Per prefix: smallest conversation, depth, parent's smallest, conversations, children, leaves and saved bytes."""
    turns = {c: [] for c in ids}
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, own in turns.items():
        path = tuple(t[2:] for t in sorted(own))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            children[path[:d - 1]].update([path[:d]] if d else [])
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p]) for p, m in members.items())


def conversation_sets():
    draw = random.Random(5)
    shared = [(c, t, "user", draw.choice("aé"), 1) for c in range(60) for t in range(draw.randrange(9))]
    odd = [(1, None, None, None, 1), (1, None, "user", "x", 1), (2, 3, "user", "y", 1), (2, 3, "user", "y", 1), (None, 1, "user", "lost", 1), (5, 1, None, "", 1)]
    # The log of a growing conversation, and side branches that are longer than what remains of the main one.
    growing = [(100 - c, t, "user", f"step {t}", 1) for c in range(20) for t in range(c)]
    branches = [(c, t, "user", "main" if t < c else f"side {c}", 1) for c in range(12) for t in range(c + 2 * (12 - c))]
    return {"shared": (shared, range(60)), "odd": (odd, [1, 2, 9]), "growing": (growing, []), "branches": (branches, []), "none": ([], [])}


@pytest.mark.parametrize("name", conversation_sets())
def test_trie_equals_plain_computation(spark, monkeypatch, name):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 4)
    monkeypatch.setattr(prefix_trie, "CHAIN_LEVELS", 4)
    rows, ids = conversation_sets()[name]
    found = jobs.shared_prefixes(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in found)
    assert got == plain_trie(rows, ids)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(6)
    rows = [(i, "en", draw.choice(["a", "b", "b", "b", "c", None]), "w " * draw.randrange(400), 1) for i in range(400)]
    rows += [(1000, "en", "small", "only\tthree words", 1), (1001, "en", "empty", None, 1), (7, "en", "b", "one more", 1), (7, "en", "b", "one more", 1)]
    documents = spark.createDataFrame(rows, DOCS)
    placed = source_mixing.place(documents, (1, 2, 3))
    pieces = source_mixing.mix(placed, block_words=16).collect()
    sizes = Counter()
    for _, _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    taken, slots = Counter(), defaultdict(set)
    number = {r.number: (r.source, r.target) for r in placed.select("number", "source", "target").distinct().collect()}
    for p in pieces:
        taken[number[p.number][0]] += p.words
        slots[p.slot].add(p.number)
    assert {source: taken[source] for source, _ in number.values()} == {source: round(target) for source, target in number.values()}
    # Water level by hand: weights 1, 2, 3, 1, 2, 3 in name order; only "small" and "empty" are full.
    weights = dict(zip(["a", "b", "c", "empty", "small", None], (1, 2, 3, 1, 2, 3)))
    open_to = [s for s in weights if s not in ("small", "empty")]
    level = Fraction(sum(sizes.values()) - 3 * sizes["small"], sum(weights[s] for s in open_to))
    for source, target in number.values():
        assert target == pytest.approx(float(weights[source] * level if source in open_to else 3 * sizes[source]))
    assert all(len(numbers) == 1 for slot, numbers in slots.items() if slot is not None)
    # Every fourth of the slots holds each source near its share.
    for quarter in range(4):
        some = [next(iter(n)) for slot, n in slots.items() if slot is not None and slot * 4 // max(s or 0 for s in slots) == quarter]
        for n, (_, target) in number.items():
            assert abs(some.count(n) / len(some) - target / sum(sizes.values())) < 0.03


def test_mix_repeats_itself_whatever_the_row_order(spark):
    rows = [(i, "en", f"s{i % 3}", "w " * (i % 50), 1) for i in range(200)]
    mixes = [source_mixing.mix(source_mixing.place(spark.createDataFrame(some, DOCS).repartition(n), (1, 5)), 8).collect() for some, n in ((rows, 2), (rows[::-1], 7))]
    assert sorted(mixes[0], key=str) == sorted(mixes[1], key=str)
    assert source_mixing.mix(source_mixing.place(spark.createDataFrame([], DOCS), (1, 2))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5])
def test_merged_filters_hold_exact_counts(size):
    draw = np.random.default_rng(7)
    vocabulary = draw.integers(0, 2**64, 6, dtype=np.uint64)
    shards = [vocabulary[draw.integers(0, 6, (size, 4000))] for _ in range(3)]
    expected, found = Counter(tuple(map(int, g)) for s in shards for g in s.T), {}
    rows = pa.Table.from_batches([batch for s in shards for batch in quotient_filter.filters(s, 2)])
    for quotient in rows["quotient"].unique().to_pylist():
        ngrams, counts = quotient_filter.merged(rows.filter(pa.compute.equal(rows["quotient"], quotient)), 2)
        found.update(zip((tuple(map(int, g)) for g in ngrams.T), map(int, counts)))
    assert found == expected


def plain_phrases(rows, least):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, _, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[a:a + k]) for k in range(1, 6) for a in range(len(words) - k + 1))
    for lang, f in counts.items():
        for phrase, a in f.items():
            inside = any(f[longer] == a for longer in f if len(longer) > len(phrase) and any(longer[k:k + len(phrase)] == phrase for k in range(len(longer))))
            if len(phrase) > 1 and a >= least and not inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                yield lang, " ".join(phrase), a, left, right, totals[lang], score


@pytest.mark.parametrize("gathered", [50, 1 << 21])
def test_phrases_equal_plain_computation(spark, monkeypatch, gathered):
    monkeypatch.setattr(collocations, "GATHERED", gathered)
    draw = random.Random(8)
    words = ["new", "York", "é", "city hall", "the", "of", "x-1"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\r\n"]) for _ in range(60))
    rows = [(i, draw.choice(["en", "en", "fr", None]), "s", text() + "in the long run", 1) for i in range(40)] + [(90, "en", "s", None, 1), (91, "de", "s", "", 1), (92, "de", "s", "New", 1)]
    found = collocations.phrases(spark.createDataFrame(rows, DOCS), least=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(rows, 4))
    top = collocations.strongest(found, 5).orderBy("lang", "rank").collect()
    for lang in ("en", "fr", "und"):
        mine = [p for p in plain_phrases(rows, 4) if p[0] == lang]
        assert [r.phrase for r in top if r.lang == lang] == [p[1] for p in sorted(mine, key=lambda p: (-p[6], -p[2], p[1].encode()))[:5]]
    assert collocations.phrases(found.sparkSession.createDataFrame([], DOCS)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, n, left, right = 10**12 + 7, 3 * 10**13 + 1, 10**12 + 9, 10**13 + 3
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(collocations.cut_score("a", "n", "l", "r").alias("s")).first().s == 1000 * a * n // (left * right)
