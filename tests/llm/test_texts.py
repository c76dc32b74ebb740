"""Per-text operators on small made-up rows: quality, language, byte-level BPE, token files, scoring."""

import functools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtrace.llm import byte_bpe, katz, language, quality, token_files

DOCS = "doc_id long, text string, lang string"
ODD = [(None, None, None), (900, "", "en"), (901, "  \n\t ", None), (902, "7 + 7 !!", "en"), (903, "a" * 200_000, "en"), (903, "a" * 200_000, "en")]


def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_quality_separates_junk(spark):
    good = [(i, f"The cat number {i} sat on the mat and looked at bird {i * 7}.", "en") for i in range(60)]
    bad = [(100 + i, f"BUY{i}!! $$$ NOW!! $$$ " * 5, "en") for i in range(60)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(40), *range(100, 140)]] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = docs.select("doc_id", quality.score(quality.fit(docs, labels)).alias("s")).collect()
    assert len(rows) == len(good + bad + ODD) and all(0 <= r.s <= 1 for r in rows)
    held = {r.doc_id: r.s for r in rows if r.doc_id is not None}
    assert min(held[i] for i in range(40, 60)) > 0.5 > max(held[i] for i in range(140, 160))
    nothing = quality.fit(docs.limit(0), labels)
    assert {r.s for r in docs.select(quality.score(nothing).alias("s")).collect()} == {0.5}


def test_isotonic_pools_violators():
    x, y = quality.isotonic(np.arange(4.0), np.array([0.0, 1.0, 0.0, 1.0]), np.ones(4))
    assert x.tolist() == [0, 1.5, 3] and y.tolist() == [0, 0.5, 1]


def test_language(spark):
    rows = [(i, f"the thing {i} with that", "en") for i in range(20)] + [(50 + i, f"der große {i} und über", "de") for i in range(20)]
    docs = documents(spark, rows + ODD)
    model = language.fit(documents(spark, rows + ODD[:4]))
    found = {r.text: r.p for r in docs.select("text", language.predict(model).alias("p")).collect()}
    assert found["the thing 3 with that"].lang_pred == "en" and found["der große 3 und über"].lang_pred == "de"
    assert all(found[t] == (language.UNKNOWN, 0.0) for t in (None, "", "7 + 7 !!"))
    assert documents(spark, rows[:1]).select(language.predict(language.fit(docs.limit(0))).alias("p")).first().p.lang_pred == "und"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_bpe_round_trip(spark, ranks):
    docs = documents(spark, [(1, "Größe  don't\n\n x😀", "de"), *ODD])
    for row in docs.select("text", byte_bpe.encode(ranks).alias("ids")).withColumn("back", byte_bpe.decode(ranks)).collect():
        assert bytes(row.back) == (row.text or "").encode()


def test_bpe_pieces_change_no_id(ranks, monkeypatch):
    text = "It's  a   small\n\n\n test, isn't it?   \t 123 456   " * 30
    whole = byte_bpe.encoder(ranks)(text)
    monkeypatch.setattr(byte_bpe, "PIECE_CHARS", 20)
    assert len(byte_bpe.pieces(text, 20)) > 10 and byte_bpe.encoder(ranks)(text) == whole


def test_token_files_round_trip(spark, workdir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, [(7, "Hello, world!  don't", "en"), (3, "Ünder the sea", "en"), *ODD])
    with open(path, "rb") as file:
        token_files.write(docs, workdir + "/set", file.read(), end_id=2)
    rows = sorted(token_files.read(spark, workdir + "/set").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 3, 7, 900, 901, 902, 903, 903]
    model, texts, start = Tokenizer.from_file(path), {r.doc_id: r.text for r in docs.collect()}, 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids == model.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        start += len(ids)
    read = [token_files.read_document(spark, workdir + "/set", i) for i in (7, 903, 5)]
    assert [[ids.tolist() for ids in some] for some in read] == [
        [np.frombuffer(r.ids, "<u4").tolist() for r in rows if r.doc_id == i] for i in (7, 903, 5)]


@pytest.mark.parametrize("most", [3, 1000])
def test_cached_words_change_no_id(most):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        known = token_files.KnownWords(file.read(), most)
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    # Made-up text with contractions, control marks, composed and decomposed accents, and letters that change length in lower case.
    text = "It's I'LL we've x's 'S d'd ÀÉ ß İstanbul ΣΑΣ ς naïve, café cafe\u0301 a\u00a0b 中文。 12,345 <|endoftext|> ½ª µ Å \x00x don't''s 'r'e Café, (café) " * 2
    ids = b"".join(known[word] for word in text.encode().split())
    assert np.frombuffer(ids, "<u4").tolist() == model.encode(text, add_special_tokens=False).ids


class PlainBackoff:
    """Katz's model over word lists, one n-gram at a time."""

    def __init__(self, texts, order, keep_from=5):
        self.order, self.counts, self.after = order, Counter(), defaultdict(set)
        for text in texts:
            for gram in self.grams(text):
                for n in range(order):
                    self.counts[gram[n:]] += 1
                    self.after[gram[n:-1]].add(gram[-1])
        have = {n: Counter(c for g, c in self.counts.items() if len(g) == n) for n in range(1, order + 1)}
        self.kept = {g: c * self.factor(have[len(g)], c, keep_from) for g, c in self.counts.items()}
        self.total = sum(c for g, c in self.counts.items() if len(g) == 1)
        self.chance = functools.cache(self.chance)

    def grams(self, text):
        tokens = ["<start>"] * (self.order - 1) + text.lower().split() + ["<end>"]
        return [tuple(tokens[i:i + self.order]) for i in range(len(tokens) - self.order + 1)]

    @staticmethod
    def factor(have, c, most):
        if c > most:
            return 1
        try:
            over = (most + 1) * have[most + 1] / have[1]
            found = ((c + 1) * have[c + 1] / (c * have[c]) - over) / (1 - over)
        except ZeroDivisionError:
            found = 0
        return found if 0 < found < 1 else (c - 0.5) / c

    def chance(self, gram):
        context = gram[:-1]
        if not context:
            kept = sum(k for g, k in self.kept.items() if len(g) == 1)
            spare = max(self.total - kept, 0.5)
            return self.kept.get(gram, spare) / (kept + spare)
        seen = [context + (word,) for word in sorted(self.after[context])]
        if not seen:
            return self.chance(gram[1:])
        count, kept = sum(self.counts[g] for g in seen), sum(self.kept[g] for g in seen)
        count += count - kept < 1e-6
        if gram in self.kept:
            return self.kept[gram] / count
        return (1 - kept / count) / (1 - sum(self.chance(g[1:]) for g in seen)) * self.chance(gram[1:])


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_backoff_scores_equal_a_plain_model(spark, monkeypatch, order):
    rng = np.random.default_rng(3)
    words = [f"W{i}" for i in range(12)]
    draw = lambda n: " ".join(rng.choice(words, n, p=np.arange(12, 0, -1) / 78))
    texts = [draw(rng.integers(0, 9)) for _ in range(60)] + ["w1 w2 w3 w4"] * 9
    probes = [draw(7) for _ in range(20)] + ["", "zz", "w1 zz w1", "w1 w2 w3 w4", None]
    docs = documents(spark, [(i, t, "train") for i, t in enumerate(texts)] + [(1000 + i, t, "probe") for i, t in enumerate(probes)])
    # Small blocks and key ranges, so that several meet.
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 50)
    monkeypatch.setattr(katz, "RANGE_KEYS", 100)
    rows = {r.doc_id: r for r in katz.score(docs, F.col("lang") == "train", order).collect()}
    plain = PlainBackoff(texts, order)
    for i, text in [*enumerate(texts), *((1000 + i, t or "") for i, t in enumerate(probes))]:
        assert math.isclose(rows[i].score, sum(math.log10(plain.chance(g)) for g in plain.grams(text)), rel_tol=1e-9)
    counts = Counter(w for t in texts for w in [*t.lower().split(), None])
    base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ["zz", None])
    assert math.isclose(rows[1021].base_score, base) and (rows[1021].n_known, rows[1021].n_tokens, rows[1024].n_tokens) == (1, 2, 1)
    assert len(rows) == len(texts) + len(probes) and rows[0].train_tokens == counts.total()
    # After any context, the chances of all tokens and of the unknown one sum to one.
    for context in {g[:-1] for t in texts + ["zz w1 w2"] for g in plain.grams(t)}:
        assert math.isclose(sum(plain.chance((*context, w)) for w in [*map(str.lower, words), "<end>", "zz"]), 1)


def test_backoff_scores_of_no_texts(spark):
    docs = documents(spark, [(1, "a b", None)])
    assert katz.score(docs.limit(0), F.lit(True), 3).count() == 0
    # Nothing to learn from: every token is unknown and certain.
    assert katz.score(docs, F.lit(False), 3).first().score == 0
