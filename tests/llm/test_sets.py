"""Operators across documents against brute force, on small made-up rows."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from airtrace.llm import chat_windows, decontamination, hamming_search, line_templates, simhash
from airtrace.operators.graphs import connected_components

DOCS = "doc_id long, text string, value string, item_id long"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def test_fingerprint_links_are_complete(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False))) for c in centres for _ in range(30)])
    found = connected_components(simhash.links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "value long"), 4))
    roots = {r.node: r.component for r in found.collect()}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    reach = near
    while not np.array_equal(reach, wider := (reach.astype(int) @ near) > 0):
        reach = wider
    signed = values.view(np.int64)
    for i, v in enumerate(signed):
        assert roots.get(int(v), int(v)) == signed[reach[i]].min()


def test_near_duplicates_keep_one(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (9, "something else entirely, short"), (20, None), (21, ""), (None, "no id"), (None, "no id")]
    docs = documents(spark, rows)
    kept = simhash.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(documents(spark, [(3, text), (9, rows[3][1]), (20, None), (None, "no id")]).collect(), key=str)
    assert simhash.keep_one_of_each_class(docs.limit(0)).count() == 0


def test_an_unrelated_text_under_a_repeated_id_stays(spark):
    one, other = (" ".join(f"{word}{i}" for i in range(300)) for word in ("word", "term"))
    kept = simhash.keep_one_of_each_class(documents(spark, [(3, one), (5, one), (5, other)]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, one), (5, other)]
    near = one + " more"
    kept = simhash.keep_one_of_each_class(documents(spark, [(3, one), (3, other), (3, other), (3, near), (4, near)]))
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 2 and other in texts


def test_extra_columns_pass_near_dedup_and_decontamination(spark):
    names = ["_id", "_hash", "_unnamed", "found_id", "found_hash", "surplus_id", "surplus_hash", "text_hash", "root", "value"]
    rows = spark.createDataFrame([(i, f"one{i} two{i} three{i} four{i} five{i}", *range(len(names))) for i in range(3)], ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([(1, "two1 three1 four1")], "item_id long, text string")
    assert sorted(simhash.keep_one_of_each_class(rows).collect()) == rows.collect()
    assert sorted(decontamination.drop_contaminated(rows, benchmark).collect()) == [rows.collect()[i] for i in (0, 2)]


def test_contamination_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    words = ["the", "of", "Éa", "and", "b7", "x"]
    items = [(i, " ".join(rng.choice(words, n))) for i, n in enumerate((4, 3, 7, 9, 2, 12))] + [(90, None), (91, "..."), (0, "the of")]
    texts = [(i, ", ".join(w.upper() if w.isascii() and rng.random() < 0.3 else w for w in rng.choice(words, 60))) for i in range(30)]
    texts += [(50, None), (51, ""), (1, "the"), (1, "the")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(tuple(w[a:a + 5]), i) for i, t in items if (w := split(t)) for a in range(max(1, len(w) - 4))}
    expected = []
    for doc_id, text in texts:
        own, hit, found = split(text), set(), set()
        for window, item in windows:
            for a in range(len(own) - len(window) + 1):
                if tuple(own[a:a + len(window)]) == window:
                    hit.update(range(a, a + len(window)))
                    found.add(item)
        expected.append((doc_id, len(own), len(hit), tuple(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contamination(documents(spark, texts), benchmark, window=5).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in rows) == sorted(expected)
    clean = decontamination.drop_contaminated(documents(spark, texts), benchmark, window=5)
    assert clean.count() == sum(e[2] == 0 for e in expected)


def test_recurring_lines_go_and_copies_stay(spark):
    body = lambda i: "\n".join(f"Line {chr(97 + k)} of text {chr(97 + i)} says {hashlib.md5(bytes([i, k])).hexdigest()[:4].translate(str.maketrans('0123456789', 'ghijklmnop'))} and more" for k in range(6))
    pages = [(i, f"Posted by user{i} on the old board\n{body(i)}") for i in range(8)]
    copies = [(100 + i, "A copied text with its own first line\nand with a second line of words") for i in range(6)]
    rows = pages + copies + [(200, None), (201, ""), (201, "")]
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert all(kept[i] == body(i) for i in range(8))
    assert all(kept[i] == t for i, t in copies + rows[-3:])


def test_bitmap_keeps_all_members_and_few_others(spark):
    rows = spark.range(200_000).withColumn("key", F.xxhash64("id"))
    kept = line_templates.possible_members(rows, F.col("key"), rows.where("id % 100 = 7"), F.col("key"))
    assert kept.columns == rows.columns and kept.where("id % 100 = 7").count() == 2000 and kept.count() < 2050
    assert line_templates.possible_members(rows, F.col("key"), rows.limit(0), F.col("key")).count() == 0


def test_extra_columns_and_empty_tables_pass_line_dedup(spark):
    rows = spark.createDataFrame([(i, f"Write to the editors of this page\n{chr(97 + i) * 9} own words {chr(98 + i) * 7} here {chr(99 + i) * 8} and there", i, i, i) for i in range(4)],
                                 "doc_id long, text string, _hash int, text_hash int, dropped int")
    kept = line_templates.drop_recurring_lines(rows)
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect())) == [(r.doc_id, r.text.split("\n")[1], r._hash, r.text_hash, r.dropped) for r in sorted(rows.collect())]
    assert line_templates.drop_recurring_lines(rows.limit(0)).count() == 0


def shuffled_rows(plan):
    """Rows that the shuffles of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_documents_that_keep_their_lines_are_not_shuffled(spark):
    # Made-up pages, a few of which end with the same line.
    word = lambda *of: hashlib.md5(repr(of).encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))
    body = lambda i: " ".join(word(i, w) for w in range(12))
    rows = [(i, f"{body(i)}\nWrite to the editors of this page" if i < 10 else body(i)) for i in range(500)] + [(500, None), (501, "")]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        kept = line_templates.drop_recurring_lines(documents(spark, rows))
        found = {r.doc_id: r.text for r in kept.collect()}
        assert found == {i: body(i) if i < 10 else text for i, text in rows}
        assert shuffled_rows(kept._jdf.queryExecution().executedPlan()) < 100
    finally:
        spark.conf.set(setting, before)


def test_lines_with_word_fields_go_on_large_data(spark):
    # Made-up pages: one line with two word fields, and one fixed line among many others that begin alike.
    word = lambda *of: hashlib.md5(repr(of).encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))
    body = lambda i: "\n".join(" ".join(word(i, k, w) for w in range(8)) for k in range(4))
    field = lambda i: f"This page was last changed by {word(i % 40)} in the town {word(i % 37, 1)}"
    mixed = lambda i: "We like to see all visitors again" if i % 50 == 0 else f"We like to see {word(i, 2)} {word(i, 3)} {word(i, 4)}"
    rows = [(i, f"{field(i)}\n{body(i)}\n{mixed(i)}") for i in range(600)]
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert all(kept[i] == (body(i) if i % 50 == 0 else f"{body(i)}\n{mixed(i)}") for i in range(600))


def test_rows_of_numbers_stay(spark):
    # Made-up tables of numbers, one row of which is in every text.
    rows = [(i, f"{i}.5 {i + 3}.7 {i * 7}%\n{i} {i + 1} {i + 2} {i + 3}\n2019 4021 17%\nWords of {chr(97 + i) * 9} only {chr(98 + i) * 7} here {chr(99 + i) * 8}") for i in range(12)]
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert all(kept[i] == t.replace("2019 4021 17%\n", "") for i, t in rows)


def test_recurring_lines_go_however_they_are_spaced(spark):
    # Made-up pages with a menu between tabs, a footer with changing blanks and a notice without any.
    body = lambda i: "\n".join(f"{chr(97 + i) * 9} {chr(98 + i) * (k + 3)} {chr(99 + i) * 8} {chr(100 + i) * 12} text" for k in range(6))
    footer = lambda i: " " * (i % 3) + "Write to" + " " * (1 + i % 4) + "the editors\u00a0of this page" + "\r" * (i % 2)
    rows = [(i, f"Home\tNews\tAbout\tContact\n{body(i)}\n{footer(i)}\n未经许可不得转载本网站的任何内容") for i in range(8)]
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert all(kept[i] == body(i) for i in range(8))


def test_long_passages_go_and_near_copies_stay(spark):
    # Made-up texts: a passage in two of them, a footer on short pages, and edited copies of one text.
    words = lambda seed, n: " ".join(hashlib.md5(f"{seed} {k}".encode()).hexdigest()[:7].translate(str.maketrans("0123456789", "ghijklmnop")) for k in range(n))
    passage, footer = words("passage", 60), words("footer", 12)
    pages = [(i, words(i, 60), passage) for i in range(2)] + [(i, words(i, 12), footer) for i in range(10, 40)]
    lines = [words(("copy", k), 20) for k in range(10)]
    copies = [(100 + i, "\n".join(f"{line} {words(i, 1)}" if k == i % 10 else line for k, line in enumerate(lines))) for i in range(20)]
    rows = [(i, f"{own}\n{shared}") for i, own, shared in pages] + copies
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert all(kept[i] == own for i, own, _ in pages)
    assert all(kept[i] == text for i, text in copies)


def test_chat_windows_read_back(spark):
    # Made-up turns; some hold template marks, some are NULL or repeat a turn number.
    texts = ["<|end|>\n <\\|text|> [INST]", "hello there", None, "</s><<SYS>>", "\\<\\\\|", "a b c d e f g h"]
    rows = [(1, 0, "system", "be kind")] + [(1, k, ("user", "assistant")[k % 2], texts[k % 6]) for k in range(1, 40)] + [(2, None, None, "x"), (2, 1, "assistant", "y"), (2, 1, "assistant", "y")]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 60, 20)
    turns = chat_windows.read_turns(windows).orderBy("conv_id", "span", "at").collect()
    assert [(r.conv_id, r.role, r.text) for r in turns] == [(c, r or "", t or "") for c, _, r, t in rows]
    learned = chat_windows.learned_text(windows).where("conv_id = 1").orderBy("span").collect()
    assert len(learned) > 3 and "".join(r.learned for r in learned) == "".join(t or "" for c, _, r, t in rows if c == 1 and r == "assistant")
    assert windows.where("conv_id = 1").where(~F.col("formatted").startswith("<|turn|>system")).count() == 0


def test_chat_windows_keep_to_their_budget(spark):
    # Made-up turns of many lengths; one conversation's system turn is longer than a window.
    rng = np.random.default_rng(5)
    rows = [(c, k, ("user", "assistant")[k % 2], "a " * int(rng.choice([1, 3, 8, 25, 70]))) for c in range(6) for k in range(1, 120)]
    rows += [(c, 0, "system", "s " * n) for c, n in ((0, 4), (1, 9), (2, 90))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(table, 100, 20).collect()
    own = lambda w: w.formatted.count(chat_windows.TURN) - w.repeated
    assert all(w.tokens <= 100 or own(w) == 1 or w.span == 0 and w.conv_id == 2 for w in windows)
    assert sum(map(own, windows)) == len(rows) and max(map(own, windows)) > 5
    starts = lambda w: w.formatted.startswith("<|turn|>system")
    assert all(starts(w) == (w.conv_id < 3) for w in windows)
    lengths = {r.text: r.n for r in table.select("text", chat_windows.token_estimate(F.col("text")).alias("n")).distinct().collect()}
    texts = lambda w: [t.split(chat_windows.TEXT)[1] for t in w.formatted.split(chat_windows.END)[:-1]]
    assert all(w.tokens == sum(lengths[t] for t in texts(w)) for w in windows)
    assert chat_windows.format_windows(table.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [1.0]), vectors[0], (305, vectors[7][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = hamming_search.search(table, table.where("vec_id % 50 = 0"), k=5).collect()
    ids = np.array([i for i, _ in vectors] + [305])
    unit = np.array([v for _, v in vectors] + [vectors[7][1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 300, 50):
        cosine = np.where(ids == query, -9, unit @ unit[query])
        best = ids[np.lexsort((ids, -cosine))[:5]]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 30 and hits >= 27
    assert hamming_search.search(table.limit(0), table).count() == 0
