"""The jobs and the cleaning pipeline on small made-up tables, against plain computations of what they return."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from airtrace.llm import byte_bpe, jobs

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn int, role string, text string",
}


def words(seed, n):
    """Made-up words that no other seed gives."""
    return " ".join(hashlib.md5(f"{seed} {k}".encode()).hexdigest()[:6].translate(str.maketrans("0123456789", "ghijklmnop")) for k in range(n))


ITEM = words("item", 14)
TEXTS = {i: f"The report number {i} says that {words(i, 40)}. It was read by many." for i in range(40)}
TEXTS |= {50: TEXTS[3], 51: TEXTS[4] + " " + ITEM.upper(), 52: "", 53: None, 54: "Größe  don't\n\n x😀"}
JUNK = {100 + i: f"BUY{i}!! $$$ NOW!! $$$ " * 8 for i in range(40)}


def written(spark, root, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return written(spark, str(tmp_path_factory.mktemp("tables")), {
        "documents": [(i, t, "en", "web", len(t or "")) for i, t in (TEXTS | JUNK).items()],
        "labels": [(i, int(i < 100), 0) for i in [*range(30), *range(100, 130)]],
        "benchmark": [(7, ITEM), (8, words("other", 12)), (9, None)]})


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS) + len(JUNK)
    return {row.doc_id: row for row in rows}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_byte_bpe_digests(spark, tables):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(jobs.byte_bpe_digests(spark, tables)).items():
        text = (TEXTS | JUNK)[i] or ""
        ids = plain.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(text))


def test_token_file_index(spark, tables):
    model, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    rows = by_id(jobs.token_file_index(spark, tables))
    for i in sorted(rows):
        ids = np.array(model.encode((TEXTS | JUNK)[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_near_duplicate_documents(spark, tables):
    def fingerprint(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64(" ".join(own[k:k + 4]), seed=42).intdigest() for k in range(max(1, len(own) - 3))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = {i: fingerprint(t) for i, t in (TEXTS | JUNK).items()}
    component = {i: i for i in expected}
    for _ in expected:
        component = {i: min(component[j] for j in expected if (expected[i] ^ expected[j]).bit_count() <= 4) for i in expected}
    rows = by_id(jobs.near_duplicate_documents(spark, tables))
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{expected[i]:016x}", component[i]) for i in expected}


def test_folds_and_contamination(spark, tables):
    for job, parts, held in ((jobs.quality_scores, 5, 0), (jobs.document_languages, 4, 2), (jobs.text_log_probabilities, 7, 2)):
        rows = by_id(job(spark, tables))
        assert all(r.held_out == (zlib.crc32(str(i).encode()) % parts == held) for i, r in rows.items())
    rows = by_id(jobs.benchmark_contamination(spark, tables))
    assert [i for i, r in rows.items() if r.contaminated] == [51]
    assert (rows[51].n_hit, rows[51].n_items, rows[51].items_sha256, rows[0].items_sha256) == (14, 1, sha("7"), sha(""))


def test_pipeline_keeps_clean_texts_once(spark, tables):
    assert len(corpus_pipeline.STAGES) == 5
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(range(40)) <= set(kept) and not set(kept) & {50, 51, *JUNK}
    assert all(r.decoded for r in kept.values())


def test_jobs_accept_empty_tables(spark, workdir):
    root = written(spark, f"{workdir}/empty", {})
    for job in (jobs.quality_scores, jobs.text_log_probabilities, jobs.byte_bpe_digests, jobs.nearest_vectors, jobs.token_file_index, jobs.document_languages,
                jobs.near_duplicate_documents, jobs.documents_without_recurring_lines, jobs.benchmark_contamination, jobs.source_mix, jobs.strongest_phrases,
                corpus_pipeline.run):
        assert job(spark, root).count() == 0, job.__name__
    conversations = spark.read.parquet(f"{root}/conversations.parquet")
    assert jobs.conversation_digests(conversations).count() == 0
