"""One function per job: each reads the tables under ``root`` and returns a DataFrame.

The jobs hold production parameters. Where they learn, they learn from a fixed share
of the documents, chosen by a checksum of the id, and mark the others as held out.
"""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm import (byte_bpe, chat_windows, collocations, decontamination, hamming_search, katz, language, line_templates, prefix_trie, quality,
                          simhash, source_mixing, token_files)
from airtrace.session import new_work_dir, read_table
from airtrace.sources.work_tables import stored

KEEP_SCORE = 0.3


def fold(parts: int) -> Column:
    """The fold of a document: a checksum of its id as text, modulo ``parts``; 0 for a NULL id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit(documents.where(fold(5) != 0), labels.where(fold(5) != 0))
    return documents.select(
        "doc_id", (fold(5) == 0).alias("held_out"), quality.score(model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def byte_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    documents = read_table(spark, root, "documents")
    ids = documents.select("doc_id", byte_bpe.encode(ranks).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ranks), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out."""
    documents = read_table(spark, root, "documents")
    model = language.fit(documents.where(fold(4) != 2))
    return documents.select(
        "doc_id", (fold(4) == 2).alias("held_out"), language.predict(model).alias("found"),
    ).select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint (four-word shingles) and near-duplicate class (four bits)."""
    found = simhash.near_duplicate_classes(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words and benchmark items found in shared ten-word windows."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents, and how many went."""
    documents = read_table(spark, root, "documents").withColumn("n_lines", F.size(F.split("text", "\n")))
    kept = line_templates.drop_recurring_lines(documents)
    return kept.withColumn("n_dropped", F.col("n_lines") - F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n"))))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, root, "embeddings")
    return hamming_search.search(vectors, vectors.where("vec_id % 50 = 0"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and return each document's place and checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        tokenizer = file.read()
    path = new_work_dir(spark, "token-files")
    token_files.write(read_table(spark, root, "documents"), path, tokenizer, end_id=2)
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and return digests of what the windows hold.

    A digest names a whole conversation, so its text meets in one row; the windows themselves
    stay bounded.
    """
    windows = stored(chat_windows.format_windows(conversations), "chat-windows")
    joined = lambda parts: F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda p: p["text"]), "")
    turn = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    turns = (chat_windows.read_turns(windows).groupBy("conv_id")
             .agg(F.count("*").alias("n_turns"), F.sha2(joined(F.struct("span", "at", turn.alias("text"))), 256).alias("turns_sha256")))
    learned = (chat_windows.learned_text(windows).groupBy(F.col("conv_id").alias("conv"))
               .agg(joined(F.struct("span", F.col("learned").alias("text"))).alias("learned")))
    sizes = windows.groupBy(F.col("conv_id").alias("of")).agg(F.sum(F.length("formatted")).alias("formatted_chars"))
    return (turns.join(learned, F.col("conv_id").eqNullSafe(F.col("conv"))).join(sizes, F.col("conv_id").eqNullSafe(F.col("of")))
            .select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))


def text_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a backoff model; a seventh of the documents is held out."""
    found = katz.score(read_table(spark, root, "documents"), fold(7) != 2)
    return found.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source weights 1, 2 and 3, and return how many words the mix takes of each document."""
    placed = source_mixing.place(read_table(spark, root, "documents"), weights=(1, 2, 3))
    taken = source_mixing.mix(placed).groupBy("number", "at").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["number", "at"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def strongest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    found = collocations.strongest(collocations.phrases(read_table(spark, root, "documents")), 2000)
    return found.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


# Ids of one node that meet in one row.
IDS_PER_PIECE = 1 << 16


def list_digests(pieces: DataFrame) -> DataFrame:
    """``a``, ``b`` and the SHA-256 of each node's ids, fed piece by piece."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch)):
                if (a, b) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if sha:
                    done.append((*node, sha.hexdigest()))
                node, sha = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if sha:
            yield rows([(*node, sha.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ids_sha256"), row)) for row in done], pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ids_sha256", pa.string())]))

    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids")
            .mapInArrow(digest, "a long, b long, ids_sha256 string"))


def shared_prefixes(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per prefix that conversations share: who shares it, and what storing it once would save below it."""
    nodes, ends = prefix_trie.build(conversations, ids)
    totals = prefix_trie.subtree_totals(nodes, {
        "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0), "saved_tokens": (F.col("n_convs") - 1) * F.col("text_bytes")})
    pieces = (ends.groupBy("node.a", "node.b", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    digests = list_digests(pieces).select(F.struct("a", "b").alias("node"), "ids_sha256")
    parents = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(digests, "node", "left").join(parents, "up", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
