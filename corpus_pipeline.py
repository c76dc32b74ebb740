"""Clean a document table and tokenize it: a chain of stages, each stored before the next.

Every stage takes ``(spark, docs, sf_dir)``; all but the last return the columns of
``documents`` for the rows and lines that they keep.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airtrace.llm import byte_bpe, decontamination, line_templates, quality, simhash
from airtrace.llm.jobs import KEEP_SCORE
from airtrace.session import read_table
from airtrace.sources.work_tables import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, sf_dir, "labels")), KEEP_SCORE)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.keep_one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each remaining document; ``decoded`` tells whether its ids give back its bytes."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = docs.select("doc_id", "lang", "source", "text", byte_bpe.encode(ranks).alias("ids"))
    return ids.selectExpr("doc_id", "lang", "source", "ids", "text").withColumn(
        "decoded", byte_bpe.decode(ranks).eqNullSafe(docs["text"].cast("binary"))).drop("text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
