"""From raw documents to packed training sequences.

Each stage takes all documents that its predecessor kept.  The stages before the
last return the columns of the documents table, so that they can be reordered or
left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, language, lines, near_duplicates, packing
from tidemark.llm.graph import staged
from tidemark.session import hand_over_small_batches
from tidemark.sources.tables import table_scan

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language, and fill in missing languages.

    Null texts and texts without letters go.  If no language can be learnt, as in a
    corpus without labels, every text with letters stays, and its language as it is.
    """
    hand_over_small_batches(spark)
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language.identify_language(docs, profiles, columns=COLUMNS)
    found = found.where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which nothing is left."""
    hand_over_small_batches(spark)
    cleaned = lines.remove_repeated_lines(docs.select(*COLUMNS))
    cleaned = cleaned.where("removed_lines = 0 or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates.

    Rows that repeat both id and text are one document; different texts under one id
    are two.  Documents without an id come after all others.
    """
    hand_over_small_batches(spark)
    copy = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key")).alias("copy")
    rows = docs.select(*COLUMNS, copy)
    groups = near_duplicates.near_duplicate_groups(rows, doc_id="copy")
    rejected = groups.where(F.col("doc_id") != F.col("component_id")).select(F.to_json("doc_id").alias("name")).distinct()
    kept = rows.join(rejected, F.to_json("copy") == F.col("name"), "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of benchmark items."""
    hand_over_small_batches(spark)
    found = contamination.find_benchmark_passages(docs, table_scan(spark, sf_dir, "benchmark"), columns=COLUMNS)
    return found.where(F.size("passages") == 0).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    hand_over_small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept in the shared work folder."""
    docs = table_scan(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
