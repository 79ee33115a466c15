"""From raw documents to training sequences, stage by stage.

Toxic documents go first, then lines that other documents hold, near copies and
documents with benchmark items; what is left is packed into sequences.  Every
stage works on all that the one before kept and is stored before the next one
begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_leaks
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.ngram_join import link_similar
from ledgerloom.llm.packing import pack_sequences
from ledgerloom.llm.tables import read, stored
from ledgerloom.llm.toxicity import drop_toxic, learn_lexicon


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_few_texts(spark: SparkSession) -> None:
    """Whole texts are long: 1,000 rows at a time bound what waits between Spark and its Python workers."""
    spark.conf.set(BATCH_ROWS, "1000")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the labels does not find toxic."""
    hand_over_few_texts(spark)
    return drop_toxic(docs, learn_lexicon(docs, read(spark, sf_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that a document with a smaller id holds."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    packed = docs.select("doc_id", "text", F.struct(*rest).alias("rest"))
    kept = dedup_lines(packed, carry="rest").select("doc_id", "text", "rest.*", F.length("text").cast("long").alias("n_chars"))
    return kept.select(docs.columns)


def _one_of_each(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` without those that ``texts`` shows to be similar to one with a smaller id."""
    copies = link_similar(texts, length=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of similar ones.

    Without their shared lines near copies hardly resemble each other any more, so
    documents are compared as they came first, and then as they are now.
    """
    kept = stored(docs.select("doc_id"), "kept").distinct()
    whole = read(spark, sf_dir, "documents").select("doc_id", "text").join(kept, "doc_id", "left_semi")
    # the comparison reads the texts several times; they are gathered once
    docs = stored(_one_of_each(docs, stored(whole, "whole_texts")), "first_copies")
    return _one_of_each(docs, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids; the vocabulary lies in the folder TOKENIZER_DIR."""
    hand_over_few_texts(spark)
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, rows = read(spark, sf_dir, "documents"), spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(BATCH_ROWS, rows)
    return docs
