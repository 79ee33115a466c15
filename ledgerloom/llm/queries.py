"""Corpus jobs over a folder of tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    decontamination, html_text, language_id, line_dedup, ngram_join, packing, repeats, source_mix, token_alignment, toxicity,
)
from ledgerloom.llm.tables import read


def fold(parts: int):
    """Number of the fold a document belongs to, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens from all documents: where each piece lies and a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_sequences(read(spark, folder, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that a document with a smaller id holds: line counts and a digest of the rest."""
    kept = line_dedup.dedup_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds; the other third is held out."""
    documents = read(spark, folder, "documents")
    held_out = fold(3) == 1
    found = language_id.identify_language(documents, language_id.language_samples(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that occur earlier: word counts and a digest of the rest."""
    kept = repeats.remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths; the other fifth is held out."""
    documents, held_out = read(spark, folder, "documents"), fold(5) == 0
    lexicon = toxicity.learn_lexicon(documents, read(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, lexicon)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and its similarity."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links between texts that share 90 per cent of their three-word runs."""
    return ngram_join.link_similar(read(spark, folder, "documents"), length=3, percent=90)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in the corpus."""
    vocabulary = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(
        read(spark, folder, "documents"), os.path.join(vocabulary, "byte_bpe_50k.json"), os.path.join(vocabulary, "piece_bpe_32k.model")
    )
    return token_alignment.score_alignment(aligned, token_alignment.pair_counts(aligned))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document, by the weights of the sources."""
    documents = read(spark, folder, "documents")
    return source_mix.taken_per_document(documents, weights=(5, 2, 1), share=1.5, most_repeats=2)
