"""The corpus operators applied to the tables of one folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import (benchmark_leaks, line_quality, mixing, passage_quality, personal_data, reference_parse,
                          simhash, suffix_repeats, template_lines)
from cardflow.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, at most 4 differing fingerprint bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base figures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    model = line_quality.learn_lines(docs, read_table(spark, tables_dir, "labels"))
    return line_quality.quality_report(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_words")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind, and where they lie."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    by_rule = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BY_RULE))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.BY_RULE]
    return found.select("doc_id", *counts, F.sha2(places(by_rule).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def boilerplate_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without lines whose template recurs across documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return template_lines.without_boilerplate(docs).select(
        "doc_id", "dropped_lines", F.length("text").alias("kept_chars"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once, and where these were."""
    cut = suffix_repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def copied_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 20-word windows that occur earlier, and where these come from."""
    cut = reference_parse.remove_copied(read_table(spark, tables_dir, "documents"), length=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "factors")


def benchmark_leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark questions that documents hold, also with other names and numbers."""
    return benchmark_leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the given one of ``folds`` folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = passage_quality.learn(docs, read_table(spark, tables_dir, "labels").where(~_in_fold(4, 2)))
    return passage_quality.score_documents(docs, model).select(
        "doc_id", _in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources at their target weights takes every document."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
