"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept and decides on all of them:
quality rules, boilerplate lines, near-duplicates, benchmark questions, source weights.
``run`` writes the result of every stage to the shared working folder, so a lost executor
costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import benchmark_leaks, line_quality, mixing, simhash, template_lines
from cardflow.sources.tables import read_table
from cardflow.sources.workspace import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labels that people gave."""
    model = line_quality.learn_lines(docs, read_table(spark, tables_dir, "labels"))
    return line_quality.keep_good(docs, model)


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines whose template recurs across them."""
    cut = template_lines.without_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group within 4 bits of their SimHash over 4-word shingles."""
    return simhash.keep_one_of_each_group(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of a mix at the sources' target weights, and how many copies of each it takes."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("boilerplate lines", cut_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
