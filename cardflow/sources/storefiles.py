"""The files of the processed store, listed with the dates that they hold.

The list lies in the store's hidden folder ``_files`` and has a version for every state of
the store. A job that reads the files of one version gets the same rows however often it
reads them, while the storing stream adds files. Only files that are new to the list are
opened to bring it up to date, and reports open only files whose dates they need.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.csvtext import strip_cr
from cardflow.functions.dates import calendar_date
from cardflow.operators.store import parse_records
from cardflow.schema import PROCESSED_COLUMNS
from cardflow.sources import versions
from cardflow.sources.csvfiles import csv_records, few_listing_tasks, read_lines
from cardflow.sources.workspace import written

FILES = "path string, file_path string, bytes long, modified timestamp, records long, undated long, first_date date, last_date date"
RECORDS = "file_path string, line_no long, " + ", ".join(f"{c} string" for c in PROCESSED_COLUMNS)


def exactly(path: str) -> str:
    """``path`` as a pattern that matches only itself."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The files below a folder: path, file_path (as Spark's readers name it), bytes and modified."""
    # Without its content column this source opens no file.
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        "path", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("bytes"),
        F.col("_metadata.file_modification_time").alias("modified"))


def read_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The records of the listed files: file_path, line_no and the eight stored fields as text."""
    paths = [exactly(r.path) for r in files.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], RECORDS)
    # The store's writer ends every line, also inside a quoted field, with a carriage return and a line break.
    lines = read_lines(spark, paths).withColumn("line", strip_cr(F.col("line")))
    return parse_records(csv_records(lines))


def read_list(spark: SparkSession, store: str, number: int) -> DataFrame:
    """The file list of one version of the store."""
    return spark.read.schema(FILES).parquet(versions.version_path(f"{store}/_files", number))


def update_list(spark: SparkSession, store: str) -> int:
    """Bring the store's file list up to date; returns its version, the same one if no file came, went or changed."""
    lists = f"{store}/_files"
    current = max(versions.published(spark, lists), default=0)
    known = read_list(spark, store, current) if current else spark.createDataFrame([], FILES)
    found = written(listing(spark, store), "store-listing")
    same = ["file_path", "bytes", "modified"]
    kept, new = known.join(found.select(same), same, "left_semi"), found.join(known.select(same), same, "left_anti")
    if current and new.isEmpty() and kept.count() == known.count():
        return current
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    dates = read_files(spark, new).select("file_path", date.alias("date")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("date").isNull()).alias("undated"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    zero = F.lit(0).cast("long")
    listed = new.join(dates, "file_path", "left").withColumns({c: F.coalesce(c, zero) for c in ("records", "undated")})
    columns = known.columns
    return versions.publish(spark, lambda path: kept.select(columns).unionByName(listed.select(columns)).write.parquet(path), lists)
