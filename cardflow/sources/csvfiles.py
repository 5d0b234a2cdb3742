"""CSV files of any size, read in as many tasks as their size asks for.

Spark's own CSV reader gives a whole file to one task when quoted fields may hold line
breaks, since a task that starts in the middle of a file can't tell whether it is inside a
quoted field. Here files are read as lines in blocks. Only lines with an odd number of
quotes open or close a field that spans lines, so their number in all earlier blocks of a
file, one small row for each block, tells every block where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.csvtext import strip_cr
from cardflow.sources.workspace import written

MOST_SENT_BLOCKS = 200_000
#: Up to so many files with records over several lines, and half of all, are picked out by name; with more, all files are read for these.
MOST_NAMED_FILES = 1000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
NUMBERED = "file_path string, block long, line string, at long, odd boolean, flips long"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark lists folders in at most four tasks for each core, not in one task for every folder."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def file_lines(text: DataFrame) -> DataFrame:
    """(file_path, block, line) of a text source's rows; a block is the part of a file that one task reads."""
    return text.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                       F.col("value").alias("line"))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of CSV files and of all files below folders. A carriage return before a line break stays."""
    with few_listing_tasks(spark):
        return file_lines(spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each block's lines, and count the lines with an odd number of quotes before each."""
    path = block = None
    lines = flips = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, blocks, text = batch.columns
        odd = pc.bit_wise_and(pc.count_substring(text, '"'), 1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.ones(len(odd), bool)
        new[0] = (paths[0].as_py(), blocks[0].as_py()) != (path, block)
        new[1:] = pc.or_(pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])).to_numpy(zero_copy_only=False)
        row, before = np.arange(len(odd)), np.cumsum(odd) - odd
        # Where the block of each row starts; one that goes on from the last batch starts before this one.
        first = np.maximum.accumulate(np.where(new, row, -1))
        at = np.where(first < 0, row + lines, row - first)
        count = np.where(first < 0, before + flips, before - before[np.maximum(first, 0)])
        path, block = paths[-1].as_py(), blocks[-1].as_py()
        lines, flips = int(at[-1]) + 1, int(count[-1] + odd[-1])
        yield pa.RecordBatch.from_arrays([paths, blocks, text, pa.array(at), pa.array(odd == 1), pa.array(count)],
                                         names=["file_path", "block", "line", "at", "odd", "flips"])


def csv_records(lines: DataFrame) -> DataFrame:
    """One row per CSV record: ``file_path``, ``line_no`` of its first line, from 1, and ``text``.

    ``lines`` come from :func:`file_lines` and are read twice: to count, and to put records together. Files with
    records over several lines are read once more for these. A record's lines are joined by a line break, and a
    carriage return that ends it is dropped. As in any CSV reader, a quote that is never closed makes one record of
    the rest of its file.
    """
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    blocks = written(lines.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("lines"), F.sum(quotes % 2).alias("odd")), "csv-blocks")
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file_path", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("lines", "odd")])

    sizes = blocks.agg(F.count(F.lit(1)).alias("blocks"), F.count_distinct("file_path").alias("files"),
                       F.count_distinct(F.when(F.col("odd") > 0, F.col("file_path"))).alias("spanning")).first()
    if sizes.blocks <= MOST_SENT_BLOCKS:
        before = F.broadcast(before)

    def placed(lines: DataFrame) -> DataFrame:
        return lines.mapInArrow(_numbered, NUMBERED).join(before, ["file_path", "block"]).select(
            "file_path", (F.col("lines_before") + F.col("at") + 1).alias("line_no"), "line", "odd",
            (F.col("odd_before") + F.col("flips")).alias("flips"))

    some = lines
    if sizes.spanning <= min(MOST_NAMED_FILES, sizes.files / 2):
        some = lines.where(F.col("file_path").isin([r.file_path for r in blocks.where("odd > 0").select("file_path").distinct().collect()]))
    whole = (F.col("flips") % 2 == 0) & ~F.col("odd")
    # Each pair of odd lines opens and closes one record. Few records span lines, and only these are grouped.
    pair = F.struct("line_no", "line")
    spans = placed(some).where(~whole).groupBy("file_path", F.shiftright("flips", 1).alias("pair")).agg(F.array_sort(F.collect_list(pair)).alias("parts"))
    records = placed(lines).where(whole).select("file_path", "line_no", "line").unionByName(
        spans.select("file_path", F.col("parts")[0]["line_no"].alias("line_no"), F.array_join(F.col("parts.line"), "\n").alias("line")))
    return records.select("file_path", "line_no", strip_cr(F.col("line")).alias("text"))


def first_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """The rows of ``records``, the :func:`csv_records` of ``lines``, that are a file's first.

    Nearly always that is the first line as it is, so only files where it opens a field that goes on have their records put together.
    """
    first = written(lines.where("block = 0").mapInArrow(_numbered, NUMBERED).where("at = 0").select("file_path", "line", "odd"), "first-lines")
    whole = first.where("NOT odd").select("file_path", F.lit(1).cast("long").alias("line_no"), strip_cr(F.col("line")).alias("text"))
    spanning = first.where("odd").select("file_path")
    if spanning.isEmpty():
        return whole
    return whole.unionByName(written(records.where("line_no = 1").join(spanning, "file_path", "left_semi"), "first-records"))
