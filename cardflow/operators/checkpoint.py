"""Reports over a storing stream's checkpoint: one row per batch, partition
and attempt, with the offset range the attempt read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def committed(commits: DataFrame) -> DataFrame:
    return commits.where(F.col("committed_at").isNotNull())


def latest_run(commits: DataFrame) -> DataFrame:
    """A one-row table naming the run with the latest trigger."""
    return commits.agg(F.max_by("run_id", "trigger_at").alias("run_id"))


def runs(commits: DataFrame, run_id: str | None) -> DataFrame:
    """The commit rows of ``run_id``, or of the latest run when it is None."""
    if run_id is not None:
        return commits.where(F.col("run_id") == run_id)
    return commits.join(latest_run(commits), "run_id")


def resume_offsets(commits: DataFrame, records: DataFrame, run_id: str | None) -> DataFrame:
    """Per partition of the topic, the first offset no committed batch has read.

    That is the largest committed end offset of the run, or the partition's
    smallest offset when the run committed nothing there.
    """
    ends = committed(runs(commits, run_id)).groupBy("partition").agg(
        F.max("end_offset").alias("committed_end")
    )
    parts = records.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("latest_end"),
        F.count(F.lit(1)).alias("records"),
    )
    out = parts.join(ends, "partition", "left")
    return out.withColumn("resume_offset", F.coalesce("committed_end", "first_offset"))


def partition_lag(commits: DataFrame, records: DataFrame, run_id: str | None) -> DataFrame:
    r = resume_offsets(commits, records, run_id)
    lag = F.when(F.col("committed_end").isNull(), F.col("records")).otherwise(
        F.col("latest_end") - F.col("committed_end")
    )
    return r.select("partition", "committed_end", "latest_end", lag.alias("lag"))


def tiling_problems(commits: DataFrame) -> DataFrame:
    """Committed ranges that leave a gap, overlap, or run backwards.

    The window is per (run, partition) over checkpoint rows, one per batch,
    which is far smaller than the records they describe.
    """
    ranges = committed(commits).select(
        "run_id", "batch_id", "partition", "start_offset", "end_offset"
    ).distinct()
    w = Window.partitionBy("run_id", "partition").orderBy("start_offset", "batch_id", "end_offset")
    prev_end = F.lag("end_offset").over(w)
    with_prev = ranges.withColumn("_prev_end", prev_end)
    kinds = F.array_compact(F.array(
        F.when(F.col("start_offset") > F.col("_prev_end"), F.lit("gap")),
        F.when(F.col("start_offset") < F.col("_prev_end"), F.lit("overlap")),
        F.when(F.col("end_offset") < F.col("start_offset"), F.lit("empty_inverted")),
    ))
    return with_prev.select(
        "run_id", "partition", "batch_id", F.explode(kinds).alias("kind")
    ).distinct()


def replayed_batches(commits: DataFrame) -> DataFrame:
    """Batches attempted more than once or never committed, with record counts.

    A log row shipped twice counts once.
    """
    commits = commits.distinct()
    ranges = commits.select("run_id", "batch_id", "partition", "start_offset", "end_offset").distinct()
    records = ranges.groupBy("run_id", "batch_id").agg(
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("records")
    )
    # Every attempt of a batch writes one row per partition, each partition
    # committing at its own time, so a batch's attempts are the most rows
    # any one partition has for it.
    per_partition = commits.groupBy("run_id", "batch_id", "partition").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("committed_at").isNotNull()).alias("_committed"),
    )
    attempts = per_partition.groupBy("run_id", "batch_id").agg(
        F.max("_rows").alias("attempts"), F.max("_committed").alias("committed")
    )
    out = attempts.join(records, ["run_id", "batch_id"])
    return out.where((F.col("attempts") > 1) | ~F.col("committed")).select(
        "run_id", "batch_id", F.col("attempts").cast("bigint").alias("attempts"), "committed", "records"
    )
