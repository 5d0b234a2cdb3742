"""Jobs over the storing stream's checkpoint table ``offset_commits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators import batches
from cardflow.operators import checkpoint as ops
from cardflow.sources.tables import read_table


def partition_lag_at_stop(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Per partition, how many topic records the stopped run has not committed.

    ``run_id`` defaults to the run with the latest trigger.
    """
    commits = read_table(spark, tables_dir, "offset_commits")
    records = read_table(spark, tables_dir, "txn_messages").select("partition", "offset")
    return ops.partition_lag(commits, records, run_id)


def checkpoint_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tiling_problems(read_table(spark, tables_dir, "offset_commits"))


def replayed_batches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.replayed_batches(read_table(spark, tables_dir, "offset_commits"))


def batch_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed batch, how many records each rule rejected, how many were stored, and at what rate and value."""
    tables = (read_table(spark, tables_dir, name) for name in ("txn_messages", "offset_commits", "rate_pages"))
    return batches.audit(*tables)
