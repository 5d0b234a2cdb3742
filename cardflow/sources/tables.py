"""Reading the input tables.

Each table is a Parquet dataset named ``<name>.parquet`` in a folder given by
the caller. Parquet lets Catalyst push filters and column selections into the
scan, so a job reading two columns of a wide table reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
