"""Shared working folders for sinks, checkpoints and intermediate tables.

Jobs that write (stores, snapshots, stream checkpoints) put their output under
the folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. When the setting is absent and Spark runs in local mode (tests, a
laptop), a fresh folder is created and registered as the checkpoint folder;
on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up in local mode if absent."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder on a shared file system; "
            "jobs write their output and checkpoints there."
        )
    root = tempfile.mkdtemp(prefix="cardflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/cardflow/{purpose}/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared root and read back.

    Later steps then start from files that every executor can read: neither a lost
    executor nor a second use computes the rows again.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_through(df: DataFrame, purpose: str, step: Callable[[DataFrame], DataFrame], result: str) -> DataFrame:
    """``step`` applied to a written copy of ``df`` and written as well, for ``result``; the copy is then removed.

    So a large table that one step reads several times takes up room only during that step.
    """
    spark = df.sparkSession
    copy = new_work_dir(spark, purpose)
    df.write.parquet(f"{copy}/rows")
    found = written(step(spark.read.schema(df.schema).parquet(f"{copy}/rows")), result)
    folder = spark._jvm.org.apache.hadoop.fs.Path(copy)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return found


def broadcast_up_to(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` marked to be sent to every executor in a join if there are at most ``most`` of them."""
    return F.broadcast(rows) if rows.count() <= most else rows
