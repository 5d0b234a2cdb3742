"""The processed store: CSV files with the header
``Card,Year,Month,Day,Time,Merchant Name,Merchant City,Amount_VND``.

Writers use Spark's CSV sink with settings that keep text exact: quotes
are doubled, padding is kept, empty text is written as ``""`` so it reads
back as '' rather than null, and lines end with CRLF. Each task writes its
own file with its own header line. Readers need ``multiLine`` because a
quoted field may hold a line break.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schema import PROCESSED_COLUMNS, PROCESSED_TEXT_COLUMNS, STORE_HEADER

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "lineSep": "\r\n",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    # Only an unquoted empty field is null; a quoted "" reads as ''.
    "nullValue": "\u0000",
    "emptyValue": "",
}

STORE_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in STORE_HEADER]
)


def to_store_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Processed rows with the store's header names, amount as text, plus
    ``extra`` columns (such as partition columns) unchanged."""
    cols = [F.col(c).cast(T.StringType()).alias(n) for c, n in zip(PROCESSED_COLUMNS, STORE_HEADER)]
    return df.select(*cols, *(extra or []))


def write_store(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write processed rows as UTF-8 CSV with a header in every file."""
    to_store_columns(df).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows as the seven text columns and ``amount_vnd`` text."""
    df = spark.read.schema(STORE_TEXT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(
        *[F.col(n).alias(c) for n, c in zip(STORE_HEADER, PROCESSED_COLUMNS)]
    )


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p, _ = _jvm_fs(spark, path)
    fs.mkdirs(p)


def modified(spark: SparkSession, path: str) -> int:
    """When a file or folder was last written, in milliseconds."""
    fs, p, _ = _jvm_fs(spark, path)
    return fs.getFileStatus(p).getModificationTime()


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def hidden_beside(target: str, purpose: str) -> str:
    """A new path next to ``target`` that Spark's readers of the folder above don't see."""
    folder, _, _ = target.rstrip("/").rpartition("/")
    return f"{folder}/_{purpose}-{uuid.uuid4().hex}"


def replace_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Swap a completely written folder into place of ``target``.

    The old copy is renamed aside first and removed only after the new one
    is in place; both folders were created by this run's writer.
    """
    fs, t, jvm = _jvm_fs(spark, target)
    s = jvm.org.apache.hadoop.fs.Path(staged)
    old = jvm.org.apache.hadoop.fs.Path(hidden_beside(target, "old"))
    had_old = fs.exists(t)
    if had_old and not fs.rename(t, old):
        raise RuntimeError(f"could not move the previous copy at {target} aside")
    if not fs.rename(s, t):
        if had_old:
            fs.rename(old, t)
        raise RuntimeError(f"could not move {staged} to {target}")
    if had_old:
        fs.delete(old, True)


def write_replacing(spark: SparkSession, write, target: str) -> None:
    """Run ``write(staging_path)`` and then replace ``target`` with its output,
    so readers never see a half-written copy."""
    staged = hidden_beside(target, "staging")
    write(staged)
    replace_folder(spark, staged, target)
