"""Published copies of a table side by side, one folder for each version.

A new version is written to a hidden folder and gets its number by one rename when it is
complete. Published folders never change, so readers see the old version or the new one
whole, and earlier versions stay readable by number.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

NAME = "version-{:06d}"


def version_path(target: str, number: int) -> str:
    return f"{target.rstrip('/')}/{NAME.format(number)}"


def published(spark: SparkSession, target: str) -> list[int]:
    """The numbers of all complete versions at ``target``, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name[8:]) for name in names if re.fullmatch(r"version-\d{6,}", name))


def publish(spark: SparkSession, write: Callable[[str], None], target: str, number: int | None = None) -> int:
    """Let ``write`` fill a new folder and make that the version ``number``, by default the next one.

    If writing fails, the current version stays. If another job has taken the next number meanwhile, the
    one after it is used; a ``number`` asked for that exists already is an error.
    """
    fs = spark._jvm.org.apache.hadoop.fs
    staged = f"{target.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    write(staged)
    # FileContext's rename, unlike FileSystem's, never moves a folder into one that exists.
    context = fs.FileContext.getFileContext(fs.Path(target).toUri(), spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    while True:
        chosen = number if number is not None else max(published(spark, target), default=0) + 1
        try:
            context.rename(fs.Path(staged), fs.Path(version_path(target, chosen)), options)
            return chosen
        except Py4JJavaError as error:
            taken = error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException"
            if number is not None or not taken:
                raise
