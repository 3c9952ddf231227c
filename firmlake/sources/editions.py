"""Outputs that are replaced as a whole, without deleting or overwriting anything.

Every export is written to a folder of its own below ``root``.  Once it is complete,
an empty marker file below ``root/_published`` names it; the marker with the
highest number tells readers which edition is current.  Creating a file is atomic,
so readers see either the old edition or the new one, and an export that fails
changes nothing.  Earlier editions stay until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
MARKERS = "_published"


def _at(spark: SparkSession, path: str):
    """The path's file system and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _markers(spark: SparkSession, root: str) -> list[str]:
    fs, folder = _at(spark, f"{root.rstrip('/')}/{MARKERS}")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def current_edition(spark: SparkSession, root: str) -> str | None:
    """Folder of the edition published last, or None where none was."""
    markers = _markers(spark, root)
    return f"{root.rstrip('/')}/{markers[-1].split('.', 1)[1]}" if markers else None


def publish(spark: SparkSession, root: str, write: Callable[[str], T]) -> T:
    """Calls ``write`` with a new folder and makes that the current edition; returns what ``write`` returns."""
    name = f"edition-{uuid.uuid4().hex}"
    out = write(f"{root.rstrip('/')}/{name}")
    markers = _markers(spark, root)
    number = int(markers[-1].split(".", 1)[0]) + 1 if markers else 1
    fs, marker = _at(spark, f"{root.rstrip('/')}/{MARKERS}/{number:012d}.{name}")
    if not fs.createNewFile(marker):
        raise RuntimeError(f"could not publish {name} in {root}")
    return out


def replace_parquet(df: DataFrame, root: str) -> None:
    """Writes ``df`` as the current edition of a Parquet table; ``df`` may read the edition before it."""
    publish(df.sparkSession, root, lambda folder: df.write.mode("errorifexists").parquet(folder))


def read_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The current edition of a Parquet table."""
    folder = current_edition(spark, root)
    if not folder:
        raise FileNotFoundError(f"{root} holds no published edition")
    return spark.read.parquet(folder)
