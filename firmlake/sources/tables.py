"""Parquet and table readers and writers.

Readers can attach ``_pos``, a struct that reproduces file order (file name,
then row position inside the file), for tables of any number of files.  Operators that need
"first in input order" semantics order by it instead of relying on the order in
which rows happen to arrive after a shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.sources.editions import replace_parquet

ORDER_COL = "_pos"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def file_order() -> Column:
    """File name, then row position inside the file; compares like the order in which the rows are stored."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def scan_parquet(spark: SparkSession, path: str, with_order: bool = False,
                 schema: str | None = None) -> DataFrame:
    """Read Parquet (with a declared ``schema`` if given); with ``with_order`` add ``_pos``."""
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    return df.withColumn(ORDER_COL, file_order()) if with_order else df


def scan_table(spark: SparkSession, path: str, with_order: bool = False, **csv_options) -> DataFrame:
    """Parquet when the suffix is ``.parquet`` in any case, otherwise lenient delimited text."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return scan_parquet(spark, path, with_order=with_order)
    from firmlake.sources.delimited import scan_delimited
    return scan_delimited(spark, path, with_order=with_order, **csv_options)


def read_table(spark: SparkSession, base_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read the registry table ``name`` from ``base_dir``, with its declared schema when it has one."""
    from firmlake.sources.schemas import TABLE_SCHEMAS
    return scan_parquet(spark, table_path(base_dir, name), with_order=with_order, schema=TABLE_SCHEMAS.get(name))


def output_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` already exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def write_parquet(df: DataFrame, path: str, if_exists: str = "error") -> bool:
    """Write ``df`` as Parquet.

    ``if_exists="skip"`` leaves an existing output untouched and returns False;
    ``"error"`` refuses to write over it; ``"replace"`` publishes a new edition, which
    :func:`firmlake.sources.editions.read_parquet` reads.  Existing outputs are never deleted.
    Returns True when the table was written.
    """
    if if_exists not in ("skip", "error", "replace"):
        raise ValueError("if_exists must be 'skip', 'error' or 'replace'")
    if if_exists == "replace":
        replace_parquet(df, path)
        return True
    if if_exists == "skip" and output_exists(df.sparkSession, path):
        return False
    df.write.mode("errorifexists").parquet(path)
    return True
