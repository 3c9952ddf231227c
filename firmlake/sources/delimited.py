"""Lenient delimited text: separator detection, all-text columns, exact NULL/empty handling.

Reading keeps the difference between a NULL (an empty unquoted field) and
empty text (``""``): the parser's NULL token is set to a character that never
occurs, so only truly missing fields become NULL.  Quoted fields may contain
the separator, doubled quotes and line breaks.  A file with quoted line breaks is
parsed by one task (``multiline``, the default); others can be read by several,
and :func:`has_quoted_breaks` tells which is the case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.normalize import null_tokens_to_null

# Candidate separators in tie-break order.
SEPARATORS = [";", ",", "\t", "|"]
# A NULL token that cannot occur in text, so that "" stays empty text.
_NO_NULL_TOKEN = "\u0000"


def detect_separator(header_line: str, candidates: Sequence[str] = SEPARATORS) -> str:
    """The candidate occurring most often in the header line; ties go to the earlier one."""
    best = candidates[0]
    for c in candidates[1:]:
        if header_line.count(c) > header_line.count(best):
            best = c
    return best


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of a delimited file (reads one line, not the file)."""
    first = spark.read.text(path).limit(1).collect()
    return first[0][0] if first else ""


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on in the next line: some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def scan_delimited(spark: SparkSession, path: str, sep: str | None = None, multiline: bool | None = True,
                   with_order: bool = False, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read a delimited file or folder with a header; every column is text.

    Values equal to one of ``null_tokens`` are read as NULL.
    Extra fields beyond the header are dropped and missing ones are NULL.
    With ``with_order`` a ``_pos`` column restores file order: file name, block
    of the file, then row in the block.  ``multiline=None`` looks for quoted line breaks
    first, which reads the input once more, and splits large files if there are none.
    """
    if multiline is None:
        multiline = has_quoted_breaks(spark, path)
    header = header_line(spark, path)
    sep = sep or detect_separator(header)
    names = _split_header(header, sep)
    schema = ", ".join(f"`{n}` string" for n in names)
    reader = (spark.read.schema(schema).option("header", True).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("nullValue", _NO_NULL_TOKEN).option("mode", "PERMISSIVE")
              .option("multiLine", multiline).option("enforceSchema", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    df = reader.csv(path)
    if null_tokens:
        df = df.withColumns({n: null_tokens_to_null(F.col(f"`{n}`"), list(null_tokens)) for n in names})
    if with_order:
        # A block is read by one task, so the running id grows with the rows of a block.
        df = df.withColumn("_pos", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                            F.monotonically_increasing_id().alias("row")))
    return df


def _split_header(header: str, sep: str) -> list[str]:
    import csv
    return next(csv.reader([header], delimiter=sep, quotechar='"'))


def scan_delimited_many(spark: SparkSession, paths: Sequence[str], multiline: bool = True) -> DataFrame:
    """Several delimited inputs, each with its own detected separator, stacked by column name."""
    out = None
    for p in paths:
        df = scan_delimited(spark, p, multiline=multiline)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Comma CSV with a header; NULL as an empty field, empty text as ``""``, quotes doubled."""
    (df.write.mode("errorifexists").option("header", True).option("sep", sep).option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_lines(df: DataFrame, cols: Sequence[str], sep: str, path: str) -> None:
    """One ``sep``-joined line per row, no header."""
    df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value")) \
        .write.mode("errorifexists").text(path)
