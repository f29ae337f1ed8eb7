"""Text scans: plain lines, archives tagged with their file, delimited rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksift.functions.text import split_dropping_trailing


def scan_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of one or more files, folders or globs (gzip is read
    transparently); one row per line in column ``line``."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths)).withColumnRenamed("value", "line")


def scan_archive(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of every file below the given folders in one scan, tagged with
    the name of the file they came from (``file_name``, ``line``)."""
    return scan_text(spark, paths).select(
        F.col("_metadata.file_name").alias("file_name"), "line")


def scan_delimited(lines: DataFrame, sep_regex: str, schema: T.StructType,
                   line_col: str = "line", exact_arity: bool = True) -> DataFrame:
    """Typed rows from separated text without CSV quoting (fields may hold
    JSON).  Trailing empty fields are dropped before counting; with
    ``exact_arity`` lines whose field count differs from the schema are
    dropped.  Fields that do not convert to their type become NULL."""
    fields = split_dropping_trailing(F.col(line_col), sep_regex)
    n = len(schema.fields)
    out = lines.select(fields.alias("_f"))
    if exact_arity:
        out = out.filter(F.size("_f") == n)
    return out.select([
        F.get(F.col("_f"), i).try_cast(f.dataType).alias(f.name)
        if not isinstance(f.dataType, T.StringType) else F.get(F.col("_f"), i).alias(f.name)
        for i, f in enumerate(schema.fields)
    ])
