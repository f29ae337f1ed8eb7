"""Text part-file reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]
# Tasks that write one partition value.
WRITERS = 8


def write_tab_text(df: DataFrame, path: str, cols: list[str] | None = None) -> None:
    """One line per row, fields joined by TAB (NULL written as empty).  A
    backslash, TAB or line break inside a value is written as ``\\\\``, ``\\t``,
    ``\\n`` or ``\\r``."""
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        for raw, written in ESCAPES:
            text = F.replace(text, F.lit(raw), F.lit(written))
        return text

    line = F.concat_ws("\t", *[field(c) for c in cols or df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_tuple_text(df: DataFrame, path: str, key_cols: list[str], value_col: str) -> None:
    """Lines of the form ``(k1_k2,value)``."""
    key = F.concat_ws("_", *[F.col(c).cast("string") for c in key_cols])
    line = F.format_string("(%s,%s)", key, F.col(value_col).cast("string"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_partitioned_table(df: DataFrame, path: str, partition_cols: list[str],
                            spread_cols: list[str] | None = None) -> None:
    """Write partitioned Parquet; a rerun replaces only the partitions it
    contains (dynamic partition overwrite) instead of appending.

    With ``spread_cols`` the rows of a partition value are first dealt to
    ``WRITERS`` tasks by a hash of those columns: each task writes files for
    few partition values, and a hot one (a busy day or event type) is cut
    over several tasks.
    """
    if spread_cols:
        df = spread_by(df, partition_cols, spread_cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def spread_by(df: DataFrame, partition_cols: list[str], spread_cols: list[str]) -> DataFrame:
    """Rows of equal ``partition_cols`` dealt to at most ``WRITERS`` tasks."""
    return df.repartition(*partition_cols, F.pmod(F.xxhash64(*spread_cols), F.lit(WRITERS)))
