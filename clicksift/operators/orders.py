"""Order lines ``<order id> <product> <quantity> <amount>`` and product totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+\z"


def parse_order_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed order rows.  Trailing white space is removed and the line split
    on runs of white space (a leading blank gives an empty first field);
    only lines with exactly four fields whose last two are 32-bit integers
    are kept."""
    f = F.split(F.regexp_replace(F.col(line_col), r"\s+$", ""), r"\s+", -1)
    staged = lines.select(f.alias("_f")).filter(F.size("_f") == 4).select(
        F.get("_f", 0).alias("order_id"), F.get("_f", 1).alias("product_id"),
        F.get("_f", 2).alias("_q"), F.get("_f", 3).alias("_a"))
    typed = staged.select(
        "order_id", "product_id",
        F.when(F.col("_q").rlike(INT_TEXT), F.col("_q").try_cast("int")).alias("quantity"),
        F.when(F.col("_a").rlike(INT_TEXT), F.col("_a").try_cast("int")).alias("amount"))
    return typed.filter(F.col("quantity").isNotNull() & F.col("amount").isNotNull())


def product_sums(orders: DataFrame) -> DataFrame:
    """Total quantity and amount per product."""
    return orders.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(F.col("amount").cast("long")).alias("amount"))


def add_to_totals(stored: DataFrame, sums: DataFrame) -> DataFrame:
    """Stored running totals plus new sums; new products start from 0."""
    cols = ["product_id", "quantity", "amount"]
    return (stored.select(*cols).unionByName(sums.select(*cols)).groupBy("product_id")
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 F.sum("amount").cast("long").alias("amount")))


def quantities_per_product(orders: DataFrame) -> DataFrame:
    """All quantities of each product, sorted, duplicates kept.

    Quantities are first counted per (product, quantity) with partial
    aggregation, so a hot product ships distinct values with counts, not
    every line; the list is expanded from those counts.
    """
    counted = orders.groupBy("product_id", "quantity").agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy("product_id").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("quantity", "_n"))),
        lambda e: F.array_repeat(e["quantity"], e["_n"].cast("int")))).alias("quantities"))
