"""Review tags: extraction from review JSON, counts and per-shop top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTENT_TAGS_TITLE = "contentTags"
REVIEW_SCHEMA = "struct<review: struct<extInfoList: array<struct<title: string, values: array<string>>>>, end: int>"


def extract_review_tags(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per tag of each review line ``<shop_id> TAB <json>``.

    Lines without exactly two TAB fields, malformed JSON and NULL parts
    give no rows; every block titled ``contentTags`` contributes.
    """
    f = F.split(F.col(line_col), "\t", -1)
    # Put inside an object, a text that is more or less than one JSON value is
    # an error, or ends the object before its last field.
    whole = F.concat(F.lit('{"review":'), F.get("_f", 1), F.lit(',"end":1}'))
    parsed = (lines.select(f.alias("_f")).filter(F.size("_f") == 2)
              .select(F.get("_f", 0).alias("shop_id"),
                      F.from_json(whole, REVIEW_SCHEMA, {"allowSingleQuotes": "false"}).alias("_r"))
              .filter(F.col("_r.end") == 1).select("shop_id", F.col("_r.review").alias("_j")))
    blocks = F.filter(F.col("_j.extInfoList"),
                      lambda b: b.isNotNull() & (b["title"] == CONTENT_TAGS_TITLE))
    tags = F.flatten(F.transform(blocks, lambda b: F.coalesce(b["values"], F.array().cast("array<string>"))))
    return (parsed.select("shop_id", F.explode(tags).alias("tag"))
            .filter(F.col("tag").isNotNull()))


def shop_tag_counts(tags: DataFrame) -> DataFrame:
    return tags.groupBy("shop_id", "tag").agg(F.count(F.lit(1)).alias("mentions"))


def top_tags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tags per shop, ties by tag (code point order)."""
    w = Window.partitionBy("shop_id").orderBy(F.desc("mentions"), F.asc("tag"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def tag_summary(top: DataFrame) -> DataFrame:
    """One 'tag:n,tag:n' text per shop in rank order (at most k items)."""
    items = F.array_sort(F.collect_list(F.struct("rank", "tag", "mentions")))
    return top.groupBy("shop_id").agg(F.array_join(F.transform(
        items, lambda e: F.concat(e["tag"], F.lit(":"), e["mentions"].cast("string"))), ",").alias("tags"))
