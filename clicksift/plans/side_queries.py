"""Queries over the side inputs: reviews, keyed-store cells, order lines,
quality samples and the generic relational tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.operators import cells as C
from clicksift.operators import orders as O
from clicksift.operators import regression as REG
from clicksift.operators import relational as R
from clicksift.operators import sampling as SM
from clicksift.operators import tags as TG
from clicksift.session import shared_dir
from clicksift.sinks import keyed
from clicksift.sources.tables import read_table

LEADERBOARD_DAY = "20240229"


# -------------------------------------------------------------------- tags

def extract_review_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag in the content-tag blocks of each review line."""
    return TG.extract_review_tags(read_table(spark, data_dir, "shop_reviews"))


def shop_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of every tag per shop."""
    return TG.shop_tag_counts(extract_review_tags(spark, data_dir))


def shop_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's ten most mentioned tags as one 'tag:n,tag:n' text."""
    return TG.tag_summary(TG.top_tags(shop_tag_counts(spark, data_dir)))


# ------------------------------------------------------------------- cells

def cell_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every cell of the keyed store."""
    return C.latest_cells(read_table(spark, data_dir, "auditor_cells"))


def cells_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of 2024-02-29 by row-key pattern, each with a map of its newest cells."""
    return C.cells_for_day(read_table(spark, data_dir, "auditor_cells"), LEADERBOARD_DAY)


def auditor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderator review counts of 2024-02-29 from the keyed store, with a total, ranked."""
    return C.auditor_leaderboard(read_table(spark, data_dir, "auditor_cells"), LEADERBOARD_DAY)


# ------------------------------------------------------------------ orders

def parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows; lines of the wrong shape dropped."""
    return O.parse_order_lines(read_table(spark, data_dir, "order_lines"))


def product_order_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and amount per product."""
    return O.product_sums(parse_order_lines(spark, data_dir))


def product_totals_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored running totals per product plus the sums of all order lines
    (new products start from zero): the batch form of the streaming
    product-totals job."""
    return O.add_to_totals(read_table(spark, data_dir, "product_totals"),
                           O.product_sums(parse_order_lines(spark, data_dir)))


def values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered quantities per product, sorted."""
    return O.quantities_per_product(parse_order_lines(spark, data_dir))


# -------------------------------------------------------------- regression

def quality_regression_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload and report the coefficients of the reloaded model."""
    path = _quality_model(data_dir, spark)
    REG.save(REG.fit(REG.parse_samples(read_table(spark, data_dir, "quality_samples"))), path)
    return REG.coefficients(spark, REG.load(path))


def _quality_model(data_dir: str, spark: SparkSession) -> str:
    """Where the application keeps the quality model of a data folder."""
    return os.path.join(shared_dir(spark), f"quality-model-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")


def quality_regression_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable line (labelled or not) with the model that
    :func:`quality_regression_train` saved; it is trained first if it wasn't."""
    lines = read_table(spark, data_dir, "quality_samples")
    path = _quality_model(data_dir, spark)
    if not keyed.child_dirs(spark, path):
        quality_regression_train(spark, data_dir)
    return REG.predict(REG.load(path), REG.parse_samples(lines, labelled_only=False))


# -------------------------------------------------------------- relational

def _customers_orders(spark: SparkSession, data_dir: str):
    customer = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    a = customer.filter(F.col("c_mktsegment") == "BUILDING").select(
        F.col("c_custkey").alias("custkey"), "c_name")
    b = orders.filter(F.col("o_orderstatus") == "F").select(
        F.col("o_custkey").alias("custkey"), F.col("o_orderkey").alias("f_order"))
    u = orders.filter(F.col("o_orderpriority") == "1-URGENT").select(
        F.col("o_custkey").alias("custkey"), F.col("o_orderkey").alias("u_order"))
    return a, b, u


def chained_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building-segment customers with their finished and their urgent orders (left joins)."""
    return R.chained_join(_customers_orders(spark, data_dir), "custkey", "left").select(
        "custkey", "c_name", "f_order", "u_order")


def chained_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same three customer-keyed sides joined with right joins."""
    return R.chained_join(_customers_orders(spark, data_dir), "custkey", "right").select(
        "custkey", "c_name", "f_order", "u_order")


def chained_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same three customer-keyed sides joined with full joins, key coalesced."""
    return R.chained_join(_customers_orders(spark, data_dir), "custkey", "full").select(
        "custkey", "c_name", "f_order", "u_order")


def three_way_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their customers and the customers' nations."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_name", "c_nationkey")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    return (orders.join(customer, orders["o_custkey"] == customer["c_custkey"])
            .join(nation, F.col("c_nationkey") == nation["n_nationkey"])
            .select("o_orderkey", "c_custkey", "c_name", "n_name"))


def nation_region_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing of a nation with a region (both fixed-size dimensions)."""
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    return R.cross_with_dimension(nation, region)


def cogroup_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key, the sorted names and order keys of both tables."""
    return R.cogroup(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders"),
                     "c_custkey", "o_custkey", "c_name", "o_orderkey",
                     "custkey", "names", "order_keys")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts of space-separated words over all documents."""
    return R.word_counts(read_table(spark, data_dir, "documents"), "text")


def count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items per supplier."""
    return read_table(spark, data_dir, "lineitem").groupBy("l_suppkey").agg(
        F.count(F.lit(1)).alias("items"))


def sum_count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of line-item quantities per return flag."""
    return read_table(spark, data_dir, "lineitem").groupBy("l_returnflag").agg(
        F.sum("l_quantity").alias("qty_sum"), F.count("l_quantity").alias("qty_count"))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, total quantity and total extended price of the line items."""
    return read_table(spark, data_dir, "lineitem").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("l_quantity").alias("qty_sum"),
        F.sum("l_extendedprice").alias("price_sum"))


def sum_of_bucket_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, the sum over shipping months of the month's largest quantity."""
    li = read_table(spark, data_dir, "lineitem").filter(
        F.col("l_suppkey").isNotNull() & F.col("l_shipdate").isNotNull() & F.col("l_quantity").isNotNull())
    return R.sum_of_bucket_maxima(li, ["l_suppkey"],
                                  [F.year("l_shipdate").alias("_y"), F.month("l_shipdate").alias("_m")],
                                  "l_quantity")


def double_filter_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part sizes doubled, kept above 10, each expanded up to 20."""
    part = read_table(spark, data_dir, "part").filter(F.col("p_size").isNotNull())
    doubled = part.select("p_partkey", (F.col("p_size") * 2).cast("int").alias("x")).filter(F.col("x") > 10)
    return R.expand_up_to(doubled, "x", 20).select("p_partkey", "x", F.col("v").cast("int"))


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th customer by key paired with the i-th customer by balance."""
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_acctbal")
    by_key = customer.select(F.col("c_custkey").alias("key_custkey"))
    by_bal = customer.select(F.col("c_custkey").alias("bal_custkey"), "c_acctbal")
    return R.zip_by_position(by_key, [F.asc("key_custkey")], by_bal,
                             [F.desc_nulls_last("c_acctbal"), F.asc("bal_custkey")]).select(
        "pos", "key_custkey", "bal_custkey", "c_acctbal")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their position by date, then key."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    return R.global_position(orders, [F.asc_nulls_last("o_orderdate"), F.asc("o_orderkey")])


def take_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten orders by date, then key."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    return R.first_n(orders, [F.asc_nulls_last("o_orderdate"), F.asc("o_orderkey")], 10).select(
        "pos", "o_orderkey", "o_orderdate")


def smallest_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten smallest order totals."""
    totals = read_table(spark, data_dir, "orders").select("o_totalprice").filter(
        F.col("o_totalprice").isNotNull())
    return R.first_n(totals, [F.asc("o_totalprice")], 10).select("pos", "o_totalprice")


# ---------------------------------------------------------------- sampling

def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded Bernoulli sample of about a tenth of the orders."""
    orders = read_table(spark, data_dir, "orders")
    return SM.sample_fraction(orders, 0.1, seed=7).select("o_orderkey", "o_custkey", "o_totalprice")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one hundred customers drawn with replacement."""
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    return SM.sample_with_replacement(customer, 100, seed=7)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order labelled with its side of a seeded 30/70 split."""
    orders = read_table(spark, data_dir, "orders")
    return SM.random_split_column(orders, [0.3, 0.7], seed=7).select("o_orderkey", "split")
