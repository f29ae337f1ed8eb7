"""Least-squares linear regression of quality on 11 measurements.

Spark ML's normal-equation solver sums the 12x12 Gram matrix over all
rows in one distributed aggregation and solves it on the driver, so the
fit is exact and its cost grows only with the row count.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = [f"f{i}" for i in range(1, 12)]
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(c):
    return F.when(c.rlike(NUMBER), F.trim(c).try_cast("double"))


def parse_samples(lines: DataFrame, line_col: str = "line", labelled_only: bool = True) -> DataFrame:
    """Samples from ';'-separated lines.

    With ``labelled_only`` a line needs exactly 12 numeric fields (11
    features, then the label).  Otherwise 11 or 12 fields whose first 11
    are numeric; the label is NULL when absent or not numeric.
    """
    f = F.split(F.col(line_col), ";", -1)
    staged = lines.select(F.col(line_col).alias("line"), f.alias("_f"))
    feats = [_number(F.get(F.col("_f"), i)).alias(name) for i, name in enumerate(FEATURES)]
    label = _number(F.get(F.col("_f"), 11)).alias("label")
    out = staged.select("line", F.size("_f").alias("_n"), *feats, label)
    ok = F.lit(True)
    for name in FEATURES:
        ok = ok & F.col(name).isNotNull()
    if labelled_only:
        ok = ok & (F.col("_n") == 12) & F.col("label").isNotNull()
    else:
        ok = ok & F.col("_n").isin(11, 12)
    return out.filter(ok).drop("_n")


def assemble(samples: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(samples)


def fit(samples: DataFrame, max_iter: int = 50) -> LinearRegressionModel:
    """Ordinary least squares with an intercept, no regularisation."""
    lr = LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          solver="normal", standardization=False)
    return lr.fit(assemble(samples))


def coefficients(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """One row per term: 'intercept', 'f1' .. 'f11'."""
    rows = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def save(model: LinearRegressionModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(path)


def predict(model: LinearRegressionModel, samples: DataFrame) -> DataFrame:
    """Score samples, labelled or not."""
    return model.transform(assemble(samples)).select("line", "label", "prediction")


def learn_batch(samples: DataFrame, root: str, batch: int) -> None:
    """Add a batch of samples to a stored fit without reading earlier samples.

    The state after each batch is one row below ``root``: the number of
    samples, and the sums of all products of features and label, measured from
    the first batch's means so that large constant parts don't swallow the
    digits.  It is built from the state before the batch, so learning a batch
    again changes nothing.  Batches are learned in order.
    """
    spark = samples.sparkSession
    names = [*FEATURES, "label"]
    before = _state(spark, root, batch - 1) if batch > 1 else None
    centre = before["centre"] if before else [
        x or 0.0 for x in samples.agg(*[F.avg(name) for name in names]).first()]
    shifted = [F.lit(1.0), *[F.col(name) - F.lit(x) for name, x in zip(names, centre)]]
    products = [F.coalesce(F.sum(a * b), F.lit(0.0)) for i, a in enumerate(shifted) for b in shifted[i:]]
    found = samples.agg(F.count(F.lit(1)).alias("samples"), F.array(*products).alias("sums"))
    earlier = before["samples"] if before else 0
    sums = F.zip_with("sums", F.lit(before["sums"]), lambda a, b: a + b) if before else F.col("sums")
    (found.select((F.col("samples") + earlier).alias("samples"), F.lit(centre).alias("centre"), sums.alias("sums"))
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"batch={batch}")))


def _state(spark: SparkSession, root: str, batch: int):
    return spark.read.parquet(os.path.join(root, f"batch={batch}")).first()


def stored_coefficients(spark: SparkSession, root: str, batch: int) -> DataFrame:
    """Samples learned up to a batch, and the least-squares coefficient of each term."""
    state = _state(spark, root, batch)
    size = len(FEATURES) + 2
    sums = np.zeros((size, size))
    sums[np.triu_indices(size)] = state["sums"]
    sums += np.triu(sums, 1).T
    means = sums[0, 1:] / max(state["samples"], 1)
    spread = sums[1:, 1:] - np.outer(means, means) * state["samples"]
    # Features of different size count alike in the solution.
    scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 1e-300))
    slopes = np.linalg.lstsq(spread[:-1, :-1] / np.outer(scale, scale), spread[:-1, -1] / scale, rcond=None)[0] / scale
    at = means + np.array(state["centre"])
    rows = [("intercept", float(at[-1] - slopes @ at[:-1])), *zip(FEATURES, slopes.tolist())]
    return spark.createDataFrame([(batch, term, state["samples"], value) for term, value in rows],
                                 "batch int, term string, samples long, coefficient double")
