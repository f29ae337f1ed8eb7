"""Quality classifier: a sparse ensemble of rules."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.llm.statistics import RATIOS, ratio

#: (statistic, whether it must be above the threshold, threshold)
Rule = tuple[tuple[str, bool, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A document's log odds of label 1: the intercept and the weights of the
    rules that it meets."""

    intercept: float
    weights: dict[Rule, float]


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path from a root to an inner node or leaf, from the text that
    Spark prints for a forest: an indented line for each side of a split."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if found := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [x for x in path if x[0] < depth]
            path.append((depth, (names[int(found[1])], found[2] == ">", float(found[3]))))
            rules[tuple(sorted(x[1] for x in path))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def _met(rule: Rule, value) -> Column:
    held = F.lit(True)
    for name, above, threshold in rule:
        held = held & ((value(name) > threshold) if above else (value(name) <= threshold))
    return held


def learn_ensemble(sample: DataFrame, *, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Fit the ensemble to a bounded table as ``statistics.labelled_sample`` makes it.

    A forest of shallow trees proposes the rules; a logistic regression with
    an L1 penalty weighs them and leaves most at nothing.  If the sample has
    fewer than two labels, every document gets that label's odds (even odds
    for an empty sample).
    """
    names = list(RATIOS)
    sample = sample.persist()
    try:
        counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        if len(counts) < 2:
            return RuleEnsemble(sum(3.0 if label >= 0.5 else -3.0 for label in counts), {})
        even = F.when(F.col("label") >= 0.5, F.lit(1.0 / counts[1.0])).otherwise(F.lit(1.0 / counts[0.0]))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, weightCol="weight",
                                        featureSubsetStrategy="onethird")
        weighed = sample.withColumn("weight", even * min(counts.values()))
        rules = tree_rules(forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(weighed))
                           .toDebugString, names)
        if not rules:
            return RuleEnsemble(0.0, {})
        met = sample.select("label", F.array(*[_met(rule, F.col).cast("double") for rule in rules]).alias("met"))
        from pyspark.ml.functions import array_to_vector

        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
        model = lasso.fit(met.select("label", array_to_vector("met").alias("features")))
        weights = {rule: float(w) for rule, w in zip(rules, model.coefficients) if abs(w) > 1e-9}
        return RuleEnsemble(float(model.intercept), weights)
    finally:
        sample.unpersist()


def score(ensemble: RuleEnsemble, counts: str = "counts") -> Column:
    """Probability of label 1 as one column expression over a document's counts."""
    odds = F.lit(ensemble.intercept)
    for rule, weight in ensemble.weights.items():
        odds = odds + F.when(_met(rule, lambda name: ratio(name, counts)), F.lit(weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-odds))
