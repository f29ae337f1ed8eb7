"""Quality rules: learned decision lists."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.llm.statistics import RATIOS, ratio

#: Thresholds tried for each statistic: its quantiles among the examples left.
QUANTILES = 64


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.name] > self.threshold if self.above else values[self.name] <= self.threshold

    def column(self, counts: str) -> Column:
        value = ratio(self.name, counts)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition that gains most information until only bad examples
    are covered."""
    rule: Rule = ()
    held = np.ones(len(bad), bool)
    while len(rule) < most and (~bad[held]).any() and bad[held].any():
        p, n = bad[held].sum(), held.sum()
        best = (0.0, None)
        for name in values:
            x, y = values[name][held], bad[held]
            for threshold in np.unique(np.quantile(x, np.linspace(0, 1, QUANTILES + 1), method="lower")):
                over = x > threshold
                for above, inside in ((True, over), (False, ~over)):
                    hits = y[inside].sum()
                    if hits and inside.sum() < n:
                        gain = hits * (np.log2(hits / inside.sum()) - np.log2(p / n))
                        if gain > best[0]:
                            best = (gain, Condition(name, above, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        held &= best[1].holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The beginning of the rule that does best on examples it wasn't grown on."""
    def worth(k: int) -> float:
        held = _covered(rule[:k], values, len(bad))
        hits = bad[held].sum()
        return (2 * hits - held.sum()) / max(held.sum(), 1)

    return rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule


def learn_rules(sample: DataFrame, *, most_rules: int = 12, most_conditions: int = 4,
                precision: float = 0.9) -> list[Rule]:
    """Learn an ordered list of rules that pick out documents of label 0.

    ``sample`` is a bounded table as ``statistics.labelled_sample`` makes it.
    Sequential covering: two thirds of the examples grow a rule and a third
    prunes it; what it covers is taken away before the next one.  Learning
    stops when a rule is right for less than ``precision`` of what it covers
    in that third.  Without examples of both labels there are no rules.
    """
    rows = sample.orderBy("doc_id").toPandas()
    values = {name: rows[name].to_numpy(float) for name in RATIOS}
    bad = rows["label"].to_numpy(float) < 0.5
    growing = np.arange(len(bad)) % 3 != 0
    rules: list[Rule] = []
    while len(rules) < most_rules and bad[growing].any() and not bad[growing].all():
        pick = lambda part: ({k: v[part] for k, v in values.items()}, bad[part])
        rule = _prune(_grow(*pick(growing), most_conditions), *pick(~growing))
        held = _covered(rule, values, len(bad))
        tested = held & ~growing
        if not rule or not tested.any() or bad[tested].mean() < precision:
            break
        rules.append(rule)
        values, bad, growing = {k: v[~held] for k, v in values.items()}, bad[~held], growing[~held]
    return rules


def first_rule(rules: list[Rule], counts: str = "counts") -> Column:
    """The number (from 1) of the first rule that a document meets, or 0: one
    conditional expression over its counts, in the order of the rules."""
    number = F.lit(0)
    for i in range(len(rules), 0, -1):
        holds = F.lit(True)
        for condition in rules[i - 1]:
            holds = holds & condition.column(counts)
        number = F.when(holds, F.lit(i)).otherwise(number)
    return number
