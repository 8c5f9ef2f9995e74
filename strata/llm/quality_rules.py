"""A quality classifier made of a few weighted rules over statistics of the text.

Small trees propose rules: every path from a root is a conjunction of
conditions. A logistic regression with an L1 penalty keeps those that matter,
and the result is one Spark column expression over the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.labelled import labelled_sample

#: Labelled documents to fit on, at most.
SAMPLE = 20_000
CONDITION = re.compile(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)")

#: (number of the statistic, whether it must be above the bound, bound)
Condition = tuple[int, bool, float]


def text_statistics(text: Column) -> list[Column]:
    """Length, word length, and the shares of symbols, capitals, digits, line ends and different words."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    words = F.split(text, " ")
    n_words = F.size(words).cast("double")
    # What is left without a kind of character tells how many there are.
    shares = [(F.length(text) - F.length(F.regexp_replace(text, kind, ""))) / n for kind in (r"[^\p{L}\p{N}\s.,]", r"\p{Lu}", r"\p{N}", r"\n")]
    return [F.log(n), n / n_words, *shares, F.size(F.array_distinct(words)) / n_words]


@dataclass
class RuleEnsemble:
    """Weighted conjunctions of conditions on the statistics of a text."""

    rules: list[tuple[tuple[Condition, ...], float]]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Chance of label 1 given an array of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(statistics, rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def text_score(self, text: Column) -> Column:
        """Chance of label 1 given a text; null counts as empty.

        The statistics are bound once, so that no filter or projection that
        Spark moves computes them again for each rule.
        """
        return F.transform(F.array(F.array(*text_statistics(text))), self.score)[0]


def _holds(statistics: Column, rule: tuple[Condition, ...]) -> Column:
    held = F.lit(True)
    for number, above, bound in rule:
        held = held & ((statistics[number] > bound) if above else (statistics[number] <= bound))
    return held


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Every path of a tree, given Spark's text of it, with the tightest bounds and conditions in order."""
    found = [m for m in map(CONDITION.match, description.splitlines()) if m]
    path: list[Condition] = []
    rules = set()
    for match in found:
        margin, _, number, sign, bound = match.groups()
        depth = len(margin) - len(found[0][1])
        path[depth:] = [(int(number), sign == ">", float(bound))]
        tight: dict[tuple[int, bool], float] = {}
        for n, above, b in path:
            tight[n, above] = (max if above else min)(b, tight.get((n, above), b))
        rules.add(tuple(sorted((n, above, b) for (n, above), b in tight.items())))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> RuleEnsemble:
    """Learn rules from up to ``most`` labelled documents.

    Without both labels in the sample there are no rules, and every text gets
    the only label's value, or 0.5 if there is none.
    """
    sample = labelled_sample(docs, labels, label, most).select(F.array(*text_statistics(F.col("text"))).alias("statistics"), F.col("label").cast("double").alias("label"))
    sample = written(sample.coalesce(8), "quality-sample")
    seen = [r["label"] for r in sample.select("label").distinct().limit(3).collect()]
    if len(seen) < 2:
        return RuleEnsemble([], {0.0: -20.0, 1.0: 20.0}.get(seen[0], 0.0) if seen else 0.0)
    forest = RandomForestClassifier(numTrees=12, maxDepth=3, featureSubsetStrategy="4", seed=7).fit(sample.select(array_to_vector("statistics").alias("features"), "label"))
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    facts = sample.select(array_to_vector(F.array(*(_holds(F.col("statistics"), r).cast("double") for r in rules))).alias("features"), "label")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.002, maxIter=40, standardization=False).fit(written(facts, "quality-rules"))
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble([(r, w) for r, w in zip(rules, weights) if abs(w) > 1e-6], float(lasso.intercept))


def with_quality(docs: DataFrame, rules: RuleEnsemble, name: str = "score") -> DataFrame:
    """Add the score of every whole text; a null text scores as an empty one. A column called ``name`` is replaced."""
    return docs.withColumn(name, rules.text_score(F.col("text")))
