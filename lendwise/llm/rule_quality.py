"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees propose rules: every path from a root is a conjunction of thresholds
on the statistics. A logistic regression with an absolute-value penalty weighs the
rules and drops most. What remains is compiled into one column expression, so scoring
is a plain projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.labelled import labelled_sample

#: Labelled documents that a model is fitted to, at most.
FIT_ROWS = 10_000
TREES = 12
DEPTH = 3
PENALTY = 0.002

STATISTICS = ("words", "word_length", "distinct_words", "capitals", "symbols", "digits", "short_words",
              "line_words")

#: (statistic, threshold, whether the value lies above it)
Condition = tuple[str, float, bool]


def _bound(value: F.Column, use) -> F.Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def statistics(text: str = "text") -> F.Column:
    """Struct of a text's statistics; all are 0 for an empty or null text."""
    body = F.coalesce(F.col(text), F.lit(""))
    counts = F.struct(
        F.greatest(F.length(body), F.lit(1)).alias("chars"),
        F.filter(F.split(body, r"\s+"), lambda w: w != "").alias("tokens"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count(body, F.lit(r"[^\p{L}\p{N}\s]")).alias("symbols"),
        F.regexp_count(body, F.lit(r"[0-9]")).alias("digits"),
        F.regexp_count(body, F.lit("\n")).alias("breaks"))

    def shares(c: F.Column) -> F.Column:
        words = F.size(c.tokens)
        some = F.greatest(words, F.lit(1))
        values = {"words": words, "word_length": F.when(words > 0, c.chars / some).otherwise(0),
                  "distinct_words": F.size(F.array_distinct(c.tokens)) / some,
                  "capitals": c.capitals / c.chars, "symbols": c.symbols / c.chars, "digits": c.digits / c.chars,
                  "short_words": F.size(F.filter(c.tokens, lambda w: F.length(w) <= 3)) / some,
                  "line_words": words / (c.breaks + 1)}
        return F.struct(*[values[name].cast("double").alias(name) for name in STATISTICS])

    return _bound(counts, shares)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of intercept and weights of rules met."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...] = ()

    def score(self, stats: F.Column) -> F.Column:
        """The score that a struct of statistics gets."""
        def weigh(s: F.Column) -> F.Column:
            total = reduce(lambda sum_, rule: sum_ + F.when(_met(rule[1], s), rule[0]).otherwise(0.0),
                           self.rules, F.lit(float(self.intercept)))
            return 1 / (1 + F.exp(-total))

        return _bound(stats, weigh)


def _met(conditions: tuple[Condition, ...], stats: F.Column) -> F.Column:
    return reduce(lambda a, b: a & b, [stats[name] > at if above else stats[name] <= at
                                       for name, at, above in conditions])


def _paths(node, above: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """Conditions that lead to each node below a tree's root."""
    if node.numDescendants() == 0:
        return []
    split = node.split()
    name, found = STATISTICS[split.featureIndex()], []
    for child, side in ((node.leftChild(), False), (node.rightChild(), True)):
        path = (*above, (name, split.threshold(), side))
        found += [path, *_paths(child, path)]
    return found


def fit_rules(documents: DataFrame, labels: DataFrame, label: str = "quality",
              max_rows: int = FIT_ROWS) -> RuleModel:
    """Fit to at most ``max_rows`` labelled documents, held-out ones excluded.

    Without examples of both classes the model has no rules and gives the share of
    positive labels, counted with one more of each.
    """
    sample = (labelled_sample(documents, labels, label, max_rows)
              .select("label", statistics().alias("stats")).select("label", "stats.*"))
    sample = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample).persist()
    try:
        counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
        ones, zeros = counts.get(1, 0), counts.get(0, 0)
        if not ones or not zeros:
            return RuleModel(math.log((ones + 1) / (zeros + 1)))
        trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5,
                                       featureSubsetStrategy="onethird", seed=5).fit(sample)
        paths = sorted({path for tree in trees.trees for path in _paths(tree._call_java("rootNode"))})
        if not paths:
            return RuleModel(math.log((ones + 1) / (zeros + 1)))
        rows = sample.select(F.struct(*STATISTICS).alias("stats"), "label").select(
            "label", array_to_vector(F.array(*[_met(p, F.col("stats")).cast("double") for p in paths]))
            .alias("features"))
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                                    maxIter=60).fit(rows)
        weights = fitted.coefficients.toArray().tolist()
        return RuleModel(fitted.intercept, tuple((w, p) for w, p in zip(weights, paths) if w))
    finally:
        sample.unpersist()


def quality_score(model: RuleModel, text: str = "text") -> F.Column:
    """Score of a text column, from 0 to 1; a null text counts as empty."""
    return model.score(statistics(text))
