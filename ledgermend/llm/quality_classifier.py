"""Quality classifier made of short readable rules with sparse weights.

A small random forest is grown on text statistics of labelled documents. Every path from a root to a
node is a conjunctive rule such as ``symbol_share > 0.04 AND log_words <= 6.1``. A logistic regression
with an L1 penalty then gives most rules weight zero, and the few that stay are compiled into one
Spark column expression, so scoring runs inside the query plan with no model to load.

Defined results: a null text counts as empty; repeated rows are scored alike; an empty table gives an
empty table; columns of the input that share a name with a statistic are left untouched. Without labels
of both classes the score of every document is the smoothed share of label 1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.llm.labels import quality_labels, remainder
from ledgermend.llm.storage import checkpointed, free_name
from ledgermend.llm.text_statistics import RATIO_NAMES, ratio_column

ACCEPT_SCORE = 0.7
HELD_OUT_FOLD = (4, 2)  # divisor and remainder of the fold that is never learned from

Condition = tuple[str, bool, float]  # statistic, whether it must be above, threshold


@dataclass
class RuleEnsemble:
    """Weighted conjunctive rules over the statistics of a text."""

    intercept: float
    rules: list[tuple[Condition, ...]] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)

    def score(self, statistics: Column) -> Column:
        """Probability of label 1, between 0 and 1."""
        margin = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            margin = margin + F.when(_holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        order = sorted(range(len(self.rules)), key=lambda i: -abs(self.weights[i]))
        return [
            f"{self.weights[i]:+.3f} if "
            + " and ".join(f"{name} {'>' if above else '<='} {limit:.4g}" for name, above, limit in self.rules[i])
            for i in order
        ]


def _holds(rule: tuple[Condition, ...], statistics: Column) -> Column:
    result = None
    for name, above, limit in rule:
        test = statistics[name] > limit if above else statistics[name] <= limit
        result = test if result is None else result & test
    return result


def _paths(node, path: tuple[Condition, ...], found: set) -> None:
    """Collect the path to each node below ``node``, keeping only the tightest bound per side."""
    if node.getClass().getSimpleName() != "InternalNode":
        return
    split = node.split()
    name, limit = RATIO_NAMES[split.featureIndex()], float(split.threshold())
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        bounds = {(n, a): t for n, a, t in path}
        bounds[(name, above)] = limit  # a later split on the same side is always the tighter one
        below = tuple(sorted((n, a, t) for (n, a), t in bounds.items()))
        found.add(below)
        _paths(child, below, found)


def fit_rule_ensemble(examples: DataFrame, trees: int = 10, depth: int = 3, penalty: float = 0.002,
                      seed: int = 17) -> RuleEnsemble:
    """Learn from ``examples`` with a struct ``statistics`` and an integer ``label`` (0 or 1)."""
    counts = examples.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("good")).first()
    share = (counts["good"] + 0.5) / (counts["n"] + 1.0)
    constant = RuleEnsemble(float(_logit(share)))
    if counts["good"] in (0, counts["n"]):
        return constant
    numbers = array_to_vector(F.array(*[F.col("statistics")[name] for name in RATIO_NAMES]))
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7,
        featureSubsetStrategy="onethird",
    ).fit(examples.select(numbers.alias("features"), F.col("label").cast("double").alias("label")))
    found: set = set()
    for tree in forest.trees:
        _paths(tree._call_java("rootNode"), (), found)
    rules = sorted(found)
    if not rules:
        return constant
    hits = F.array(*[F.when(_holds(rule, F.col("statistics")), 1.0).otherwise(0.0) for rule in rules])
    lasso = LogisticRegression(
        featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60,
        standardization=False,
    ).fit(examples.select(array_to_vector(hits).alias("features"), F.col("label").cast("double").alias("label")))
    kept = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if abs(w) > 1e-6]
    return RuleEnsemble(float(lasso.intercept), [r for r, _ in kept], [w for _, w in kept])


def _logit(share: float) -> float:
    import math

    return math.log(share / (1.0 - share))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every document, written once because learning reads it many times."""
    return checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                    ratio_column(F.col("text").cast("string")).alias("statistics")))


def learn(statistics: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit on the labelled documents outside the held-out fold."""
    divisor, held_out = HELD_OUT_FOLD
    known = quality_labels(labels).where(remainder(F.col("doc_id"), divisor) != held_out)
    return fit_rule_ensemble(checkpointed(statistics.join(known, "doc_id").select("statistics", "label")))


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted`` (1 from ``ACCEPT_SCORE`` on)."""
    statistics = measured(spark.read.parquet(f"{source}/documents.parquet"))
    model = learn(statistics, spark.read.parquet(f"{source}/labels.parquet"))
    divisor, held_out = HELD_OUT_FOLD
    scored = statistics.select(
        "doc_id",
        (remainder(F.col("doc_id"), divisor) == held_out).alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def keep_accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a classifier learned from ``labels`` accepts, with all their columns."""
    model = learn(measured(docs), labels)
    name = free_name(docs, "statistics")
    scored = docs.withColumn(name, ratio_column(F.col("text").cast("string")))
    return scored.where(model.score(F.col(name)) >= ACCEPT_SCORE).drop(name)
