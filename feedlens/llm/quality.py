"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees fitted to labelled documents propose rules ("more than 30 % of
the letters are capitals and fewer than half the words are distinct"), a
logistic regression with an L1 penalty keeps the few that matter, and the
result is compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import stored

STATISTICS = ("words", "word_length", "distinct", "repeats", "capitals", "symbols", "exclamations", "bars", "digits", "lines")
_UPPER, _LETTERS, _DIGITS = np.arange(65, 91), np.r_[65:91, 97:123, 128:256], np.arange(48, 58)
_SYMBOLS = np.frombuffer(b"#$%&*@^~+=<>\\_{}[]/", np.uint8)


def _statistics(text: bytes | None) -> tuple[float, ...]:
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n = max(len(words), 1)
    letters = counts[_LETTERS].sum()
    return (
        math.log1p(len(words)),
        letters / n,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        counts[_UPPER].sum() / max(letters, 1),
        counts[_SYMBOLS].sum() / n,
        counts[33] / n,
        counts[124] / n,
        counts[_DIGITS].sum() / max(len(text), 1),
        counts[10] / n,
    )


def text_statistics(text: Column) -> Column:
    """A struct of the `STATISTICS` of a whole text; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_statistics(t) for t in texts], columns=list(STATISTICS), dtype="float64")

    # Not marked deterministic, so that the optimizer never evaluates it once per use.
    return measure.asNondeterministic()(text.cast("binary"))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each rule is a set of (statistic, is_above, threshold) that must all hold."""

    bias: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, statistics: str) -> Column:
        """Chance of label 1, from the struct column `statistics`, as a Spark expression."""
        total = F.lit(self.bias)
        for weight, rule in self.rules:
            total = total + F.when(rule_column(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def rule_column(rule: Iterable[tuple[str, bool, float]], statistics: str) -> Column:
    """A rule as a boolean column over the struct column `statistics`."""
    held = F.lit(True)
    for name, above, threshold in rule:
        value = F.col(f"{statistics}.{name}")
        held = held & ((value > threshold) if above else (value <= threshold))
    return held


def tree_rules(node, names: tuple[str, ...], path: tuple = ()) -> set[tuple[tuple[str, bool, float], ...]]:
    """The path to every node below `node` of a fitted tree, as a rule with its conditions in a fixed order."""
    found = {tuple(sorted(path))} if path else set()
    if node.subtreeDepth() > 0:
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        found |= tree_rules(node.leftChild(), names, (*path, (name, False, threshold)))
        found |= tree_rules(node.rightChild(), names, (*path, (name, True, threshold)))
    return found


def fit_rules(
    labelled: DataFrame, statistics: str = "statistics", label: str = "label", trees: int = 12, depth: int = 3,
    penalty: float = 0.001, max_rows: int = 1_000_000, seed: int = 11,
) -> RuleModel:
    """Fit a `RuleModel` on rows with a struct of statistics and a 0/1 label.

    Rows whose label is neither 0 nor 1 are left out. Beyond `max_rows` rows
    the fit uses a random share of about that many; it never sees fewer when
    there are fewer. With one class only, the model is that class's constant;
    with no rows it is 0.5.
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), statistics)
    n, ones = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleModel(0.0 if n == 0 else math.log((ones + 0.5) / (n - ones + 0.5)), ())
    if n > max_rows:
        labelled = labelled.sample(max_rows / n, seed=seed)
    features = array_to_vector(F.array(*[F.col(f"{statistics}.{s}") for s in STATISTICS])).alias("features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed)
    model = forest.fit(labelled.select("label", features))
    rules = sorted(set().union(*(tree_rules(t._java_obj.rootNode(), STATISTICS) for t in model.trees)))
    if not rules:
        return RuleModel(math.log(ones / (n - ones)), ())
    held = array_to_vector(F.array(*[rule_column(r, statistics).cast("double") for r in rules])).alias("features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(labelled.select("label", held))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), tuple((float(w), r) for w, r in zip(weights, rules, strict=True) if w))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", label: str = "quality") -> DataFrame:
    """Every document's id with `score`, the chance that its quality label is 1.

    `learn_from` is a condition on the id column that picks the labelled rows
    to learn from. Each row of `docs` gives one row; a null or empty text is
    scored by the statistics of an empty one. Only the text enters the score.
    """
    measured = stored(docs.select(id_column, text_statistics(F.col("text")).alias("statistics")), "text_statistics")
    model = fit_rules(_labelled(measured, labels, learn_from, id_column, label))
    return measured.select(id_column, model.score("statistics").alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, learn_from: Column, least: float = 0.7, id_column: str = "doc_id", label: str = "quality") -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose text scores at least `least`."""
    row = docs.select(F.struct("*").alias("row"), text_statistics(F.col("text")).alias("statistics"))
    measured = stored(docs.select(id_column, text_statistics(F.col("text")).alias("statistics")).where(learn_from), "text_statistics")
    model = fit_rules(_labelled(measured, labels, learn_from, id_column, label))
    return row.where(model.score("statistics") >= least).select("row.*")


def _labelled(measured: DataFrame, labels: DataFrame, learn_from: Column, id_column: str, label: str) -> DataFrame:
    known = labels.select(id_column, F.col(label).alias("label")).where(learn_from)
    return stored(measured.join(known, id_column).select("label", "statistics"), "labelled_statistics")
