"""Text quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

A random forest is trained on text statistics, and the decision path to each node becomes a conjunctive
rule. L1-regularised logistic regression selects and weights a subset of the rules. The model compiles
to a single Spark column expression, so scoring a corpus takes one scan and no shuffle.
"""

import json
import math
from dataclasses import asdict, dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from wattledger.llm.frames import (
    broadcast_if_small,
    make_temp_column_name,
    text_or_empty,
)
from wattledger.llm.rules import (
    Condition,
    Rule,
    fit_logistic_lasso,
    generate_tree_rules,
)
from wattledger.llm.runtime import Workspace
from wattledger.llm.text_statistics import STATISTICS, text_statistics


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a rule ensemble.

    Attributes:
        max_examples: Maximum number of labelled documents to train on. Larger inputs are sampled using ``seed``.
        trees: Number of trees to extract rules from.
        depth: Maximum number of conditions per rule.
        penalty: L1 regularisation strength. Higher values select fewer rules.
        max_passes: Maximum number of solver passes. Fitting raises if the lasso has not converged by then.
        seed: Random seed for sampling and tree construction.
    """

    max_examples: int = 20_000
    trees: int = 40
    depth: int = 4
    penalty: float = 2e-4
    max_passes: int = 2000
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()
    weights: tuple[float, ...] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the text is of good quality.

        The score depends only on the full text, so identical texts get identical scores. Null and
        empty texts are scored with all statistics set to 0.
        """
        stats_col = make_temp_column_name()
        stats_df = docs.withColumn(
            stats_col, text_statistics(docs.sparkSession, text_or_empty())
        )
        return stats_df.withColumn("score", expr(self.sql(f"{stats_col}."))).drop(
            stats_col
        )

    def sql(self, prefix: str = "") -> str:
        """Return the score as a Spark SQL expression over ``prefix + statistic`` columns, one rule per line."""
        predicates = (
            " AND ".join(condition.sql(prefix) for condition in rule)
            for rule in self.rules
        )
        terms = "".join(
            f"\n  + IF({predicate}, {weight!r}D, 0D)"
            for predicate, weight in zip(predicates, self.weights, strict=True)
        )
        return f"1 / (1 + exp(-({self.intercept!r}D{terms})))"

    def to_json(self) -> str:
        """Serialise the model to JSON for reuse on other corpora."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "RuleEnsemble":
        """Deserialise a model from the output of :meth:`to_json`."""
        payload = json.loads(json_str)
        rules = tuple(
            tuple(Condition(**condition) for condition in rule)
            for rule in payload["rules"]
        )
        return cls(payload["intercept"], rules, tuple(payload["weights"]))


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> RuleEnsemble:
    """Fit a rule ensemble on ``docs`` using ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Null ids and labels other than 0 or 1 are ignored. Conflicting labels resolve to bad, and duplicate
    rows count once. If either class is missing or no useful split is found, the model has no rules
    and predicts the smoothed positive rate for every text (0.5 for an empty training set).
    """
    with Workspace(docs.sparkSession) as workspace:
        examples = _sample_training_examples(docs, labels, config, workspace).toArrow()
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    is_positive = examples["label"].to_numpy() == 1
    rng = np.random.default_rng(config.seed)
    unique_rules = {
        rule
        for _ in range(config.trees)
        for rule in generate_tree_rules(features, is_positive, config.depth, rng)
    }
    rules = sorted(unique_rules, key=lambda rule: (len(rule), rule))
    if not rules:
        return RuleEnsemble(
            math.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
        )
    rule_matrix = np.array(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ]
    )
    intercept, *weights = fit_logistic_lasso(
        rule_matrix, is_positive, config.penalty, config.max_passes
    ).tolist()
    return RuleEnsemble(
        intercept, tuple(compress(rules, weights)), tuple(compress(weights, weights))
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig, workspace: Workspace
) -> DataFrame:
    """Return statistics and labels for the training sample, ordered independently of the input partitioning."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = workspace.keep(
        matched_labels.orderBy(xxhash64(lit(config.seed), "doc_id")).limit(
            config.max_examples
        )
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    stats_df = labelled_docs.select(
        "doc_id",
        "label",
        text_statistics(docs.sparkSession, col("text")).alias("measured"),
    )
    examples = stats_df.select("doc_id", "label", "measured.*").distinct()
    return examples.orderBy(*examples.columns).limit(config.max_examples)
