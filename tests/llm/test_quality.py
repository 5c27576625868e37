"""Tests for the rule ensemble. Low-quality examples are generated by deliberately corrupting text."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from wattledger.errors import ConvergenceError
from wattledger.llm.frames import text_or_empty
from wattledger.llm.quality import RuleEnsemble, TrainingConfig, fit_rule_ensemble
from wattledger.llm.rules import fit_logistic_lasso
from wattledger.llm.text_statistics import STATISTICS, text_statistics

TEXT_CORRUPTIONS = (
    lambda words: "### ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(10)),
    lambda words: " ".join(words).upper(),
)


def make_labelled_text(doc_id: int) -> tuple[str, int]:
    text = generate_text(doc_id, 60 + doc_id % 90)
    return (text, 1) if doc_id % 4 else (TEXT_CORRUPTIONS[doc_id % 3](text.split()), 0)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark) -> RuleEnsemble:
    rows = [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(400)]
    label_rows = [(doc_id, make_labelled_text(doc_id)[1]) for doc_id in range(400)]
    docs = with_extra_columns(
        documents(spark, [*rows, rows[1], (None, "no id"), (900, None)]),
        "label",
        "word_count",
    )
    edge_cases = [label_rows[1], (1, None), (2, 7), (None, 1), (900, 0), (901, 1)]
    return fit_rule_ensemble(
        docs,
        labels(spark, label_rows + edge_cases),
        TrainingConfig(max_examples=350, trees=15),
    )


def test_classifies_held_out_texts(model, spark):
    held_out = [make_labelled_text(doc_id) for doc_id in range(1000, 1300)]
    scored = model.score(
        spark.createDataFrame(held_out, "text string, label int")
    ).collect()
    assert sum((row.score >= 0.7) == row.label for row in scored) >= 0.98 * len(
        held_out
    )
    assert any(len(rule) > 1 for rule in model.rules) and all(model.weights)


def test_compiled_expression_matches_serialized_model_on_edge_cases(model, spark):
    docs = with_extra_columns(
        documents(
            spark,
            ((None, text) for text in [*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
        ),
        "score",
        "label",
    )
    stats_df = docs.withColumn("measured", text_statistics(spark, text_or_empty()))
    rows = RuleEnsemble.from_json(model.to_json()).score(stats_df).collect()
    for row in rows:
        matches = [
            all((row.measured[c.statistic] > c.threshold) == c.above for c in rule)
            for rule in model.rules
        ]
        logit = model.intercept + sum(
            weight
            for weight, matched in zip(model.weights, matches, strict=True)
            if matched
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
    assert set(rows[0].measured) == set(rows[1].measured) == {0.0}
    assert_extra_columns_preserved(rows, "label")
    assert model.score(docs.limit(0)).collect() == []


def test_lasso_shrinks_predictive_rule_and_drops_uninformative_rule():
    examples = np.arange(200)
    matches = np.array([examples < 100, examples % 2 == 0])
    targets = (examples < 90) | (examples >= 180)
    intercept, signal_weight, noise_weight = fit_logistic_lasso(
        matches, targets, penalty=0.01, max_passes=100
    )
    # Each half's positive rate (0.9 and 0.2) shrinks towards the other by penalty / sample fraction = 0.02.
    assert 1 / (1 + np.exp([-intercept - signal_weight, -intercept])) == pytest.approx(
        [0.88, 0.22], abs=1e-3
    )
    assert noise_weight == 0
    with pytest.raises(ConvergenceError):
        fit_logistic_lasso(matches, targets, penalty=0.01, max_passes=1)


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(
        spark, [(1, "go go"), (2, "go go Go.\n\n#1 ok,\n#1 ok,")]
    ).coalesce(1)
    stats = docs.select(text_statistics(spark, col("text"))).collect()[1][0]
    byte_stats = [count / 24 for count in (1, 2, 2, 1, 2, 7)]
    word_stats = [7, 17 / 7, 1, 0, 1 / 7, 2 / 7, math.log(5) / math.log(8)]
    line_stats = [7, 1 / 3, 1 / 3]
    assert stats.asDict() == pytest.approx(
        dict(zip(STATISTICS, byte_stats + word_stats + line_stats, strict=True))
    )


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0), (3, 1), (3, 0)], 0.4)],
)
def test_score_falls_back_to_class_prior_without_informative_features(
    known, score, spark
):
    docs = documents(spark, [(1, "same"), (2, "same"), (3, "same")])
    fitted = fit_rule_ensemble(docs, labels(spark, known))
    assert not fitted.rules and 1 / (1 + math.exp(-fitted.intercept)) == pytest.approx(
        score
    )
