"""Tests for hierarchical token budgets and document sampling, using hand-computed budgets."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import array, explode, lit, xxhash64

from tests.llm.corpus import assert_extra_columns_preserved, with_extra_columns
from wattledger.llm.mixing import MixtureLevel, plan_mixture

DOCS_SCHEMA = "doc_id long, domain string, lang string, source string, n_tokens long"


def test_reallocates_shortfall_to_siblings_first_and_samples_in_seeded_order(spark):
    available_tokens = {
        ("web", "en", "small"): 100,
        ("web", "en", "large"): 9000,
        ("web", "de", "large"): 700,
        ("web", None, None): 9000,
        ("books", "en", "only"): 200,
        ("books", "de", "only"): 300,
        ("spam", "en", "large"): 500,
    }
    token_counts = [
        (*path, count)
        for path, total in available_tokens.items()
        for count in [3, 7] * (total // 10)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(token_counts)]
    docs = with_extra_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "path", "epochs", "cutoff", "epoch"
    )
    levels = [
        MixtureLevel("domain", {"spam": 0}),
        MixtureLevel("lang", {"en": 9, "web/en": 2}),
        MixtureLevel("source"),
    ]
    mixture = plan_mixture(docs, levels, budget=5000, max_epochs=2, seed=3)

    # Books can fill only 1,000 of their 2,500-token budget, so web gets 4,000, split 2:1:1. The small source
    # can fill only 200 of its 1,000, and the entire shortfall is reallocated within English.
    budgets = {tuple(row.path): row.budget for row in mixture.leaves.collect()}
    assert budgets == dict(
        zip(available_tokens, (200, 1800, 1000, 1000, 400, 600, 0), strict=True)
    )

    epoch = explode(array(lit(0), lit(1)))
    ordered = docs.withColumn("epoch", epoch).orderBy(
        "epoch", xxhash64(lit(3), "epoch", "doc_id")
    )
    expected, used_tokens = [], defaultdict(int)
    for row in ordered.collect():
        if used_tokens[row[1:4]] < budgets[row[1:4]]:
            used_tokens[row[1:4]] += row.n_tokens
            expected.append((row.doc_id, row.epoch))
    sampled = mixture.draw(docs.repartition(3)).collect()
    assert sorted((row.doc_id, row.epoch) for row in sampled) == sorted(expected)
    assert_extra_columns_preserved(sampled, "path", "epochs", "cutoff")


def test_excess_budget_samples_all_rows_from_leaves_with_tokens(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "a", -4),
        (3, "b", 0),
        (4, None, 10**12),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    sampled = plan_mixture(docs, [MixtureLevel("source")], share=3.0).draw(docs)
    assert sorted(row.doc_id or 0 for row in sampled.collect()) == [0, 1, 1, 2, 4]


def test_empty_input_returns_empty_mixture(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert plan_mixture(docs, [MixtureLevel("lang")]).draw(docs).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
