"""Tests for the interpolated n-gram language model against a Python reference implementation."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from wattledger.llm.language_model import fit_weights, score_texts
from wattledger.llm.word_blocks import BlockConfig

SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def extract_trigrams(text: str | None) -> list[tuple]:
    """Return the trigrams of ``text``, padded with start and end tokens."""
    tokens = [
        "start",
        "start",
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        "end",
    ]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceModel:
    def __init__(self, texts: list, weights: np.ndarray) -> None:
        ngrams = [
            trigram[offset:]
            for text in texts
            for trigram in extract_trigrams(text)
            for offset in range(3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.weights = weights
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def probability(self, trigram: tuple) -> float:
        ngrams = [
            trigram[-order:] for order in (1, 2, 3) if self.contexts[trigram[-order:-1]]
        ]
        bucket = self.contexts[ngrams[-1][:-1]].bit_length() if len(ngrams) > 1 else 0
        estimates = [
            1 / (len(self.vocabulary) + 1),
            *(self.counts[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams),
        ]
        return float(self.weights[len(ngrams), bucket, : len(estimates)] @ estimates)

    def scores(self, text: str | None) -> tuple:
        unigram_counts = [
            self.counts[trigram[-1:]] for trigram in extract_trigrams(text)
        ]
        total = self.contexts[()]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(self.vocabulary) + 1)))
            for count in unigram_counts
        )
        score = sum(
            math.log10(self.probability(trigram)) for trigram in extract_trigrams(text)
        )
        return (
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            total,
            base_score,
            score,
        )


def test_scores_match_reference_and_probabilities_sum_to_one(spark):
    proverb = "a stitch in time saves nine and haste makes waste"
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(f"{generate_text(seed % 50, 40)} {proverb}" for seed in range(60)),
    ]
    eval_texts = [
        None,
        proverb,
        " ".join(reversed(proverb.split())),
        "wholly unknown",
        generate_text(99, 50),
    ]
    rows = [*enumerate(train_texts), (0, None), *((None, text) for text in eval_texts)]
    docs = with_extra_columns(documents(spark, rows), "weight", "block", "score")
    scored, mixture = score_texts(
        docs, col("doc_id") >= 0, blocking=BlockConfig(max_fan_out=3)
    )
    scored = scored.collect()

    reference = ReferenceModel([*train_texts, None], mixture.weights)
    assert mixture.vocabulary == len(reference.vocabulary)
    assert_same_rows(
        [tuple(row[name] for name in SCORE_COLUMNS) for row in scored],
        [reference.scores(text) for _, text in rows],
    )
    assert_extra_columns_preserved(scored, "weight", "block")
    for context in [
        ("start", "start"),
        (b"stitch", b"in"),
        (b"new", b"ka"),
        (b"new", b"new"),
    ]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.vocabulary, "other"]
        ) == pytest.approx(1)

    rows_by_text = {row.text: row for row in scored}
    fluent_row = rows_by_text[eval_texts[1]]
    reversed_row = rows_by_text[eval_texts[2]]
    assert fluent_row.base_score == pytest.approx(reversed_row.base_score)
    assert fluent_row.score > fluent_row.base_score > reversed_row.score


def test_empty_training_set_gives_zero_log_probability(spark):
    scored, _ = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), lit(False), order=1
    )
    assert_same_rows(
        scored.select(*SCORE_COLUMNS), [(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)]
    )


def test_empty_input_returns_no_scores(spark):
    assert score_texts(documents(spark, []), lit(True), order=2)[0].collect() == []


def test_expectation_maximisation_recovers_known_weights():
    estimates = np.array(
        [[0.25, 0.7, 0.0], [0.25, 0.1, 0.9], [0.25, 0.1, 0.1], [0.25, 0.1, 0.0]]
    )
    expected_weights = np.array([0.2, 0.3, 0.5])
    weights = fit_weights(
        np.full(4, 2 * 64 + 5), estimates, estimates @ expected_weights * 1e6
    )
    assert weights[2, 5] == pytest.approx(expected_weights, abs=1e-3)
    assert (weights[2, 9] == weights[2, 5]).all()
    assert weights[1, 0].tolist() == [0.5, 0.5, 0.0]
