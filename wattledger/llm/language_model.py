"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate of
each order. The mixture weights are bucketed by the length and frequency of the longest context seen in
training. To learn them, each block of training texts is held out from the counts in turn and predicted
from the remaining blocks, and expectation-maximisation fits the weights to all held-out tokens.
Every n-gram of every training text is counted, without pruning.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattledger.llm.arrays import bit_lengths, reduce_rows
from wattledger.llm.frames import left_join_as_struct, make_temp_column_name, text_key
from wattledger.llm.runtime import Workspace, materialize_result
from wattledger.llm.word_blocks import (
    DEFAULT_BLOCK_CONFIG,
    Block,
    BlockConfig,
    WordBlocks,
)
from wattledger.llm.words import SEQUENCE_MULTIPLIER, compute_fingerprints

MAX_ORDER = 4
BASE_PSEUDO_COUNT = 0.1

# Number of power-of-two buckets, used for both context counts and probability estimates.
_LOG2_BUCKETS = 64
_CONVERGENCE_TOLERANCE = 1e-6

# Words never contain spaces, so these sentinels cannot match a word. _ANY_TOKEN tracks the total token count.
_START, _END, _ANY_TOKEN = compute_fingerprints(
    pa.array(["text start", "text end", "any token"])
)[:, 0]

_SCORES_SCHEMA = "text_key binary, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Interpolation:
    """Fitted parameters of the interpolation mixture.

    Attributes:
        vocabulary: The number of distinct training tokens. The model adds one entry for out-of-vocabulary tokens.
        weights: Indexed by the highest usable order, by the bit length of its context's count, and
            by the component: 0 is the uniform distribution and ``n`` the estimate of order ``n``.
    """

    vocabulary: int
    weights: np.ndarray


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    blocking: BlockConfig = DEFAULT_BLOCK_CONFIG,
) -> tuple[DataFrame, Interpolation]:
    """Train a model on the rows where ``train`` is true, and score the full text of every row.

    Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended, so a null or
    empty text consists of the end token alone. Duplicate training rows all count, and identical texts
    get the same score. With no training rows every token has probability 1, and empty input gives an
    empty result. To score one corpus against another, pass their union.

    Returns ``docs`` and the fitted mixture, with these columns added to ``docs``:

        n_tokens, n_known: The text's total and in-vocabulary token counts.
        train_tokens: The number of training tokens.
        base_score: The text's log10 probability under a unigram model with additive smoothing.
        score: The text's log10 probability under the interpolated model.
        perplexity: The per-token perplexity derived from ``score``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    with Workspace(docs.sparkSession) as workspace:
        blocks = WordBlocks(docs, when(train, 1).otherwise(0), workspace, blocking)
        # Count the highest order first: it needs the most space, and no other totals are stored yet.
        totals = [
            blocks.totals(partial(_count_ngrams, order=n)) for n in range(order, 0, -1)
        ][::-1]
        mixture = _fit_interpolation(blocks, totals, workspace)
        scores = materialize_result(
            blocks.apply(partial(_score_block, mixture=mixture), totals, _SCORES_SCHEMA)
        )

    scores_col = make_temp_column_name()
    columns = {name: col(scores_col)[name] for name in scores.columns[1:]}
    columns["perplexity"] = F.pow(10.0, -columns["score"] / columns["n_tokens"])
    return (
        left_join_as_struct(docs, scores, {"text_key": text_key()}, scores_col)
        .withColumns(columns)
        .drop(scores_col),
        mixture,
    )


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit :attr:`Interpolation.weights` by running expectation-maximisation to convergence.

    Each row of ``estimates`` holds the component probabilities for ``token_counts`` held-out tokens in a
    bucket. Each usable component gets a pseudo-count of one, which keeps its weight positive. An empty
    bucket inherits the weights of the next lower-frequency bucket.
    """
    num_components = estimates.shape[1]
    usable_mask = np.repeat(np.tri(num_components), _LOG2_BUCKETS, axis=0)
    weights = usable_mask / usable_mask.sum(axis=1, keepdims=True)
    max_change = math.inf
    while max_change > _CONVERGENCE_TOLERANCE:
        responsibilities = weights[buckets] * estimates
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        expected_counts = usable_mask + np.column_stack(
            [
                np.bincount(buckets, resp, len(usable_mask))
                for resp in responsibilities.T
            ]
        )
        new_weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        weights, max_change = new_weights, np.abs(new_weights - weights).max()
    bucket_ids = np.arange(len(usable_mask))
    is_fitted = np.isin(bucket_ids, buckets) | (bucket_ids % _LOG2_BUCKETS == 0)
    return weights[np.maximum.accumulate(bucket_ids * is_fitted)].reshape(
        num_components, _LOG2_BUCKETS, num_components
    )


def _fit_interpolation(
    blocks: WordBlocks, totals: list[DataFrame], workspace: Workspace
) -> Interpolation:
    """Fit the mixture on held-out tokens aggregated into bins of similar estimates.

    The number of bins depends only on the logarithm of the corpus size.
    """
    order_cols = [f"order_{n}" for n in range(1, len(totals) + 1)]
    sum_cols = ["tokens", "types", *order_cols]
    schema = ", ".join(["cell long", *(f"{name} double" for name in sum_cols)])
    by_bin = blocks.apply(_compute_held_out_bins, totals, schema).groupBy("cell")
    bins = (
        workspace.keep(by_bin.agg(*(F.sum(name).alias(name) for name in sum_cols)))
        .toArrow()
        .sort_by("cell")
    )
    vocab_size = round(math.fsum(bins["types"].to_numpy()))
    token_counts = bins["tokens"].to_numpy()
    estimates = [
        np.full(len(bins), 1 / (vocab_size + 1)),
        *(bins[name].to_numpy() / token_counts for name in order_cols),
    ]
    buckets = bins["cell"].to_numpy() // _LOG2_BUCKETS ** len(order_cols)
    return Interpolation(
        vocab_size, fit_weights(buckets, np.column_stack(estimates), token_counts)
    )


class _BlockTokens:
    """A block's words with an end token after each text, and the number of training copies of each token."""

    def __init__(self, block: Block) -> None:
        self.hashes = np.insert(block.words, block.offsets[1:], _END)
        self.offsets = block.offsets + np.arange(len(block.offsets))
        self.copies = np.repeat(block.texts["weight"].to_numpy(), np.diff(self.offsets))

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct n-grams, their training counts, and the index of the one ending at each token.

        For unigrams, an extra entry is appended for the total token count.
        """
        keys, copies = self.hashes, self.copies
        for _ in range(order - 1):
            keys = self.preceding(keys, _START) * SEQUENCE_MULTIPLIER + self.hashes
        if order == 1:
            keys = np.append(keys, _ANY_TOKEN)
            copies = np.append(copies, copies.sum())
        distinct, indices = np.unique(keys, return_inverse=True)
        return distinct, np.bincount(indices, copies), indices

    def preceding(self, values: np.ndarray, fill_value: np.generic) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def estimates(
        self, counts: list[np.ndarray]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute each token's bucket and per-order estimates from the counts of the n-grams ending at it."""
        lower_order_counts = counts[0][:-1]
        total_tokens = counts[0][-1]
        total_texts = lower_order_counts[-1]
        buckets = np.full(len(lower_order_counts), _LOG2_BUCKETS if total_tokens else 0)
        estimates = [lower_order_counts / max(total_tokens, 1)]
        for order, ngram_counts in enumerate(counts[1:], start=2):
            # Every word is followed by a token, so a context's count equals its count as a lower-order n-gram.
            context_counts = self.preceding(lower_order_counts, total_texts)
            buckets = np.where(
                context_counts > 0,
                order * _LOG2_BUCKETS + bit_lengths(context_counts),
                buckets,
            )
            estimates.append(ngram_counts / np.maximum(context_counts, 1))
            lower_order_counts = ngram_counts
        return buckets, estimates


def _count_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    return _BlockTokens(block).ngrams(order)[:2]


def _compute_held_out_bins(block: Block, totals: list[np.ndarray]) -> pa.Table:
    """Predict the block's distinct training texts from all other blocks' counts, and sum the estimates by bin."""
    tokens = _BlockTokens(block)
    other_block_counts = []
    for order, total in enumerate(totals, start=1):
        _, block_counts, indices = tokens.ngrams(order)
        other_block_counts.append((total - block_counts)[indices])
        if order == 1:
            # The fractions for each distinct token sum to 1, so the overall sum is the vocabulary size.
            type_fractions = tokens.copies / np.maximum(total[indices[:-1]], 1)
    bin_ids, estimates = tokens.estimates(other_block_counts)
    for estimate in estimates:
        bin_ids = bin_ids * _LOG2_BUCKETS + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    is_training = tokens.copies > 0
    distinct, indices = np.unique(bin_ids[is_training], return_inverse=True)
    columns = {
        "tokens": is_training,
        "types": type_fractions,
        **{f"order_{n}": probs for n, probs in enumerate(estimates, start=1)},
    }
    sums = {
        name: np.bincount(indices, values[is_training]).astype(float)
        for name, values in columns.items()
    }
    return pa.table({"cell": distinct, **sums})


def _score_block(
    block: Block, totals: list[np.ndarray], mixture: Interpolation
) -> pa.Table:
    tokens = _BlockTokens(block)
    counts = [
        total[tokens.ngrams(order)[2]] for order, total in enumerate(totals, start=1)
    ]
    buckets, estimates = tokens.estimates(counts)
    components = [1 / (mixture.vocabulary + 1), *estimates]
    component_weights = mixture.weights.reshape(-1, len(components)).T
    mixture_probs = sum(
        weights[buckets] * estimate
        for weights, estimate in zip(component_weights, components, strict=True)
    )
    unigram_counts = counts[0][:-1]
    total_tokens = counts[0][-1]
    base_probs = (unigram_counts + BASE_PSEUDO_COUNT) / (
        total_tokens + BASE_PSEUDO_COUNT * (mixture.vocabulary + 1)
    )
    return pa.table(
        {
            "text_key": block.texts["text_key"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": reduce_rows(unigram_counts > 0, tokens.offsets),
            "train_tokens": np.full(len(block.texts), total_tokens),
            "base_score": reduce_rows(np.log10(base_probs), tokens.offsets),
            "score": reduce_rows(np.log10(mixture_probs), tokens.offsets),
        }
    )
