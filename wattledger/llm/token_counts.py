"""Exact token counts using a two-tier map-side lookup, with no shuffle.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens. Misses
fall back to the second tier, a per-worker cache. Only pre-tokens that miss both tiers are tokenized.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wattledger.llm.arrays import reduce_rows
from wattledger.llm.frames import text_or_empty
from wattledger.llm.pieces import CachingEncoder, PieceTable, SharedTokenizer
from wattledger.llm.words import compute_fingerprints, iter_text_slices

MAX_FREQUENT_PIECES = 2**17

# Limits on candidates per table entry (across all tasks), and on pieces a task tracks per candidate it emits.
_CANDIDATES_PER_ENTRY = 4
_TRACKED_PER_CANDIDATE = 3


def count_tokens(
    docs: DataFrame, tokenizer_path: str, frequent_pieces: PieceTable | None = None
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full text, excluding added special tokens.

    Null and empty texts have 0 tokens, and duplicate rows are counted independently. ``frequent_pieces``
    is a table from :func:`build_frequent_piece_table` for the same tokenizer; by default it is built from
    ``docs``. It only affects performance, never the counts.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    broadcast_table = spark.sparkContext.broadcast(
        frequent_pieces or build_frequent_piece_table(docs, tokenizer_path)
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_text_slices(texts):
            counts[row_slice] = _count(
                texts[row_slice], broadcast_table.value, tokenizer.encoder()
            )
        return pa.array(counts)

    return docs.withColumn("n_tokens", token_count(text_or_empty()))


def build_frequent_piece_table(
    docs: DataFrame, tokenizer_path: str, size: int = MAX_FREQUENT_PIECES
) -> PieceTable:
    """Build a lookup table of token counts for up to ``size`` of the most frequent pre-tokens in ``docs``.

    Each task emits its most frequent pre-tokens as candidates. With more tasks, each covers a narrower
    hash range, so the total candidate count stays a small multiple of ``size`` for any corpus.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    texts = docs.select(text_or_empty().alias("text"))
    hash_ranges = max(
        1, math.ceil(texts.rdd.getNumPartitions() / _CANDIDATES_PER_ENTRY)
    )
    find_candidates = partial(
        _find_candidate_pieces,
        tokenizer=tokenizer,
        hash_ranges=hash_ranges,
        quota=math.ceil(size / hash_ranges),
    )
    candidates = texts.mapInArrow(
        find_candidates, "high long, low long, count long, length int"
    ).toArrow()
    keys = np.column_stack(
        [candidates["high"].to_numpy(), candidates["low"].to_numpy()]
    ).view(np.uint64)
    top_indices, _ = _find_most_frequent(keys, candidates["count"].to_numpy(), size)
    table = PieceTable(len(top_indices))
    table.put(keys[top_indices], candidates["length"].to_numpy()[top_indices])
    return table


def _count(
    texts: pa.Array, frequent_pieces: PieceTable, encoder: CachingEncoder
) -> np.ndarray:
    pieces = encoder.split(texts)
    keys = compute_fingerprints(pieces.vocabulary)
    lengths = frequent_pieces.get(keys)
    is_miss = lengths < 0
    lengths[is_miss] = (
        encoder.encode_pieces(pieces.vocabulary.filter(is_miss), keys[is_miss])
        .value_lengths()
        .to_numpy()
    )
    return reduce_rows(lengths[pieces.ids], pieces.offsets)


def _find_candidate_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    hash_ranges: int,
    quota: int,
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.encoder()
    assigned_range = TaskContext.get().partitionId() % hash_ranges
    tracked_pieces = pa.array([], pa.large_binary())
    keys = np.zeros((0, 2), np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            pieces = encoder.split(batch["text"][row_slice])
            fingerprints = compute_fingerprints(pieces.vocabulary)
            in_range = fingerprints[:, 1] % hash_ranges == assigned_range
            tracked_pieces = pa.concat_arrays(
                [
                    tracked_pieces,
                    pieces.vocabulary.filter(in_range).cast(tracked_pieces.type),
                ]
            )
            keys = np.concatenate([keys, fingerprints[in_range]])
            counts = np.concatenate([counts, np.bincount(pieces.ids)[in_range]])
            top_indices, counts = _find_most_frequent(
                keys, counts, quota * _TRACKED_PER_CANDIDATE
            )
            tracked_pieces = tracked_pieces.take(top_indices)
            keys = keys[top_indices]
    lengths = encoder.encode_pieces(
        tracked_pieces[:quota], keys[:quota]
    ).value_lengths()
    high, low = keys[:quota].view(np.int64).T
    yield pa.record_batch(
        {"high": high, "low": low, "count": counts[:quota], "length": lengths}
    )


def _find_most_frequent(
    keys: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and total count of the ``size`` most frequent keys that occur at least twice."""
    _, first_indices, inverse = np.unique(
        keys[:, 0], return_index=True, return_inverse=True
    )
    totals = np.bincount(inverse, counts).astype(np.int64)
    top_indices = np.argsort(-totals)[: min(size, np.count_nonzero(totals > 1))]
    return first_indices[top_indices], totals[top_indices]
