"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wattledger.llm.arrays import offsets_to_row_indices, reduce_rows, find_run_starts
from wattledger.llm.runtime import ship_library
from wattledger.llm.words import (
    WHITE_SPACE,
    build_byte_class_table,
    classify_bytes,
    get_raw_bytes,
    split_words,
    iter_text_slices,
)

STATISTICS = (
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "sentence_end_share",
    "pause_share",
    "white_space_share",
    "word_count",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "top_word_share",
    "vocabulary_growth",
    "mean_line_length",
    "repeated_line_share",
    "finished_line_share",
)

_SHORT_WORD, _LONG_WORD = 3, 20
_SENTENCE_ENDS = ".!?"

# Bytes counted by each statistic. A byte listed more than once counts only towards the last entry.
_COUNTED_BYTES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": string.punctuation.encode() + bytes(range(32)),
    "sentence_end_share": _SENTENCE_ENDS.encode(),
    "pause_share": b",;:'\"",
    "white_space_share": WHITE_SPACE,
}
_BYTE_CLASSES = build_byte_class_table(
    dict(enumerate(_COUNTED_BYTES.values(), start=1))
)


def text_statistics(spark: SparkSession, text: Column) -> Column:
    """Return a struct column of ``STATISTICS`` for non-null text. All statistics are 0 for empty text."""
    ship_library(spark)
    stats_udf = arrow_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on a statistic.
    return stats_udf.asNondeterministic()(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    stats = {name: np.zeros(len(texts)) for name in STATISTICS}
    for row_slice in iter_text_slices(texts):
        for name, values in (
            _compute_byte_stats(texts[row_slice])
            | _compute_word_stats(texts[row_slice])
            | _compute_line_stats(texts[row_slice])
        ).items():
            stats[name][row_slice] = values
    return pa.StructArray.from_arrays(list(stats.values()), list(stats))


def _compute_byte_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_raw_bytes(texts)
    byte_classes = classify_bytes(data, _BYTE_CLASSES)
    return {
        name: _mean_per_row(byte_classes == class_id, offsets)
        for class_id, name in enumerate(_COUNTED_BYTES, start=1)
    }


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    packed_keys = offsets_to_row_indices(words.offsets) << 32 | words.ids
    distinct_counts, mode_counts = _count_distinct_and_mode(packed_keys, words.offsets)
    return {
        "word_count": word_counts,
        "mean_word_length": _mean_per_row(lengths, words.offsets),
        "short_word_share": _mean_per_row(lengths <= _SHORT_WORD, words.offsets),
        "long_word_share": _mean_per_row(lengths >= _LONG_WORD, words.offsets),
        "stutter_share": _mean_per_row(
            np.diff(packed_keys, prepend=-1) == 0, words.offsets
        ),
        "top_word_share": mode_counts / np.maximum(word_counts, 1),
        # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
        "vocabulary_growth": np.log1p(distinct_counts)
        / np.log1p(np.maximum(word_counts, 1)),
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    non_empty_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
    lines = lines.take(non_empty_indices)
    offsets = np.searchsorted(non_empty_indices, line_lists.offsets.to_numpy())
    data, line_offsets = get_raw_bytes(lines)
    last_bytes = np.frombuffer(data, np.uint8)[line_offsets[1:] - 1]
    distinct_counts, _ = _count_distinct_and_mode(
        offsets_to_row_indices(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy(),
        offsets,
    )
    return {
        "mean_line_length": _mean_per_row(np.diff(line_offsets), offsets),
        "repeated_line_share": (np.diff(offsets) - distinct_counts)
        / np.maximum(np.diff(offsets), 1),
        "finished_line_share": _mean_per_row(
            np.isin(last_bytes, list(_SENTENCE_ENDS.encode())), offsets
        ),
    }


def _count_distinct_and_mode(
    packed_keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count and mode frequency per text. Keys must hold the row index in their high bits."""
    run_starts = find_run_starts(np.sort(packed_keys))
    run_offsets = np.searchsorted(run_starts, offsets)
    return np.diff(run_offsets), reduce_rows(
        np.diff(run_starts, append=len(packed_keys)), run_offsets, np.maximum
    )


def _mean_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(values, offsets) / np.maximum(np.diff(offsets), 1)
