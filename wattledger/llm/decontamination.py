"""Benchmark decontamination that also detects questions repeated with different numbers, names or units.

Benchmark items and documents are normalized to templates, and their n-gram windows are joined by hash. Each
match is then checked for slot consistency: wherever the item repeats a value, the document must repeat its own.
A Bloom filter of the benchmark windows removes almost all corpus windows before the join.
"""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    zip_with,
)

from wattledger.llm.frames import (
    left_join_as_struct,
    broadcast_if_small,
    make_temp_column_name,
    text_key,
    text_or_empty,
)
from wattledger.llm.runtime import Workspace, materialize_result, ship_library
from wattledger.llm.templates import readings
from wattledger.llm.words import iter_text_slices

# The Bloom filter has at most 2^22 64-bit cells (32 MB). Each window sets three bits in a single cell.
_MAX_CELL_BITS = 22
_CELLS_PER_WINDOW = 8
_BIT_SHIFTS = (8, 14, 20)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_words: int = 8,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Check each document's full text against ``benchmark`` (``item_id``, ``text``) and add contamination columns.

    Case, punctuation and whitespace are ignored. Items are matched on windows of ``width`` words, or in
    full if shorter. Items with fewer than ``min_words`` words, including null and empty ones, are skipped
    because they would match by chance. Null and empty texts are never flagged, and an empty benchmark
    flags nothing. Identical texts get identical results, and duplicate items have no effect.

    In a template, a number, name or unit counts as one word even if it spans several, and all forms of
    "he" and "she" are treated as the same word.

    Added columns:
        contaminated: True if any window matches verbatim, or an item's template matches with a
            ``slot_consistency`` of at least ``min_consistency``.
        item_id: The best-matching item, or null. Ties, and windows shared by several items,
            go to the smallest id. The other columns describe the match with this item.
        verbatim_windows, template_windows: The number of distinct matching windows of each kind.
        slot_consistency: The fraction of matched slots whose value repeats wherever the item's does,
            or null if no slots matched.
    """
    if not 1 <= min_words <= width:
        raise ValueError("min_words must be between 1 and the width")
    spark = docs.sparkSession
    ship_library(spark)
    text = make_valid_utf8(text_or_empty()).alias("text")
    with Workspace(spark) as workspace:
        items = benchmark.select(col("item_id").cast("long"), text)
        benchmark_windows = workspace.keep(
            _build_benchmark_windows(items, range(min_words, width + 1))
        )
        num_windows, widths = benchmark_windows.agg(
            count("*"), collect_set("width")
        ).first()
        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(benchmark_windows, num_windows)
        )
        candidates = docs.select(text_key().alias("text_key"), text).mapInArrow(
            partial(_extract_candidate_windows, widths=widths, bloom=bloom),
            "text_key binary, hash long, echoes array<int>",
        )
        matches = candidates.join(broadcast_if_small(benchmark_windows), "hash")
        best_matches = materialize_result(
            _select_best_matches(matches, min_consistency)
        )
        bloom.unpersist()

    match_col = make_temp_column_name()
    best_match = col(match_col)
    columns = {
        "contaminated": coalesce(best_match["contaminated"], lit(False)),
        "item_id": best_match["item_id"],
        "verbatim_windows": coalesce(best_match["verbatim_windows"], lit(0)),
        "template_windows": coalesce(best_match["template_windows"], lit(0)),
        "slot_consistency": best_match["slot_consistency"],
    }
    return (
        left_join_as_struct(
            docs, broadcast_if_small(best_matches), {"text_key": text_key()}, match_col
        )
        .withColumns(columns)
        .drop(match_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` flags with the same options, preserving the input columns."""
    flagged = flag_contaminated(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return flagged.filter(~col("contaminated")).select("row.*")


def _build_benchmark_windows(items: DataFrame, widths: range) -> DataFrame:
    """Return one row per distinct benchmark window, with all of its slot repetition patterns (``echoes``)."""
    windows = items.mapInArrow(
        partial(_extract_item_windows, widths=widths),
        "item_id long, hash long, echoes array<int>, width long",
    )
    patterns = windows.groupBy("hash", "width", "echoes").agg(
        F.min("item_id").alias("item_id")
    )
    return patterns.groupBy("hash", "width").agg(
        collect_list(struct("echoes", "item_id")).alias("patterns")
    )


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], widths: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            for tokenized in readings(batch["text"][row_slice]):
                item_widths = np.minimum(np.diff(tokenized.offsets), widths[-1])
                for width, windows in tokenized.windows(
                    widths, lambda hashes: np.arange(len(hashes))
                ):
                    columns = {
                        "item_id": batch["item_id"][row_slice].take(windows.rows),
                        "hash": windows.hashes,
                        "echoes": windows.echoes,
                        "width": np.full(len(windows.rows), width),
                    }
                    yield pa.record_batch(columns).filter(
                        item_widths[windows.rows] == width
                    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    cell_bits = min(_MAX_CELL_BITS, (num_windows * _CELLS_PER_WINDOW + 1).bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_index = shiftrightunsigned("hash", 64 - cell_bits).alias("cell")
    nonzero_cells = (
        windows.groupBy(cell_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(2**cell_bits, np.uint64)
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return cells


def _probe_bloom_filter(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    cell_values = cells.take((hashes >> (65 - len(cells).bit_length())).view(np.int64))
    indices = np.flatnonzero(cell_values != 0)
    for shift in _BIT_SHIFTS:
        indices = indices[
            (cell_values[indices] >> (hashes[indices] >> shift & 63) & 1) == 1
        ]
    return indices


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch], widths: Collection[int], bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    probe_bloom = partial(_probe_bloom_filter, cells=bloom.value)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            for tokenized in readings(batch["text"][row_slice]):
                for _, windows in tokenized.windows(widths, probe_bloom):
                    keys = batch["text_key"][row_slice].take(windows.rows)
                    yield pa.record_batch(
                        {
                            "text_key": keys,
                            "hash": windows.hashes,
                            "echoes": windows.echoes,
                        }
                    )


def _select_best_matches(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Return the best-matching benchmark item for each text that has a matching window."""

    def score_pattern(pattern: Column) -> Column:
        mismatches = zip_with(
            pattern["echoes"],
            "echoes",
            lambda expected, actual: (expected > 0) & (expected != actual),
        )
        conflicts = size(array_remove(mismatches, False))
        return struct(conflicts.alias("conflicts"), pattern["item_id"].alias("item_id"))

    scored = matches.withColumn("best", array_min(transform("patterns", score_pattern)))
    windows = scored.groupBy(
        "text_key", "hash", size("echoes").alias("slots"), col("best.item_id")
    ).agg(F.min("best.conflicts").alias("conflicts"))
    items = windows.groupBy("text_key", "item_id").agg(
        count_if(col("slots") == 0).alias("verbatim_windows"),
        count_if(col("slots") > 0).alias("template_windows"),
        try_divide(F.sum("slots") - F.sum("conflicts"), F.sum("slots")).alias(
            "slot_consistency"
        ),
    )
    is_contaminated = (col("verbatim_windows") > 0) | (
        col("slot_consistency") >= min_consistency
    )
    sort_keys = (
        desc("contaminated"),
        (col("verbatim_windows") + col("template_windows")).desc(),
        "item_id",
    )
    rank = row_number().over(Window.partitionBy("text_key").orderBy(*sort_keys))
    return (
        items.withColumn("contaminated", is_contaminated)
        .withColumn("place", rank)
        .filter(col("place") == 1)
        .drop("place")
    )
