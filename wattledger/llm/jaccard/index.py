"""Inverted index of prefix shingles, with posting lists split into blocks by set size and sorted by position.

The later the first shared shingle occurs in a set, the smaller a matching set must be. Each entry stores its
position as that maximum match size, ``reach``. Reach is non-increasing within a block, so a probe stops at
the first entry whose reach is below the probing set's size and skips to the next block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from wattledger.llm.arrays import slice_by_weight, concat_ranges, find_run_starts
from wattledger.llm.jaccard.sets import Threshold
from wattledger.llm.runtime import Workspace
from wattledger.operators.joins import lookup

_ENTRIES_PER_GROUP = 2**17
_PAIRS_PER_STEP = 2**19
_MAX_SET_SIZE = 2**32 - 1


def find_candidate_families(
    members: DataFrame, threshold: Threshold, segment_entries: int, workspace: Workspace
) -> DataFrame:
    """Return the leader pairs (``left``, ``right``) whose families may be linked.

    Each family has one entry per shingle, with its members' minimum size and maximum reach, so large groups
    of near duplicates do not lengthen the posting lists. Lists longer than ``segment_entries`` are split
    into segments, and each pair of segments is probed as a separate list.
    """
    postings = members.select(
        "leader", "size", "unshared", posexplode("prefix").alias("place", "shingle")
    )
    numerator = threshold.above
    denominator = threshold.below
    reach = expr(
        f"(size * {denominator} - (unshared + place) * {numerator + denominator}) div {numerator}"
    )
    entries = postings.groupBy("shingle", "leader").agg(
        F.min("size").alias("size"), F.max(reach).alias("reach")
    )
    entries = workspace.keep(entries)
    list_lengths = entries.groupBy("shingle").count().filter(col("count") > 1)
    num_segments = ceil(col("count") / segment_entries)
    segment = pmod(xxhash64("leader"), num_segments)
    other_segment = col("other")
    segment_ids = explode(sequence(lit(0), num_segments - 1))
    replicated = lookup(entries, list_lengths, ["shingle"], "inner").withColumn(
        "other", segment_ids
    )
    list_id = xxhash64(
        "shingle", least(segment, other_segment), greatest(segment, other_segment)
    ).alias("list")
    entries = workspace.keep(
        replicated.select(
            list_id, "leader", "size", least("reach", lit(_MAX_SET_SIZE)).alias("reach")
        )
    )

    bucket = pmod("list", lit(max(1, math.ceil(entries.count() / _ENTRIES_PER_GROUP))))
    return (
        entries.withColumn("group", bucket)
        .groupBy("group")
        .applyInArrow(_probe_batches, "left long, right long")
        .distinct()
    )


def probe_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, reaches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for entries in the same list whose sizes are within each other's reach."""
    order = np.lexsort((-reaches, sizes, list_ids))
    list_ids = np.unique(list_ids[order], return_inverse=True)[1]
    sizes = sizes[order]
    reaches = reaches[order]
    block_keys, block_ids = np.unique(list_ids << 32 | sizes, return_inverse=True)
    block_starts = find_run_starts(block_ids)
    entry_keys = block_ids << 32 | _MAX_SET_SIZE - reaches
    # Each entry probes the blocks whose set size is between its own size and its reach.
    block_counts = np.maximum(
        np.searchsorted(block_keys, list_ids << 32 | reaches, "right") - block_ids, 0
    )
    max_pairs = (
        np.append(block_starts, len(order))[block_ids + block_counts]
        - block_starts[block_ids]
    )
    for batch in slice_by_weight(max_pairs, _PAIRS_PER_STEP):
        probes = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        blocks = concat_ranges(block_ids[batch], block_counts[batch])
        match_starts = np.maximum(block_starts[blocks], probes + 1)
        match_ends = np.searchsorted(
            entry_keys, blocks << 32 | _MAX_SET_SIZE - sizes[probes], "right"
        )
        match_counts = np.maximum(match_ends - match_starts, 0)
        yield order[np.repeat(probes, match_counts)], order[
            concat_ranges(match_starts, match_counts)
        ]


def _probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = pa.Table.from_batches(list(batches))
    list_ids, leaders, sizes, reaches = (
        entries[name].to_numpy() for name in ("list", "leader", "size", "reach")
    )
    for probe_indices, match_indices in probe_posting_lists(list_ids, sizes, reaches):
        endpoints = leaders[probe_indices], leaders[match_indices]
        yield pa.record_batch(
            {"left": np.minimum(*endpoints), "right": np.maximum(*endpoints)}
        )
