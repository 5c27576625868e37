"""Build shingle sets ordered by document frequency and group them into families of highly similar sets."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, col, struct, when, xxhash64

from wattledger.llm.arrays import (
    bit_lengths,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
    concat_ranges,
    find_run_starts,
)
from wattledger.llm.word_blocks import Block, WordBlocks
from wattledger.llm.words import SEQUENCE_MULTIPLIER
from wattledger.operators.joins import lookup

Counts = TypeVar("Counts", Column, np.ndarray)

_SETS_SCHEMA = (
    "text_key binary, first_id long, copies long, set_id long, size long,"
    " posted long, family long, centrality long, shared array<long>"
)
_LOW_32_BITS_MASK = 2**32 - 1

EQUIVALENCE_KEY = ("family", "size", "shared_hash")


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, stored as the integer ratio ``above / below`` so comparisons are exact."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in (0, 1], with six decimal places of precision."""
        ratio = Fraction(similarity).limit_denominator(10**6)
        if not 0 < ratio <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(ratio.numerator, ratio.denominator)

    def is_met(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return overlap * self.below >= (size + other_size - overlap) * self.above

    def halfway(self) -> "Threshold":
        """Return the threshold halfway between this one and 1.

        Jaccard distance is a metric, so two sets that each meet the returned threshold with a third
        set also meet the original threshold with each other.
        """
        return Threshold(self.above + self.below, 2 * self.below)


def build_shingle_sets(
    blocks: WordBlocks, width: int, threshold: Threshold
) -> DataFrame:
    """Return one row per distinct text, with the ``size`` of its shingle set.

    ``shared`` holds the shingles that also occur in another text, rarest first, and ``posted`` is the
    length of its prefix for prefix filtering: two similar sets must have a prefix shingle in common.
    Most texts have so many unique shingles that their prefix is empty, and later stages skip them.
    The rest are assigned a ``family``: the minimum hash among shingles about as frequent as the last
    one in the prefix, which is likely to be the same for near-duplicates.
    """
    totals = blocks.totals(partial(_count_shingles, width=width))
    sets = blocks.apply(
        partial(_sort_shingles_by_frequency, width=width, threshold=threshold),
        [totals],
        _SETS_SCHEMA,
    )
    return sets.withColumn("shared_hash", xxhash64("shared"))


def build_equivalence_classes(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Group candidate sets into equivalence classes, returning one row per ``EQUIVALENCE_KEY``.

    Sets in a class differ only in shingles that occur in no other text (e.g. pages that differ by a
    timestamp), so they have the same overlap with every other set. The minimum ``set_id`` therefore
    represents all their ``copies``, and ``mutual`` indicates whether they meet the threshold with each other.
    """
    is_mutual_match = threshold.is_met(
        F.size("shared").cast("long"), col("size"), col("size")
    )
    classes = sets.filter(col("posted") > 0).groupBy(
        *EQUIVALENCE_KEY, "centrality", is_mutual_match.alias("mutual")
    )
    return classes.agg(F.min("set_id").alias("set_id"), F.sum("copies").alias("copies"))


def build_family_members(
    sets: DataFrame, classes: DataFrame, core_threshold: Threshold
) -> DataFrame:
    """Delta-encode each class representative as shingles ``added`` and ``removed`` relative to its ``leader``.

    The set with the highest centrality is the family's leader. A set whose delta is too large to save
    work becomes its own leader. Leaders store their shingles in ``base``. ``core`` marks the members
    that meet ``core_threshold`` with their leader.
    """
    sets = (
        sets.filter(col("posted") > 0)
        .drop("copies")
        .join(classes.select("set_id", "copies"), "set_id")
    )
    leader_ids = classes.groupBy("family").agg(
        F.max(struct("centrality", "set_id"))["set_id"].alias("set_id")
    )
    leaders = sets.join(leader_ids, "set_id", "left_semi").select(
        "family",
        col("set_id").alias("leader"),
        col("size").alias("leader_size"),
        col("shared").alias("base"),
    )
    deltas = lookup(sets, leaders, ["family"], "inner").withColumns(
        {
            "added": array_except("shared", "base"),
            "removed": array_except("base", "shared"),
        }
    )
    use_delta = (col("set_id") != col("leader")) & (
        2 * (F.size("added") + F.size("removed")) <= F.size("shared")
    )
    overlap = (F.size("shared") - F.size("added")).cast("long")
    empty_array = array().cast("array<long>")
    return deltas.select(
        when(use_delta, col("leader")).otherwise(col("set_id")).alias("leader"),
        "set_id",
        "copies",
        "size",
        (
            ~use_delta | core_threshold.is_met(overlap, col("size"), col("leader_size"))
        ).alias("core"),
        when(use_delta, col("added")).otherwise(empty_array).alias("added"),
        when(use_delta, col("removed")).otherwise(empty_array).alias("removed"),
        when(~use_delta, col("shared")).alias("base"),
        (col("size") - F.size("shared")).alias("unshared"),
        F.slice("shared", 1, col("posted").cast("int")).alias("prefix"),
    )


def _extract_shingles(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingle hashes, each text's indices into them, and per-text offsets."""
    lengths = np.diff(block.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    words = np.insert(block.words, np.repeat(block.offsets[1:], padding), 0)
    counts = np.maximum(lengths + padding - width + 1, 0)
    hashes = words
    for shift in range(1, width):
        hashes = hashes[:-1] * SEQUENCE_MULTIPLIER + words[shift:]
    distinct, indices = np.unique(
        hashes[concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)],
        return_inverse=True,
    )
    packed_keys = np.sort(
        offsets_to_row_indices(lengths_to_offsets(counts)) << 32 | indices
    )
    packed_keys = packed_keys[find_run_starts(packed_keys)]
    return (
        distinct,
        packed_keys & _LOW_32_BITS_MASK,
        np.searchsorted(packed_keys, np.arange(len(lengths) + 1) << 32),
    )


def _count_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    distinct, indices, _ = _extract_shingles(block, width)
    return distinct, np.bincount(indices)


def _sort_shingles_by_frequency(
    block: Block, totals: list[np.ndarray], width: int, threshold: Threshold
) -> pa.Table:
    distinct, indices, offsets = _extract_shingles(block, width)
    sizes = np.diff(offsets)
    row_indices = offsets_to_row_indices(offsets)
    # Sort by text, then by the bit length of the shingle's document frequency, then by its hash.
    sorted_keys = np.sort(
        row_indices << 38 | bit_lengths(totals[0])[indices] << 32 | indices
    )
    freq_buckets = sorted_keys >> 32 & 63
    indices = sorted_keys & _LOW_32_BITS_MASK

    prefix_lengths = sizes + (-sizes * threshold.above) // threshold.below + 1
    posting_counts = np.where(
        sizes > 0,
        np.maximum(prefix_lengths - reduce_rows(freq_buckets == 1, offsets), 0),
        0,
    )
    mask = (freq_buckets > 1) & (posting_counts > 0)[row_indices]
    offsets = lengths_to_offsets(reduce_rows(mask, offsets))
    freq_buckets = freq_buckets[mask]
    shared = distinct[indices[mask]].view(np.int64)
    row_indices = row_indices[mask]
    bucket_diff = (
        freq_buckets - freq_buckets[(offsets[:-1] + posting_counts - 1)[row_indices]]
    )
    return pa.table(
        {
            "text_key": block.texts["text_key"],
            "first_id": block.texts["first_id"],
            "copies": block.texts["weight"],
            "set_id": block.number << 32 | np.arange(len(sizes)),
            "size": sizes,
            "posted": posting_counts,
            "family": reduce_rows(
                np.where(np.abs(bucket_diff) <= 1, shared, np.iinfo(np.int64).max),
                offsets,
                np.minimum,
            ),
            "centrality": 2 * reduce_rows(bucket_diff >= -1, offsets) - sizes,
            "shared": pa.ListArray.from_arrays(offsets, shared),
        }
    )
