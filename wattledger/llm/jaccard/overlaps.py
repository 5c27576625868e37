"""Find links within and between families from the leaders' overlaps and the members' deltas.

Each member is stored as a signed delta from its leader, so its overlap with any set is the leader's overlap
adjusted for the few shingles in the delta. Families are split into bounded-size chunks. Each pair of
chunks (a tile) emits one row per linked member rather than one row per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wattledger.llm.components import find_local_components
from wattledger.llm.jaccard.sets import Threshold
from wattledger.llm.runtime import Workspace

# When sizing chunks, a delta of this many shingles counts as one additional member.
_SHINGLES_PER_MEMBER = 256
_MATRIX_CELLS = 2**21
_SIDES = ("left", "right")


def find_links(
    members: DataFrame,
    candidates: DataFrame,
    threshold: Threshold,
    count_links: bool,
    chunk_members: int,
    workspace: Workspace,
) -> DataFrame:
    """Return rows of ``set_id``, a set in the same component (``joined``) and a partial link count (``links``).

    Counts cover documents with a different text and are complete only if ``count_links`` is set. Comparisons
    are skipped within a family's core and, unless links are counted, between the cores of two linked leaders.
    """
    families = workspace.keep(_summarize_families(members, chunk_members))
    self_pairs = families.filter(col("loose_chunks") > 0).select(
        *(col("leader").alias(side) for side in _SIDES)
    )
    pairs = candidates.unionByName(self_pairs)
    for side in _SIDES:
        pairs = pairs.join(_prefix_columns(families, side), side)
    cores_connected = col("left") == col("right")
    if not count_links:
        overlap = size(array_intersect("left_base", "right_base")).cast("long")
        cores_connected |= threshold.is_met(
            overlap, col("left_size"), col("right_size")
        )
    pairs = workspace.keep(
        pairs.withColumn("settled", cores_connected).drop("left_base", "right_base")
    )

    # Materialize this join separately so a skewed family can be split and its chunks aggregated in separate tasks.
    enriched = workspace.keep(
        members.drop("base", "prefix").join(families.drop("size", "base"), "leader")
    )
    tiles = _build_tiles(pairs)
    chunks = workspace.keep(_build_chunks(enriched, families))
    for side in _SIDES:
        tiles = tiles.join(_prefix_columns(chunks, side), [side, f"{side}_chunk"])
    tile_links = tiles.mapInArrow(
        partial(_compare_tiles, threshold=threshold),
        "set_id long, joined long, links long",
    )
    intra_core_links = enriched.filter("core").select(
        "set_id", "leader", col("core_copies") - col("copies")
    )
    inter_core_links = pairs.filter("settled").select("left", "right", lit(0))
    return tile_links.union(intra_core_links).union(inter_core_links)


def _summarize_families(members: DataFrame, chunk_members: int) -> DataFrame:
    """Return each leader's shingles and its family's chunk counts. Non-core (loose) chunks precede core chunks."""
    chunk_fraction = (
        1 + (size("added") + size("removed")) / _SHINGLES_PER_MEMBER
    ) / chunk_members
    stats = members.groupBy("leader").agg(
        ceil(F.sum(when(col("core"), 0.0).otherwise(chunk_fraction))).alias(
            "loose_chunks"
        ),
        ceil(F.sum(when(col("core"), chunk_fraction))).alias("core_chunks"),
        F.sum(when(col("core"), col("copies"))).alias("core_copies"),
    )
    return (
        members.filter(col("set_id") == col("leader"))
        .select("leader", "size", "base")
        .join(stats, "leader")
    )


def _build_chunks(members: DataFrame, families: DataFrame) -> DataFrame:
    set_hash = xxhash64("set_id")
    core_chunk_id = col("loose_chunks") + pmod(set_hash, "core_chunks")
    chunk_id = (
        when(col("core"), core_chunk_id)
        .otherwise(pmod(set_hash, "loose_chunks"))
        .alias("chunk")
    )
    member = struct("set_id", "copies", "size", "added", "removed")
    chunks = members.groupBy("leader", chunk_id).agg(
        collect_list(member).alias("members")
    )
    return chunks.join(families.select("leader", "base"), "leader")


def _build_tiles(pairs: DataFrame) -> DataFrame:
    """Return the chunk pairs that need to be compared."""
    chunk_counts = {
        side: col(f"{side}_loose_chunks") + col(f"{side}_core_chunks")
        for side in _SIDES
    }
    exploded = pairs.withColumn(
        "left_chunk", explode(sequence(lit(0), chunk_counts["left"] - 1))
    )
    num_right_chunks = (
        when(
            col("settled") & (col("left_chunk") >= col("left_loose_chunks")),
            col("right_loose_chunks"),
        )
        .when(col("left") == col("right"), col("left_chunk") + 1)
        .otherwise(chunk_counts["right"])
    )
    right_chunk = explode(sequence(lit(0), num_right_chunks - 1)).alias("right_chunk")
    return exploded.filter(num_right_chunks > 0).select(
        "left", "left_chunk", "right", right_chunk
    )


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(side if name == "leader" else f"{side}_{name}" for name in df.columns)
    )


@dataclass(frozen=True)
class _Chunk:
    """Members of one family. Delta ``i`` adds or removes ``shingles[i]`` for member ``rows[i]``, per ``signs[i]``."""

    base: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray

    @classmethod
    def read(cls, base: pa.ListScalar, members: pa.ListScalar) -> "_Chunk":
        ids, copies, sizes, *deltas = members.values.flatten()
        shingles = [delta.flatten().to_numpy() for delta in deltas]
        rows = [
            np.repeat(np.arange(len(ids)), delta.value_lengths().to_numpy())
            for delta in deltas
        ]
        signs = np.repeat([1.0, -1.0], [len(part) for part in shingles])
        columns = (column.to_numpy() for column in (base.values, ids, copies, sizes))
        return cls(*columns, np.concatenate(rows), np.concatenate(shingles), signs)

    def corrections(self, other_base: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other_base`` minus its leader's overlap with it."""
        return np.bincount(
            self.rows, self.signs * np.isin(self.shingles, other_base), len(self.ids)
        )

    def differences(self, shingles: np.ndarray) -> np.ndarray:
        """Return a member-by-shingle matrix of delta signs. ``shingles`` must be sorted."""
        columns = np.minimum(
            np.searchsorted(shingles, self.shingles), len(shingles) - 1
        )
        is_present = shingles[columns] == self.shingles
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        matrix[self.rows[is_present], columns[is_present]] = self.signs[is_present]
        return matrix


def _count_overlaps(left: _Chunk, right: _Chunk) -> np.ndarray:
    leader_overlaps = np.isin(
        left.base, right.base, assume_unique=True
    ).sum() + right.corrections(left.base)
    overlaps = (leader_overlaps + left.corrections(right.base)[:, None]).astype(
        np.int64
    )
    shared_shingles = np.intersect1d(left.shingles, right.shingles)
    batch_size = _MATRIX_CELLS // max(len(left.ids), len(right.ids))
    for start in range(0, len(shared_shingles), batch_size):
        shingles = shared_shingles[start : start + batch_size]
        overlaps += (left.differences(shingles) @ right.differences(shingles).T).astype(
            np.int64
        )
    return overlaps


def _find_tile_links(left: _Chunk, right: _Chunk, threshold: Threshold) -> np.ndarray:
    """Return one row per linked member in the tile: its id, its component's root id and its link count."""
    adjacency = threshold.is_met(
        _count_overlaps(left, right), left.sizes[:, None], right.sizes
    )
    adjacency &= left.ids[:, None] != right.ids
    if left.ids[0] == right.ids[0]:
        ids = left.ids
        link_counts = adjacency @ right.copies
    else:
        ids = np.append(left.ids, right.ids)
        link_counts = np.append(adjacency @ right.copies, left.copies @ adjacency)
    return np.column_stack(
        [ids, ids[_find_tile_roots(adjacency, len(ids))], link_counts]
    )[link_counts > 0]


def _find_tile_roots(adjacency: np.ndarray, num_members: int) -> np.ndarray:
    """Return the smallest index in each member's component. Matrix rows are the first members, columns the last.

    A dense tile has far more edges than are needed to connect it, so each iteration follows only one per member.
    """
    nodes = roots = np.arange(num_members)
    rows = nodes[: adjacency.shape[0]]
    columns = nodes[num_members - adjacency.shape[1] :]
    while (cross_edges := adjacency & (roots[rows, None] != roots[columns])).any():
        row_targets = np.where(
            cross_edges.any(axis=1), columns[cross_edges.argmax(axis=1)], rows
        )
        column_targets = np.where(
            cross_edges.any(axis=0), rows[cross_edges.argmax(axis=0)], columns
        )
        _, roots = find_local_components(
            np.r_[nodes, rows, columns], np.r_[roots, row_targets, column_targets]
        )
    return roots


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Threshold
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_chunks, right_chunks = (
            map(_Chunk.read, batch[f"{side}_base"], batch[f"{side}_members"])
            for side in _SIDES
        )
        links = np.concatenate(
            [
                _find_tile_links(*tile, threshold)
                for tile in zip(left_chunks, right_chunks, strict=True)
            ]
        )
        yield pa.record_batch(list(links.T.copy()), ["set_id", "joined", "links"])
