"""Executor-side array helpers. A ragged array is stored as flat values, a start offset per row and an end offset."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, reduction: np.ufunc = np.add
) -> np.ndarray:
    """Aggregate each row with ``reduction`` (sum by default), returning 0 for empty rows."""
    results = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_non_empty = offsets[1:] > offsets[:-1]
    results[is_non_empty] = reduction.reduceat(
        values, offsets[:-1][is_non_empty], dtype=results.dtype
    )
    return results


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def bit_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count: 0 for 0, 1 for 1, 2 for 2 and 3, and so on."""
    return np.frexp(counts)[1].astype(np.int64)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices, each with a total weight of at most ``limit``, excluding its first element."""
    starts = find_run_starts(np.cumsum(weights, dtype=np.int64) // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes so Spark can transfer it without per-row processing."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def thaw(frozen: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize the output of :func:`serialize_table` into a record batch. The table must have at least one row."""
    return pa.ipc.open_stream(
        frozen.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
