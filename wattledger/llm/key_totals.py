"""Compute corpus-wide counts of hashed n-grams and return them to each text block that contains them.

Logically this is a group-by followed by a join. A corpus has about as many distinct n-grams as words, so
they are shuffled as arrays rather than rows: a block sends each range of its sorted keys to the group that
aggregates that range, and receives an array of totals in the same order. When the number of blocks exceeds
a group's fan-in limit, aggregation runs over multiple hops. This bounds each group to about one block's
worth of keys, regardless of key skew.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.arrays import lengths_to_offsets, find_run_starts

MAX_FAN_OUT = 2**14

_VALUE_BYTES = 8

REQUESTS_SCHEMA = "node long, sender long, keys binary, counts binary"
_REPLIES_SCHEMA = "node long, sender long, totals binary"


@dataclass(frozen=True)
class Routing:
    """Multi-hop routing between groups whose IDs have ``hops`` digits in base ``fan_out``.

    Each hop sets one digit to match the ID of the key's destination group.
    """

    fan_out: int
    hops: int

    @classmethod
    def among(cls, num_blocks: int, max_fan_out: int = MAX_FAN_OUT) -> "Routing":
        """Return the routing with the fewest hops that provides a group for every block."""
        hops = next(hops for hops in range(1, 33) if max_fan_out**hops >= num_blocks)
        return cls(
            next(
                base for base in range(1, max_fan_out + 1) if base**hops >= num_blocks
            ),
            hops,
        )

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Range-partition a block's or group's sorted, distinct keys and their counts across a hop's groups."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        destinations = ((keys >> 32) * self.fan_out**self.hops >> 32).view(np.int64)
        starts = find_run_starts(destinations // stride)
        nodes = (
            sender
            + (
                destinations[starts] // stride % self.fan_out
                - sender // stride % self.fan_out
            )
            * stride
        )
        offsets = np.append(starts, len(keys))
        packed = {
            "keys": _pack(keys, offsets),
            "counts": _pack(counts.astype(np.int64), offsets),
        }
        return pa.table(
            {"node": nodes, "sender": np.full(len(nodes), sender), **packed}
        )

    def replies(self, requests: DataFrame, hop: int = 0) -> DataFrame:
        """Return the totals for each request's keys. A reply's ``node`` is the sender of the request."""

        def forward_requests(node_requests: pa.Table) -> pa.Table:
            keys, _, sums = _merge_requests(node_requests)
            return self.requests(node_requests["node"][0].as_py(), keys, sums, hop + 1)

        def relay_replies(node_requests: pa.Table, node_replies: pa.Table) -> pa.Table:
            return _build_replies(
                node_requests,
                gather_totals(node_replies)[_merge_requests(node_requests)[1]],
            )

        def aggregate_and_reply(node_requests: pa.Table) -> pa.Table:
            _, indices, sums = _merge_requests(node_requests)
            return _build_replies(node_requests, sums[indices])

        if hop == self.hops - 1:
            return requests.groupBy("node").applyInArrow(
                aggregate_and_reply, _REPLIES_SCHEMA
            )
        next_replies = self.replies(
            requests.groupBy("node").applyInArrow(forward_requests, REQUESTS_SCHEMA),
            hop + 1,
        )
        return (
            requests.groupBy("node")
            .cogroup(next_replies.groupBy("node"))
            .applyInArrow(relay_replies, _REPLIES_SCHEMA)
        )


def gather_totals(replies: pa.Table) -> np.ndarray:
    """Concatenate the totals from all replies to one block or group, in key order."""
    return _unpack(replies.sort_by("sender")["totals"], np.int64)


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, indices = np.unique(_unpack(requests["keys"], np.uint64), return_inverse=True)
    return (
        keys,
        indices,
        np.bincount(indices, _unpack(requests["counts"], np.int64)).astype(np.int64),
    )


def _build_replies(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(
        pc.binary_length(requests["keys"]).to_numpy() // _VALUE_BYTES
    )
    return pa.table(
        {
            "node": requests["sender"],
            "sender": requests["node"],
            "totals": _pack(totals, offsets),
        }
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice with byte stream split encoding: all first bytes, then all second bytes, and so on.

    The high bytes of counts and sorted keys barely vary, so storing them together improves shuffle compression.
    """
    byte_planes = values.view(np.uint8).reshape(-1, _VALUE_BYTES).T.copy()
    return pa.array(
        [byte_planes[:, start:stop].tobytes() for start, stop in pairwise(offsets)],
        pa.binary(),
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    byte_planes = np.hstack(
        [
            np.frombuffer(value, np.uint8).reshape(_VALUE_BYTES, -1)
            for value in packed.to_pylist()
        ]
    )
    return np.column_stack(byte_planes).view(dtype).ravel()
