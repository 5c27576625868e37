"""Splitting and hashing of many texts at once, inside a task."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from wattledger.llm.arrays import slice_by_weight

SLICE_BYTES = 2 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"

# An odd constant (2^64 over the golden ratio) that folds word hashes into the hash of a sequence.
SEQUENCE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """The words of several texts.

    Attributes:
        vocabulary: Each distinct word once. Anything costly is worked out on these.
        ids: For each word of each text in turn, its place in the vocabulary.
        offsets: Where each text's words begin in ``ids``, and where the last text's end.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each entry of the vocabulary."""
        return compute_fingerprints(self.vocabulary)[:, 0].copy()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Stretches of whole texts that are small enough to expand into words."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, SLICE_BYTES
    )


def split_words(texts: pa.Array) -> Words:
    """The runs of anything but ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = lists.offsets.to_numpy()
    # White space at either end of a text, or an empty text, leaves an empty word behind.
    empty = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(ids, empty),
        offsets - np.searchsorted(empty, offsets),
    )


def compute_fingerprints(strings: pa.Array) -> np.ndarray:
    """A 128-bit hash of each string, as a row of two unsigned integers."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(map(xxh3_128_digest, values)), "<u8").reshape(-1, 2)


def get_raw_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all strings end to end, and the offsets of the strings in them."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def build_byte_class_table(members: Mapping[int, bytes]) -> bytes:
    """A table for :func:`classify` from the bytes of each class. Unlisted bytes are of class 0."""
    classes = {byte: kind for kind, listed in members.items() for byte in listed}
    return bytes(classes.get(byte, 0) for byte in range(256))


def classify_bytes(data: bytes, classes: bytes) -> np.ndarray:
    """The class of each byte."""
    return np.frombuffer(data.translate(classes), np.uint8)
