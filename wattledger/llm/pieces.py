"""Cached tokenization: split texts at boundaries that no token can span, and encode each distinct piece once.

A piece is almost always a single pre-token. Texts are not split where the boundary would depend on Unicode
tables, so the resulting tokens are determined solely by the ``tokenizers`` library.
"""

import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wattledger.llm.arrays import lengths_to_offsets, slice_by_weight
from wattledger.llm.runtime import ship_library
from wattledger.llm.words import (
    WHITE_SPACE,
    Words,
    build_byte_class_table,
    classify_bytes,
    compute_fingerprints,
    get_raw_bytes,
)

PIECE_CACHE_CAPACITY = 1_300_000

_CACHED_IDS_PER_PIECE = 6
_ENCODED_BYTES_PER_CALL = 2**13

_DOUBTFUL = 5
_BLANK = 4
_LINE_SPACE = 3
_LETTER = 2
_STOP = 1
_BYTE_CLASSES = build_byte_class_table(
    {
        # Control characters, lead bytes of Unicode whitespace, and the opening characters of special tokens.
        _DOUBTFUL: bytes(range(32)) + b"\xc2\xe1\xe2\xe3<[",
        _LINE_SPACE: WHITE_SPACE,
        _BLANK: b" ",
        _LETTER: string.ascii_letters.encode(),
        _STOP: b".,;:!?",
    }
)

# Synthetic text covering every kind of split boundary, used to check that a tokenizer is compatible with them.
_PROBE_TEXT = "It's one,  two.\nThree:\n\n4 5?\t(Ünï) end;\r\n x.y!z \n"


def split_pieces(texts: pa.Array) -> Words:
    """Split texts at the last whitespace character before a word, and between a letter and a punctuation mark."""
    data, offsets = get_raw_bytes(texts)
    classes = classify_bytes(data, _BYTE_CLASSES)
    current_class = classes[:-1]
    next_class = classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    # Trailing whitespace never precedes a word, regardless of how the next text starts.
    precedes_word = (next_class < _LINE_SPACE) & ~is_boundary[1:-1]
    is_line_space = precedes_word & (current_class == _LINE_SPACE)
    is_boundary[:-2] |= is_line_space | (precedes_word & (current_class == _BLANK))
    is_boundary[1:-1] |= is_line_space | (
        (current_class == _LETTER) & (next_class == _STOP)
    )
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    encoded = pieces.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class PieceTable:
    """An open-addressing hash table mapping 128-bit fingerprints to int32 values, using 20 bytes per slot."""

    def __init__(self, capacity: int) -> None:
        num_slots = 1 << (capacity * 3 // 2).bit_length()
        self._keys = np.zeros((num_slots, 2), np.uint64)
        self._values = np.full(num_slots, -1, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        result = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            values = self._values[slots]
            is_match = self._holds(slots, keys.take(pending, axis=0))
            result[pending[is_match]] = values[is_match]
            is_collision = (values >= 0) & ~is_match
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._values)
        return result

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct, not already present, and fit within the capacity."""
        slots = self._home(keys)
        while len(keys):
            is_empty = self._values[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & self._holds(slots, keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._values)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 0] & np.uint64(len(self._values) - 1)).astype(np.int64)

    def _holds(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        equal = self._keys.take(slots, axis=0) == keys
        return equal[:, 0] & equal[:, 1]


class CachingEncoder:
    """A tokenizer that caches the token IDs of up to ``capacity`` pieces and clears the cache when it is full.

    Truncation and padding are disabled and no special tokens are added. If the tokenizer's tokens span
    the split boundaries, each text is treated as a single piece.
    """

    def __init__(
        self, tokenizer_json: str, capacity: int = PIECE_CACHE_CAPACITY
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._capacity = capacity
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._ids = np.zeros(capacity * _CACHED_IDS_PER_PIECE, np.int32)
        self._entries = PieceTable(capacity)
        self._count = 0
        self._may_cut = self._respects_cuts()

    def split(self, texts: pa.Array) -> Words:
        """Split each text into pieces."""
        return (
            split_pieces(texts)
            if self._may_cut
            else Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets into them."""
        pieces = self.split(texts)
        encoded = self.encode_pieces(
            pieces.vocabulary, compute_fingerprints(pieces.vocabulary)
        ).take(pieces.ids)
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[pieces.offsets]

    def encode_pieces(self, pieces: pa.Array, keys: np.ndarray) -> pa.ListArray:
        """Return each piece's token IDs, using its fingerprint as the cache key. Only cache misses are tokenized."""
        entries = self._entries.get(keys)
        is_cached = entries >= 0
        cached_ids = pa.ListArray.from_arrays(
            self._offsets[: self._count + 1], self._ids
        ).take(entries[is_cached])
        new_ids = self._tokenize(pieces.filter(~is_cached))
        self._remember(keys[~is_cached], new_ids)
        indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        raw_pieces = pieces.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        strings = [piece.decode(errors="replace") for piece in raw_pieces]
        ids = [np.zeros(0, np.int32)]
        lengths = np.zeros(len(strings), np.int64)
        for batch in slice_by_weight(
            np.fromiter(map(len, raw_pieces), np.int64), _ENCODED_BYTES_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                strings[batch], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths[batch] = np.bincount(
                np.array(encoding.word_ids, np.int64),
                minlength=batch.stop - batch.start,
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )

    def _remember(self, keys: np.ndarray, encoded: pa.ListArray) -> None:
        ids = encoded.flatten().to_numpy()
        if len(keys) > self._capacity or len(ids) > len(self._ids):
            return
        if self._count + len(keys) > self._capacity or self._offsets[self._count] + len(
            ids
        ) > len(self._ids):
            self._entries, self._count = PieceTable(self._capacity), 0
        start_entry = self._count
        start_offset = self._offsets[self._count]
        self._count += len(keys)
        self._entries.put(keys, np.arange(start_entry, self._count))
        self._offsets[start_entry : self._count + 1] = (
            start_offset + encoded.offsets.to_numpy()
        )
        self._ids[start_offset : start_offset + len(ids)] = ids

    def _respects_cuts(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(
            f"a\n\n{token} b  {token}.c{token}" for token in added_tokens
        )
        pieces = split_pieces(pa.array([probe]))
        piecewise_ids = (
            self._tokenize(pieces.vocabulary).take(pieces.ids).flatten().to_pylist()
        )
        return (
            piecewise_ids == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )


_get_worker_encoder = lru_cache(maxsize=1)(CachingEncoder)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition broadcast to the executors, so the file only needs to exist on the driver."""

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Broadcast the JSON file of a ``tokenizers`` tokenizer."""
        ship_library(spark)
        return cls(spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")))

    def encoder(self) -> CachingEncoder:
        """Return this Python worker's encoder, whose cache is reused across tasks."""
        return _get_worker_encoder(self.definition.value)
