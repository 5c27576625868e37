"""Partition a corpus into blocks of hashed words, for jobs that count n-grams and then make a second pass."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from wattledger.llm.arrays import serialize_table, thaw
from wattledger.llm.frames import text_key, text_or_empty
from wattledger.llm.key_totals import (
    MAX_FAN_OUT,
    REQUESTS_SCHEMA,
    Routing,
    gather_totals,
)
from wattledger.llm.runtime import Workspace, ship_library
from wattledger.llm.words import split_words

_ROW_OVERHEAD_BYTES = 64
_SERIALIZED_BLOCK_SCHEMA = "block long, frozen binary"


@dataclass(frozen=True)
class BlockConfig:
    """Settings for partitioning a corpus into blocks.

    Attributes:
        block_bytes: Average bytes of text per block. A task uses about 40 times this much memory.
        min_blocks: Minimum number of blocks, used for small corpora.
        max_fan_out: Maximum number of blocks or groups whose counts are merged in one group.
    """

    block_bytes: int = 4 * 2**20
    min_blocks: int = 8
    max_fan_out: int = MAX_FAN_OUT


DEFAULT_BLOCK_CONFIG = BlockConfig()


@dataclass(frozen=True)
class Block:
    """A subset of the corpus's distinct texts, deserialized within a task.

    Attributes:
        number: Unique block id.
        texts: One row per text with its ``text_key``, lowest document id (``first_id``) and total ``weight``.
        words: Word hashes of all texts, concatenated in order.
        offsets: Start offset of each text in ``words``, followed by the end offset of the last text.
    """

    number: int
    texts: pa.RecordBatch
    words: np.ndarray
    offsets: np.ndarray


KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class WordBlocks:
    """The deduplicated texts of a corpus, ASCII-lowercased and split on ASCII whitespace."""

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        workspace: Workspace,
        blocking: BlockConfig = DEFAULT_BLOCK_CONFIG,
    ) -> None:
        ship_library(docs.sparkSession)
        keyed_docs = docs.select(
            col("doc_id").cast("long"),
            text_key().alias("text_key"),
            text_or_empty().alias("text"),
            weight.cast("long").alias("weight"),
        )
        text_stats = workspace.keep(
            keyed_docs.groupBy("text_key").agg(
                F.min("doc_id").alias("first_id"),
                F.sum("weight").alias("weight"),
                F.sum(octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES).alias(
                    "bytes"
                ),
            )
        )
        num_blocks = max(
            blocking.min_blocks,
            math.ceil(
                (text_stats.agg(F.sum("bytes")).first()[0] or 0) / blocking.block_bytes
            ),
        )

        # Salt with the document id to spread duplicates across blocks. Each text is kept in the block of its lowest id.
        assignments = text_stats.withColumn(
            "block", pmod(xxhash64("text_key", "first_id"), lit(num_blocks))
        ).drop("bytes")
        salted_docs = keyed_docs.select(
            "text_key",
            "text",
            pmod(xxhash64("text_key", "doc_id"), lit(num_blocks)).alias("block"),
        )
        self._blocks = workspace.keep(
            assignments.groupBy("block")
            .cogroup(salted_docs.groupBy("block"))
            .applyInArrow(_serialize_block, _SERIALIZED_BLOCK_SCHEMA)
        )
        self._routing = Routing.among(num_blocks, blocking.max_fan_out)
        self._work = workspace

    def totals(self, count_keys: KeyCounter) -> DataFrame:
        """Sum key counts across blocks. ``count_keys`` returns a block's sorted, distinct 64-bit keys and their counts."""
        routing = self._routing

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in map(_deserialize_block, batch["block"], batch["frozen"]):
                    yield from routing.requests(
                        block.number, *count_keys(block)
                    ).to_batches()

        def merge_replies(replies: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "block": replies["node"][:1],
                    "frozen": [
                        serialize_table(pa.table({"total": gather_totals(replies)}))
                    ],
                }
            )

        replies = routing.replies(
            self._blocks.mapInArrow(build_requests, REQUESTS_SCHEMA)
        )
        return self._work.keep(
            replies.groupBy("node").applyInArrow(
                merge_replies, _SERIALIZED_BLOCK_SCHEMA
            )
        )

    def apply(
        self,
        func: Callable[[Block, list[np.ndarray]], pa.Table],
        totals: Sequence[DataFrame],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block and the corpus-wide counts of its keys, one array per entry in ``totals``."""
        indexed_totals = (
            df.withColumn("place", lit(index)) for index, df in enumerate(totals)
        )
        indices = range(len(totals))

        def process_block(
            serialized_block: pa.Table, block_totals: pa.Table
        ) -> pa.Table:
            totals_by_index = dict(
                zip(
                    block_totals["place"].to_pylist(),
                    map(thaw, block_totals["frozen"]),
                    strict=True,
                )
            )
            counts = [
                (
                    totals_by_index[index]["total"].to_numpy()
                    if index in totals_by_index
                    else np.zeros(0, np.int64)
                )
                for index in indices
            ]
            return func(
                _deserialize_block(
                    serialized_block["block"][0], serialized_block["frozen"][0]
                ),
                counts,
            )

        totals_by_block = reduce(DataFrame.unionByName, indexed_totals).groupBy("block")
        return (
            self._blocks.groupBy("block")
            .cogroup(totals_by_block)
            .applyInArrow(process_block, schema)
        )


def _serialize_block(wanted: pa.Table, copies: pa.Table) -> pa.Table:
    if not len(wanted):
        return pa.schema({"block": pa.int64(), "frozen": pa.binary()}).empty_table()
    texts = (
        copies["text"]
        .take(pc.index_in(wanted["text_key"], copies["text_key"]))
        .combine_chunks()
    )
    words = split_words(pc.ascii_lower(texts))
    word_hashes = pa.ListArray.from_arrays(
        words.offsets, pa.DictionaryArray.from_arrays(words.ids, words.hashes())
    )
    return pa.table(
        {
            "block": wanted["block"][:1],
            "frozen": [serialize_table(wanted.append_column("words", word_hashes))],
        }
    )


def _deserialize_block(number: pa.Scalar, frozen: pa.BinaryScalar) -> Block:
    texts = thaw(frozen)
    words = texts["words"].flatten()
    hashes = words.dictionary.to_numpy().take(words.indices.to_numpy())
    return Block(
        number.as_py(),
        texts,
        hashes,
        texts["words"].offsets.to_numpy().astype(np.int64),
    )
