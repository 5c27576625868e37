"""ORC storage for token ids, optimised for parallel training scans and point lookups of documents.

A store is a directory with two tables. ``tokens`` has one row per document, sorted by ``doc_id``
within and across files. Integers are run-length encoded, each stripe can be read by a separate task,
and a row index and a Bloom filter on ``doc_id`` let readers skip stripes and row groups.
``parts`` is a manifest with one row per file. It records the file's global token offset and its
``doc_id`` range, which lookups use to prune files.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exists, lit

from wattledger.llm.arrays import lengths_to_offsets
from wattledger.llm.frames import broadcast_if_small, text_or_empty
from wattledger.llm.pieces import SharedTokenizer
from wattledger.llm.runtime import ship_library
from wattledger.llm.words import iter_text_slices
from wattledger.sources.folders import Location

_TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTS_SCHEMA = "part int, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


@dataclass(frozen=True)
class OrcLayout:
    """Stripe, index and compression settings for the ORC files.

    Attributes:
        stripe_bytes: Stripe size in bytes. A stripe is the unit of read parallelism.
        index_stride: Documents per row index entry and Bloom filter; must be at least 1,000.
        bloom_error: False positive probability of the Bloom filters.
        compression: The codec applied on top of the run-length encoding.
    """

    stripe_bytes: int = 16 * 2**20
    index_stride: int = 1000
    bloom_error: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            # Format 0.12 uses RLE v2, which supports delta and patched-base encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.create.index": "true",
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


DEFAULT_LAYOUT = OrcLayout()


class TokenStore:
    """Reads and writes a token store in a directory that must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.tokens_path = (Location(spark, path) / "tokens").path
        self.parts_path = (Location(spark, path) / "parts").path

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: OrcLayout = DEFAULT_LAYOUT,
    ) -> None:
        """Tokenize each document in full, append ``end_id``, and write the store, which must not exist yet.

        Null or empty text is encoded as just ``end_id``. No rows are dropped: null ``doc_id`` values
        sort first, and duplicate ids are adjacent and ordered deterministically. Empty input produces
        an empty store. ``parts`` is written last, so a partially written store cannot be read.
        """
        tokenizer = SharedTokenizer.load(self._spark, tokenizer_path)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        encoded = sorted_texts.mapInArrow(
            partial(_encode_batches, tokenizer=tokenizer, end_id=end_id), _TOKENS_SCHEMA
        )
        encoded.write.options(maxRecordsPerFile=0, **layout.options()).orc(
            self.tokens_path
        )

        parts = (
            self._tokens()
            .groupBy("part", col("_metadata.file_name").alias("file"))
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("n_docs"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        parts.withColumn("start", start_offset).write.orc(self.parts_path)

    def parts(self) -> DataFrame:
        """Return one row per file with its name, ``doc_id`` range, document and token counts, and global offset."""
        return self._spark.read.schema(_PARTS_SCHEMA).orc(self.parts_path)

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

        Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is decoded only if selected.
        """
        return _with_global_offsets(self._tokens(), self.parts())

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Return the rows for a small set of ids, with the same schema as :meth:`read`. Unknown ids are ignored.

        Opens at most one file per id, and uses column statistics and Bloom filters to skip
        row groups within it.
        """
        requested_ids = list(doc_ids)
        id_bounds = col("first_doc_id"), col("last_doc_id")
        parts = self.parts().filter(
            exists(
                lit(requested_ids).cast("array<long>"),
                lambda doc_id: doc_id.between(*id_bounds),
            )
        )
        files = [
            f"{self.tokens_path}/{part.file}" for part in parts.select("file").collect()
        ]
        return _with_global_offsets(
            self._tokens(files).filter(col("doc_id").isin(requested_ids)), parts
        )

    def checksums(self) -> DataFrame:
        """Like :meth:`read`, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
        ship_library(self._spark)
        return (
            self.read()
            .withColumn("ids_crc32", arrow_udf(_crc32, "long")("ids"))
            .drop("ids")
        )

    def _tokens(self, files: list[str] | None = None) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).orc(
            self.tokens_path if files is None else files
        )


def _with_global_offsets(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    part_offsets = broadcast_if_small(parts.select("part", "start"))
    global_offset = (col("start") + col("offset")).alias("start")
    return tokens.join(part_offsets, "part").select(
        "doc_id", global_offset, "n_tokens", "ids"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.encoder()
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids, offsets = encoder.encode_texts(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "part": np.full(len(offsets) - 1, partition_id, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)


def _crc32(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets)],
        pa.int64(),
    )
