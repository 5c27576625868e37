"""Repartitioning by row count, so that larger inputs produce more partitions rather than larger ones."""

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, pmod, xxhash64

from wattledger.functions.columns import ColumnOrName, as_column

TASK = "_task"
TASK_ROWS = 1_000_000

_LEAST_TASK_ROWS = 20_000


def estimate_partition_count(
    spark: SparkSession, rows: int, task_rows: int | None = None
) -> int:
    """Return the number of partitions needed for ``task_rows`` rows each (default ``TASK_ROWS``).

    Uses at least one partition per core when there are enough rows to justify it.
    """
    min_partitions = min(
        spark.sparkContext.defaultParallelism, rows // _LEAST_TASK_ROWS
    )
    return max(math.ceil(rows / (task_rows or TASK_ROWS)), min_partitions, 1)


class DatePartitioner:
    """Builds evenly sized partitions by combining consecutive small dates and splitting large ones.

    Rows with the same date and the same values in the ``together`` columns are co-located. A single
    shuffle is then enough to join or group them and write few files to a date-partitioned table.
    """

    def __init__(
        self,
        spark: SparkSession,
        rows_by_date: Mapping[dt.date | None, int],
        together: Sequence[str],
        task_rows: int | None = None,
    ) -> None:
        dates = sorted(filter(None, rows_by_date))
        row_counts = [rows_by_date[date] for date in dates]
        *offsets, total_rows = accumulate(row_counts, initial=0)
        self._count = estimate_partition_count(
            spark, sum(rows_by_date.values()), task_rows
        )
        self._share = max(math.ceil(total_rows / self._count), 1)
        self._together = together
        schema = pa.schema(
            {
                "_span_date": pa.date32(),
                "_span_first": pa.int64(),
                "_span_rows": pa.int64(),
            }
        )
        spans = pa.record_batch([dates, offsets, row_counts], schema=schema)
        self._spans = spark.createDataFrame(pa.Table.from_batches([spans]))

    def deal(self, rows: DataFrame, date: ColumnOrName = "date") -> DataFrame:
        """Repartition ``rows`` and add the partition ID as ``TASK``, unless that column already exists.

        Rows whose date is null or missing from ``rows_by_date`` are hashed across all partitions.
        """
        if TASK in rows.columns:
            return rows
        key_hash = xxhash64(as_column(date), *self._together)
        position = col("_span_first") + pmod(key_hash, "_span_rows")
        partition_id = coalesce(
            floor(position / self._share), pmod(key_hash, lit(self._count))
        )
        joined = rows.join(
            broadcast(self._spans), as_column(date) == col("_span_date"), "left"
        )
        return joined.select(
            *rows.columns, partition_id.cast("int").alias(TASK)
        ).repartitionById(self._count, TASK)

    def lookup(
        self, rows: DataFrame, table: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Co-partition ``rows`` and ``table``, then left-join them.

        ``table`` must have one row per key, and ``keys`` must include ``date`` and the ``together`` columns.
        """
        dtypes = dict(rows.dtypes)
        cast_table = table.withColumns(
            {key: col(key).cast(dtypes[key]) for key in keys}
        )
        return self.deal(rows).join(
            self.deal(cast_table).hint("merge"), [TASK, *keys], "left"
        )
