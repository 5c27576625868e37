"""Explode integer ranges into one row per value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

CHUNK_LENGTH = 65_536


def expand_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    *,
    spread: bool = False,
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, stored in ``output_col``.

    Requires ``start <= end``. Ranges are split into chunks first to limit array size. Set ``spread``
    to repartition the chunks before exploding them, for ranges that can be as large as a whole table.
    """
    chunks = df.withColumn(
        "_chunk", explode(sequence(start, end, lit(chunk_length).cast("long")))
    )
    if spread:
        # Use an explicit partition count, or AQE would coalesce these partitions while they are still small.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, "_chunk")
    chunk_end = least(col("_chunk") + (chunk_length - 1), end)
    return chunks.withColumn(output_col, explode(sequence("_chunk", chunk_end))).drop(
        "_chunk"
    )
