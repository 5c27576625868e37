"""Skew-tolerant joins and sorts for raw data, where a single key may have too many rows for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, xxhash64

LookupJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
    An aggregate on the join keys is already partitioned and skips that shuffle, leaving the hot key
    in one task. Adding a hash of the keys to the join forces the shuffle. There is no broadcast
    hint, so Spark broadcasts ``table`` only if it is below the session's broadcast threshold.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
    hashed_rows = rows.withColumn("_key_hash", key_hash)
    hashed_table = table.withColumn("_key_hash", key_hash)
    return hashed_rows.join(hashed_table, ["_key_hash", *keys], how).drop("_key_hash")


def sort_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by ``keys``, breaking ties by input partition ID so duplicate keys can span several tasks."""
    return (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*keys, "_origin")
        .drop("_origin")
    )
