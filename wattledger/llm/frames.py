"""DataFrame helpers that avoid column name collisions and tolerate skewed keys."""

import operator
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

MAX_BROADCAST_ROWS = 1_000_000

_ROW_NUMBER_SALT_BUCKETS = 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def digest(value: Column) -> Column:
    """Return a 16-byte hash of a string for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def text_key() -> Column:
    """Return the digest of the ``text`` column, which is the same for exact duplicates."""
    return digest(text_or_empty())


def make_temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Left join ``lookup_df``, adding its non-key columns as the struct ``output_col`` (null if unmatched).

    ``on`` maps the key columns of ``lookup_df`` to expressions over ``df``. The join is null-safe.
    Keys are computed before the join, so text that is only needed for hashing is not shuffled.
    """
    left_keys = {key: make_temp_column_name() for key in on}
    right_keys = {key: make_temp_column_name() for key in on}
    values = struct(*(column for column in lookup_df.columns if column not in on))
    left = df.withColumns({left_keys[key]: on[key] for key in on})
    right = lookup_df.select(
        *(col(key).alias(right_keys[key]) for key in on), values.alias(output_col)
    )
    join_condition = reduce(
        operator.and_,
        (col(left_keys[key]).eqNullSafe(col(right_keys[key])) for key in on),
    )
    return left.join(right, join_condition, "left").drop(
        *left_keys.values(), *right_keys.values()
    )


def with_salted_row_number(
    df: DataFrame, partition_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per ``partition_col``, in a deterministic pseudorandom order.

    To handle skew, rows are salted by a hash of ``order_cols``, numbered per bucket, then offset by earlier buckets.
    """
    salt_col = make_temp_column_name()
    offset_col = make_temp_column_name()
    salted = df.withColumn(
        salt_col, pmod(xxhash64(*order_cols), lit(_ROW_NUMBER_SALT_BUCKETS))
    )
    counts = salted.groupBy(
        col(partition_col).alias("value"), col(salt_col).alias("salt")
    ).count()
    running_total = F.sum("count").over(Window.partitionBy("value").orderBy("salt"))
    offsets = counts.select(
        "value", "salt", (running_total - col("count")).alias("start")
    )
    joined = left_join_as_struct(
        salted,
        offsets,
        {"value": col(partition_col), "salt": col(salt_col)},
        offset_col,
    )
    row_index = (
        row_number().over(
            Window.partitionBy(partition_col, salt_col).orderBy(*order_cols)
        )
        - 1
    )
    return joined.withColumn(output_col, col(offset_col)["start"] + row_index).drop(
        salt_col, offset_col
    )
