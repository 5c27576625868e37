"""Small general-purpose column helpers."""

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in column_names))


def in_date_range(
    date: ColumnOrName, start_date: dt.date | None, end_date: dt.date | None
) -> Column:
    """Build an inclusive date range predicate. ``None`` means unbounded; a reversed range matches nothing."""
    condition = lit(True)
    if start_date is not None:
        condition &= as_column(date) >= start_date
    if end_date is not None:
        condition &= as_column(date) <= end_date
    return condition


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero or null."""
    return try_divide(as_column(part) * 100.0, as_column(total))


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like the ``sum`` aggregate. Return null if both are null."""
    return coalesce(left + right, left, right)
