"""Exact sets of settlement periods, encoded as bitmaps of 64-bit words.

Group by day and :func:`period_word_index`, then aggregate :func:`period_bit` with ``bit_or``. All
valid periods fall in word 0, so each task shuffles one value per market-day, whereas
``count_distinct`` would shuffle one row per period. Periods outside 0..63 map to other words.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, getbit, lit, sequence, shiftright

from wattledger.functions.columns import ColumnOrName, as_column


def period_word_index(period: ColumnOrName) -> Column:
    """Return the index of the bitmap word containing the period: 0 for periods 0..63."""
    return shiftright(period, 6)


def period_bit(period: ColumnOrName) -> Column:
    """Return the single-bit mask for the period within its word."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(period).bitwiseAND(63)
    )


def full_day_bitmask(num_periods: ColumnOrName) -> Column:
    """Return the bitmask (word 0) with exactly the periods ``1..num_periods`` set."""
    return period_bit(as_column(num_periods) + 1) - 2


def bitmask_to_periods(bitmask: ColumnOrName) -> Column:
    """Decode a bitmask (word 0) into an ascending array of periods."""
    return F.filter(
        sequence(lit(0), lit(63)), lambda period: getbit(bitmask, period) == 1
    )
