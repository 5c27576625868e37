"""Date and time expressions for settlement periods.

A settlement date is a calendar day in London time. Period ``p`` starts ``p - 1`` elapsed half-hours
after local midnight, so a day has 46, 48 or 50 periods. A *slot* is a half-hour index counted from
the Unix epoch. Slots are contiguous across midnight and DST transitions, so moving between
half-hours is integer arithmetic. All expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from wattledger.functions.columns import ColumnOrName, as_column

TIME_ZONE = "Europe/London"
PERIOD_HOURS = 0.5
PERIOD_SECONDS = 1800
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000
MIN_PERIODS_PER_DAY = 46
STANDARD_PERIODS_PER_DAY = 48


def first_slot(date: ColumnOrName) -> Column:
    """Return the slot of a settlement date's first period."""
    wall_clock_midnight = timestamp_seconds(
        unix_date(date).cast("long") * SECONDS_PER_DAY
    )
    return timestamp_to_slot(to_utc_timestamp(wall_clock_midnight, TIME_ZONE))


def periods_in_day(date: ColumnOrName) -> Column:
    """Return the number of half-hour periods in a settlement date."""
    return (first_slot(date_add(date, 1)) - first_slot(date)).cast("int")


def is_valid_period(date: ColumnOrName, period: ColumnOrName) -> Column:
    """Return true if the period exists on the date. Only periods above 46 need a time zone lookup."""
    period = as_column(period)
    return (period >= 1) & (
        (period <= MIN_PERIODS_PER_DAY) | (period <= periods_in_day(date))
    )


def timestamp_to_slot(instant: ColumnOrName) -> Column:
    """Return the slot containing a timestamp. Slots include their start and exclude their end."""
    return floor(unix_seconds(instant) / PERIOD_SECONDS)


def slot_start(slot: ColumnOrName) -> Column:
    """Return the start timestamp of a slot."""
    return timestamp_seconds(as_column(slot) * PERIOD_SECONDS)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def settlement_date_at(instant: ColumnOrName) -> Column:
    """Return the settlement date of a timestamp."""
    return utc_date(from_utc_timestamp(instant, TIME_ZONE))


def truncate_to_month(date: ColumnOrName) -> Column:
    """Truncate a date to the first of its month, a much cheaper grouping key than a formatted string."""
    return trunc(date, "month")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def is_weekend(date: ColumnOrName) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return weekday(date) >= 5


def date_sequence(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive, or null if the range is reversed."""
    start_date = as_column(start_date)
    end_date = as_column(end_date)
    epoch_days = when(
        start_date <= end_date, sequence(unix_date(start_date), unix_date(end_date))
    )
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))
