"""Strict parsers for numbers, periods, dates and CSV lines in string columns.

Malformed values become null. Coercing them to zero, as lenient casts do, would make them look like
real prices, and Spark's own cast accepts literals such as ``1d`` and ``NaN`` that are invalid in every feed.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    substring,
    trim,
    when,
)

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_CSV_FIELD_PATTERN = r',( *"(?:[^"]++|"")*+" *(?=,|\z)|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'^"(.*)"\z'


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_period(text: Column) -> Column:
    """Parse an integer period: ``3.0`` becomes 3 and ``3.7`` becomes null. The range is not validated."""
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


def parse_iso_day(text: Column) -> Column:
    """Parse a valid date from a ``yyyy-MM-dd`` prefix, ignoring any trailing time or offset."""
    return when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_quote_day(text: Column) -> Column:
    """Parse a valid date in US format, ``M/d/yyyy``, falling back to :func:`parse_iso_day`."""
    us_date = regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2").try_cast("date")
    return when(text.rlike(_US_DATE_PATTERN), us_date).otherwise(parse_iso_day(text))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Unlike ``from_csv``, this needs no fixed column count."""
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and padding from a CSV field, and unescape doubled quotes."""
    unquoted = regexp_replace(trim(field), _QUOTED_FIELD_PATTERN, "$1")
    return trim(replace(unquoted, lit('""'), lit('"')))
