"""Aggregate the generation feed, the largest input, to one row per settlement period."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, upper, when

from wattledger.functions.columns import all_not_null, percentage
from wattledger.schemas import PERIOD

# Every string that upper-cases to WIND. An IN filter is cheaper than upper-casing each reading,
# and can be pushed down to the Parquet scan.
_WIND_CASE_VARIANTS = ["".join(letters) for letters in product("Ww", "Iiı", "Nn", "Dd")]


def normalized_fuel_name() -> Column:
    """Return the fuel type upper-cased for comparison. Whitespace is not trimmed."""
    return upper("fuel_type")


def is_wind() -> Column:
    """Match the fuel type ``WIND`` case-insensitively. ``WIND_OFFSHORE`` and padded names do not match."""
    return col("fuel_type").isin(_WIND_CASE_VARIANTS)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null market, date, period and fuel type."""
    return readings.filter(all_not_null(*PERIOD, "fuel_type"))


def generation_sums() -> list[Column]:
    """Return aggregate expressions that compute ``total_generation_mw`` and ``wind_generation_mw`` in one pass."""
    wind_mw = when(is_wind(), col("generation_mw")).otherwise(0.0)
    return [
        F.sum("generation_mw").alias("total_generation_mw"),
        F.sum(wind_mw).alias("wind_generation_mw"),
    ]


def wind_pct() -> Column:
    """Compute the wind percentage from the output columns of :func:`generation_sums`."""
    return percentage("wind_generation_mw", "total_generation_mw")


def wind_share(readings: DataFrame) -> DataFrame:
    """Compute total generation, wind generation and wind share for each period with readings.

    The share is a ratio of raw sums. Duplicates, corrections and negative readings such as exports
    are all included, so it can fall outside 0..100. It is null when the total is zero.
    """
    return (
        filter_valid_readings(readings)
        .groupBy(*PERIOD)
        .agg(*generation_sums())
        .withColumn("wind_pct", wind_pct())
    )


def compute_wind_output(readings: DataFrame) -> DataFrame:
    """Compute ``wind_mw``, the mean wind output, for each period with a non-null wind reading."""
    wind_readings = filter_valid_readings(readings).filter(
        is_wind() & all_not_null("generation_mw")
    )
    return wind_readings.groupBy(*PERIOD).agg(avg("generation_mw").alias("wind_mw"))
