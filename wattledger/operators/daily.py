"""Gap filling and as-of joins for daily series.

Inputs have one row per market and date, so a market's window partition holds at most 366 rows per
year of history, regardless of the raw data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    first,
    last,
    lead,
    struct,
)

from wattledger.functions.clock import date_sequence
from wattledger.schemas import DAY_KEY, MARKET_KEY


def fill_gaps(days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls within each market, and back-fill leading nulls with the first non-null value."""
    window = Window.partitionBy(*MARKET_KEY).orderBy("date")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_cols = {
        name: coalesce(
            last(name, ignorenulls=True).over(running_window),
            first(name, ignorenulls=True).over(full_window),
        )
        for name in columns
    }
    return days.withColumns(filled_cols)


def forward_fill_quotes(quotes: DataFrame) -> DataFrame:
    """Repeat each quote daily until the market's next quote, keeping the original date as ``quote_date``."""
    next_quote_date = lead("date").over(Window.partitionBy(*MARKET_KEY).orderBy("date"))
    return (
        quotes.withColumns(
            {
                "quote_date": col("date"),
                "_until": coalesce(date_sub(next_quote_date, 1), "date"),
            }
        )
        .withColumn("date", explode(date_sequence("quote_date", "_until")))
        .drop("_until")
    )


def get_quotes_as_of(days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest quote on or before each distinct market-day in ``days``, with no staleness limit.

    ``quote_date`` is the date of the matched quote. All quote columns are null before a market's first quote.
    """
    value_cols = [name for name in quotes.columns if name not in DAY_KEY]
    quote_structs = quotes.select(
        *DAY_KEY, struct(col("date").alias("quote_date"), *value_cols).alias("_quote")
    )
    timeline = quote_structs.unionByName(
        days.select(*DAY_KEY).distinct(), allowMissingColumns=True
    )
    is_query_row = col("_quote").isNull()
    running_window = (
        Window.partitionBy(*MARKET_KEY)
        .orderBy("date", is_query_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "_known", last("_quote", ignorenulls=True).over(running_window)
    )
    return filled.filter(is_query_row).select(*DAY_KEY, "_known.*")
