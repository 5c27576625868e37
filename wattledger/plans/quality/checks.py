"""Data quality checks that compare the price, generation and demand feeds with the settlement calendar and each other."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
    transform,
    when,
)

from wattledger.functions.clock import (
    MIN_PERIODS_PER_DAY,
    first_slot,
    is_valid_period,
    periods_in_day,
    settlement_date_at,
    timestamp_to_slot,
    slot_start,
)
from wattledger.functions.columns import all_not_null
from wattledger.functions.period_sets import (
    period_bit,
    period_word_index,
    bitmask_to_periods,
    full_day_bitmask,
)
from wattledger.operators.generation import filter_valid_readings, normalized_fuel_name
from wattledger.operators.periods import drop_null_keys, map_periods_to_slots
from wattledger.operators.ranking import top_n_per_group
from wattledger.operators.runs import find_half_hour_runs, slots_to_spans
from wattledger.schemas import DAY_KEY, MARKET_KEY, PERIOD


def preview_feeds(
    prices: DataFrame, readings: DataFrame, demand: DataFrame, num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` rows per feed and market in time order, with each group's total row count."""

    def preview_feed(
        feed: str, df: DataFrame, fuel: Column, measure_col: str
    ) -> DataFrame:
        projected = df.select(
            *PERIOD, fuel.alias("fuel_type"), col(measure_col).alias("measure")
        )
        first_rows = top_n_per_group(
            projected,
            MARKET_KEY,
            ["date", "settlement_period", "fuel_type", asc_nulls_last("measure")],
            num_rows,
        )
        row_counts = df.groupBy(*MARKET_KEY).agg(count("*").alias("total_rows"))
        return first_rows.join(row_counts, list(MARKET_KEY)).withColumn(
            "feed", lit(feed)
        )

    null_fuel = lit(None).cast("string")
    previews = [
        preview_feed("prices", drop_null_keys(prices), null_fuel, "sbp_gbp_mwh"),
        preview_feed(
            "fuel", filter_valid_readings(readings), col("fuel_type"), "generation_mw"
        ),
        preview_feed("demand", drop_null_keys(demand), null_fuel, "demand_mw"),
    ]
    return reduce(DataFrame.unionByName, previews).select(
        "feed",
        *MARKET_KEY,
        "row_no",
        "date",
        "settlement_period",
        "fuel_type",
        "measure",
        "total_rows",
    )


def missing_period_gaps(records: DataFrame) -> DataFrame:
    """Find every maximal run of missing half-hours, from a market's first day to the end of its last.

    Each day with records is aggregated into a bitmask of its periods. Gaps are derived from the unset
    bits, plus one span for any fully missing days that follow, which avoids generating a calendar.
    """
    daily_bitmasks = (
        map_periods_to_slots(drop_null_keys(records))
        .groupBy(*DAY_KEY)
        .agg(bit_or(period_bit("settlement_period")).alias("present"))
    )
    day_bounds = daily_bitmasks.withColumns(
        {
            "opens": first_slot("date"),
            "length": periods_in_day("date"),
            "resumes": lead(first_slot("date")).over(
                Window.partitionBy(*MARKET_KEY).orderBy("date")
            ),
        }
    )

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    day_start = col("opens")
    missing_periods = bitmask_to_periods(full_day_bitmask("length") - col("present"))
    intraday_gaps = transform(
        missing_periods,
        lambda period: make_span(day_start + period - 1, day_start + period - 1),
    )
    interday_gap = make_span(day_start + col("length"), col("resumes") - 1)
    spans = day_bounds.select(
        *MARKET_KEY, inline(array_append(intraday_gaps, interday_gap))
    )
    return find_half_hour_runs(spans.filter(col("start") <= col("end")), MARKET_KEY)


def reconcile_feeds(
    prices: DataFrame, readings: DataFrame, demand: DataFrame
) -> DataFrame:
    """Count the periods per market-day that are expected, present in each feed, present in all feeds, and out of range."""
    feeds = {"price": prices, "fuel": readings, "demand": demand}
    feed_bits = [
        drop_null_keys(df).select(
            *DAY_KEY,
            period_word_index("settlement_period").alias("word"),
            *(
                (period_bit("settlement_period") if feed_col == feed else lit(0)).alias(
                    feed_col
                )
                for feed_col in feeds
            ),
        )
        for feed, df in feeds.items()
    ]
    bitmasks = (
        reduce(DataFrame.unionByName, feed_bits)
        .groupBy(*DAY_KEY, "word")
        .agg(*(bit_or(feed).alias(feed) for feed in feeds))
        .withColumn("expected_periods", periods_in_day("date"))
        .withColumn(
            "real",
            when(col("word") == 0, full_day_bitmask("expected_periods")).otherwise(0),
        )
    )
    mask_exprs = {
        **{f"{feed}_periods": f"{feed} & real" for feed in feeds},
        "complete_periods": "price & fuel & demand & real",
        "stray_periods": "(price | fuel | demand) & ~real",
    }
    return bitmasks.groupBy(*DAY_KEY, "expected_periods").agg(
        *(
            F.sum(bit_count(expr(mask_expr))).alias(name)
            for name, mask_expr in mask_exprs.items()
        )
    )


def misfiled_readings(readings: DataFrame) -> DataFrame:
    """Count the readings whose reported settlement date or period does not match their timestamp.

    Readings are pre-aggregated by reported period and slot, so time zone conversion runs per period
    rather than per reading.
    """
    timestamped = drop_null_keys(readings).filter(all_not_null("reading_at"))
    counts = timestamped.groupBy(
        *PERIOD, timestamp_to_slot("reading_at").alias("slot")
    ).agg(count("*").alias("readings"))
    return (
        counts.withColumn("clock_date", settlement_date_at(slot_start("slot")))
        .withColumn(
            "clock_period", (col("slot") - first_slot("clock_date") + 1).cast("int")
        )
        .filter(
            (col("date") != col("clock_date"))
            | (col("settlement_period") != col("clock_period"))
        )
        .select(*PERIOD, "clock_date", "clock_period", "readings")
    )


def stuck_readings(readings: DataFrame, min_periods: int = 6) -> DataFrame:
    """Find runs of at least ``min_periods`` half-hours in which all of a fuel's readings have the same non-zero value.

    A period with a single reading is trivially constant, so most periods qualify. To limit the sort,
    only values that cover enough periods of a day, or that may span midnight, are searched for runs.
    """
    constant_periods = (
        filter_valid_readings(readings)
        .filter(
            all_not_null("generation_mw") & is_valid_period("date", "settlement_period")
        )
        .groupBy(*PERIOD, normalized_fuel_name().alias("fuel"))
        .agg(
            F.min("generation_mw").alias("generation_mw"),
            F.max("generation_mw").alias("highest"),
        )
        .filter((col("generation_mw") == col("highest")) & (col("highest") != 0))
    )
    series_key = [*MARKET_KEY, "fuel", "generation_mw"]
    near_midnight = ~col("settlement_period").between(2, MIN_PERIODS_PER_DAY - 1)
    daily_bitmasks = constant_periods.groupBy(*series_key, "date").agg(
        bit_or(period_bit("settlement_period")).alias("held"),
        ((count("*") >= min_periods) | bool_or(near_midnight)).alias("suspect"),
    )
    candidates = daily_bitmasks.filter("suspect").withColumn(
        "settlement_period", explode(bitmask_to_periods("held"))
    )
    runs = find_half_hour_runs(
        slots_to_spans(map_periods_to_slots(candidates)),
        series_key,
        min_periods=min_periods,
    )
    return runs.select(
        *MARKET_KEY, "fuel", "start_at", "end_at", "periods", "generation_mw"
    )
