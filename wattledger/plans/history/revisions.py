"""Track changes to each period's prices and wind share across publications.

A period can have an unbounded number of revisions, so publications are bucketed and sorted by hour
to limit window partition size. Cross-hour values are computed from one summary row per hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from wattledger.functions.columns import null_safe_add, all_not_null, percentage
from wattledger.operators.generation import filter_valid_readings, generation_sums
from wattledger.operators.periods import drop_null_keys, latest
from wattledger.schemas import PERIOD

_PRICE_COLUMNS = ("sbp_gbp_mwh", "ssp_gbp_mwh")
_HOUR_KEY = [*PERIOD, "hour"]


def _publication_hour() -> Column:
    return floor(unix_seconds("published_at") / 3600)


def build_price_versions(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each period's prices, with versions valid from ``valid_from`` until ``valid_to``.

    A publication starts a new version if either price differs from the previous publication. Records
    with the same timestamp are deduplicated to the highest ``record_id``, and redeliveries have no effect.
    """
    hour_window = Window.partitionBy(*_HOUR_KEY).orderBy("published_at")
    changes = (
        latest(
            drop_null_keys(prices),
            [*PERIOD, "published_at"],
            ["record_id"],
            _PRICE_COLUMNS,
        )
        .select(
            *PERIOD,
            "published_at",
            _publication_hour().alias("hour"),
            struct(*_PRICE_COLUMNS).alias("prices"),
        )
        .withColumn(
            "repeats", lag("prices").over(hour_window).eqNullSafe(col("prices"))
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "place": row_number().over(hour_window),
                "next_change": lead("published_at").over(hour_window),
            }
        )
    )
    linked = changes.join(
        _link_versions_across_hours(changes), _HOUR_KEY, "left"
    ).fillna({"carried": 0, "earlier_versions": 0})
    return linked.filter(col("place") > col("carried")).select(
        *PERIOD,
        (col("earlier_versions") + col("place") - col("carried"))
        .cast("int")
        .alias("version_no"),
        "prices.*",
        col("published_at").alias("valid_from"),
        coalesce("next_change", "later_opening").alias("valid_to"),
    )


def _link_versions_across_hours(changes: DataFrame) -> DataFrame:
    """Compute each hour's version offset and next version start for the few periods published in multiple hours.

    ``carried`` is 1 if the hour's first publication has the same prices as the preceding version.
    """
    hourly_summary = changes.groupBy(*_HOUR_KEY).agg(
        F.max("place").alias("changes"),
        min_by("prices", "place").alias("opening"),
        max_by("prices", "place").alias("closing"),
        F.min("published_at").alias("first_change"),
        F.min("next_change").alias("second_change"),
    )
    period_window = Window.partitionBy(*PERIOD).orderBy("hour")
    earlier_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    later_window = (
        Window.partitionBy(*PERIOD)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = col("carried")
    first_version_start = when(carried == 1, col("second_change")).otherwise(
        col("first_change")
    )
    return (
        hourly_summary.withColumn(
            "carried",
            lag("closing").over(period_window).eqNullSafe(col("opening")).cast("int"),
        )
        .select(
            *_HOUR_KEY,
            carried,
            F.sum(col("changes") - carried)
            .over(earlier_window)
            .alias("earlier_versions"),
            F.min(first_version_start).over(later_window).alias("later_opening"),
        )
        .filter(all_not_null("earlier_versions") | all_not_null("later_opening"))
    )


def wind_share_as_known(prices: DataFrame, readings: DataFrame) -> DataFrame:
    """For each price record, return its period's final wind share and the share as of publication time.

    ``later_readings`` counts the readings published after the price. Prices and readings are unioned
    into one timeline per period, so running sums replace a range join.
    """
    reading_totals = (
        filter_valid_readings(readings)
        .groupBy(*PERIOD, "published_at")
        .agg(*generation_sums(), count("*").alias("readings"))
        .withColumnsRenamed(
            {"wind_generation_mw": "wind", "total_generation_mw": "total"}
        )
    )
    records = (
        drop_null_keys(prices)
        .select("record_id", *PERIOD, "published_at", lit(0).alias("readings"))
        .distinct()
    )
    timeline = reading_totals.unionByName(records, allowMissingColumns=True).withColumn(
        "hour", _publication_hour()
    )

    measures = ("wind", "total", "readings")
    period_window = Window.partitionBy(*PERIOD).orderBy("hour")
    frames = {
        "earlier": period_window.rowsBetween(Window.unboundedPreceding, -1),
        "final": period_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    hourly_summary = timeline.groupBy(*_HOUR_KEY).agg(
        *(
            F.sum(F.sum(name)).over(frame).alias(f"{prefix}_{name}")
            for prefix, frame in frames.items()
            for name in measures
        )
    )
    hour_window = Window.partitionBy(*_HOUR_KEY).orderBy("published_at")
    running_totals = {
        f"known_{name}": null_safe_add(
            col(f"earlier_{name}"), F.sum(name).over(hour_window)
        )
        for name in measures
    }
    return (
        timeline.join(hourly_summary, _HOUR_KEY, "left")
        .withColumns(running_totals)
        .filter(all_not_null("record_id"))
        .select(
            "record_id",
            *PERIOD,
            percentage("final_wind", "final_total").alias("wind_pct"),
            percentage("known_wind", "known_total").alias("known_wind_pct"),
            (col("final_readings") - col("known_readings")).alias("later_readings"),
        )
    )
