"""Generation mix reports in MW and MWh."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from wattledger.functions.clock import PERIOD_HOURS
from wattledger.functions.columns import all_not_null, percentage
from wattledger.operators import dealing
from wattledger.operators.generation import filter_valid_readings, normalized_fuel_name
from wattledger.operators.joins import lookup
from wattledger.schemas import DAY_KEY, PERIOD
from wattledger.sources.scratch import Scratch, materialise

FUEL_GROUPS = ("wind", "gas", "nuclear", "interconnector", "other")


def daily_fuel_energy(readings: DataFrame) -> DataFrame:
    """Compute energy and share per market, day and fuel, using only the latest version of each reading.

    Readings are deduplicated on period, fuel and ``reading_at``, keeping the latest published, then the highest value.
    A period's energy is its mean output multiplied by half an hour.

    Every grouping key includes the market-day, so one shuffle on that key serves all steps. A row count per
    market-day first determines the partition count and detects skewed days too large for one task. These are
    shuffled at each step instead, which deduplicates map-side and distributes the remaining rows over all tasks.
    """
    spark = readings.sparkSession
    valid_readings = filter_valid_readings(readings).filter(
        all_not_null("generation_mw", "reading_at", "published_at")
    )
    # A task buffers rows for the sort and every aggregation at once, so use a quarter of the usual rows per task.
    rows_per_task = dealing.TASK_ROWS // 4
    is_skewed = col("count") > rows_per_task
    with Scratch(spark) as scratch:
        daily_counts = scratch.keep(
            readings.filter(all_not_null(*DAY_KEY)).groupBy(*DAY_KEY).count()
        )
        row_totals = dict(
            daily_counts.groupBy(when(is_skewed, "crowded").otherwise("usual"))
            .sum("count")
            .collect()
        )
        num_partitions = dealing.estimate_partition_count(
            spark, row_totals.get("usual", 0), rows_per_task
        )
        if "crowded" not in row_totals:
            return _aggregate_daily_energy(
                valid_readings.repartition(num_partitions, *DAY_KEY)
            )
        skewed_days = materialise(daily_counts.filter(is_skewed).select(*DAY_KEY))
    non_skewed, skewed = (
        lookup(valid_readings, skewed_days, DAY_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _aggregate_daily_energy(
        non_skewed.repartition(num_partitions, *DAY_KEY)
    ).unionByName(_aggregate_daily_energy(skewed))


def _aggregate_daily_energy(readings: DataFrame) -> DataFrame:
    latest_version = F.max(struct("published_at", "generation_mw"))
    deduplicated = readings.groupBy(
        *PERIOD, normalized_fuel_name().alias("fuel"), "reading_at"
    ).agg(latest_version["generation_mw"].alias("mw"), count("*").alias("versions"))
    period_output = deduplicated.groupBy(*PERIOD, "fuel").agg(
        count("*").alias("readings"),
        F.sum("versions").alias("versions"),
        avg("mw").alias("mw"),
    )
    daily_energy = period_output.groupBy(*DAY_KEY, "fuel").agg(
        F.sum("readings").alias("readings"),
        (F.sum("versions") - F.sum("readings")).alias("dropped_rows"),
        F.sum(col("mw") * PERIOD_HOURS).alias("energy_mwh"),
    )
    return daily_energy.withColumn(
        "share_pct",
        percentage(
            "energy_mwh", F.sum("energy_mwh").over(Window.partitionBy(*DAY_KEY))
        ),
    )


def fuel_mix_wide(readings: DataFrame) -> DataFrame:
    """Pivot to one row per period and one column per fuel group, summing the mean output of the group's fuels."""
    fuel_output = (
        filter_valid_readings(readings)
        .filter(all_not_null("generation_mw"))
        .groupBy(*PERIOD, normalized_fuel_name().alias("fuel"))
        .agg(avg("generation_mw").alias("mw"))
    )
    fuel = col("fuel")
    fuel_group = (
        when(fuel == "WIND", "wind")
        .when(fuel.isin("CCGT", "OCGT"), "gas")
        .when(fuel == "NUCLEAR", "nuclear")
        .when(fuel.startswith("INT"), "interconnector")
        .otherwise("other")
    )
    agg_exprs = [
        F.sum(when(fuel_group == name, col("mw"))).alias(f"{name}_mw")
        for name in FUEL_GROUPS
    ]
    return fuel_output.groupBy(*PERIOD).agg(*agg_exprs)
