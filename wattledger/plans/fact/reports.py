"""Fact table summaries for dashboards and post-build sanity checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    row_number,
    try_divide,
    when,
)

from wattledger.functions.clock import month_label, truncate_to_month
from wattledger.operators.enrich import CSS, SBP, with_spreads
from wattledger.operators.periods import drop_null_keys
from wattledger.operators.ranking import top_n_per_group
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import DATE, DAY_KEY, DOUBLE, LONG, MARKET_KEY, STRING, schema
from wattledger.sources.tables import TableSpec

SIGNALS = {"avg_sbp": SBP, "avg_wind_pct": "wind_pct", "avg_css": CSS}

GRAINS = {
    "market_day": ("market_id", "month", "date"),
    "market_month": ("market_id", "month"),
    "market": ("market_id",),
    "month": ("month",),
    "total": (),
}

DASHBOARD_ROLLUP = TableSpec(
    "dashboard_rollup",
    schema(
        grain=STRING,
        market_id=LONG,
        month=STRING,
        date=DATE,
        row_count=LONG,
        negative_rows=LONG,
        **dict.fromkeys(SIGNALS, DOUBLE),
    ),
    order=("grain", "market_id", "month", "date"),
)


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Return the average buy price, wind share and clean spark spread per market and month, to two decimal places."""
    avg_exprs = [
        F.round(avg(source), 2).alias(name) for name, source in SIGNALS.items()
    ]
    monthly_stats = fact.groupBy(
        *MARKET_KEY, truncate_to_month("date").alias("month")
    ).agg(*avg_exprs)
    return monthly_stats.withColumn("month", month_label("month")).orderBy(
        *MARKET_KEY, "month"
    )


def css_range(fact: DataFrame) -> DataFrame:
    """Return one row with the minimum, maximum and average (to two decimal places) clean spark spread."""
    return fact.agg(
        F.min(CSS).alias("min_css"),
        F.max(CSS).alias("max_css"),
        F.round(avg(CSS), 2).alias("avg_css"),
    )


def latest_spreads(
    prices: DataFrame,
    commodities: DataFrame,
    limit: int = 10,
    params: MarketParams = DEFAULTS,
) -> DataFrame:
    """Return spreads for each market's latest ``limit`` price rows, numbered oldest first. Limits before the join."""
    order_cols = ("date", "settlement_period", "record_id")
    latest_df = top_n_per_group(
        drop_null_keys(prices), MARKET_KEY, [desc(name) for name in order_cols], limit
    )
    ranked_df = latest_df.withColumn(
        "row_no",
        row_number().over(Window.partitionBy(*MARKET_KEY).orderBy(*order_cols)),
    )
    return with_spreads(ranked_df, commodities, params).select(
        *MARKET_KEY,
        "row_no",
        "date",
        "settlement_period",
        SBP,
        "spark_spread_gbp_mwh",
        CSS,
    )


def dashboard_rollup(fact: DataFrame) -> DataFrame:
    """Compute row counts and average measures at every grain, from market-day up to the grand total.

    The fact table is pre-aggregated to daily sums and counts, so grouping sets only expand daily
    rows and each average is weighted by fact rows rather than being an average of averages.
    """
    daily_stats = fact.groupBy(*DAY_KEY).agg(
        count("*").alias("row_count"),
        count_if(col(SBP) < 0).alias("negative_rows"),
        *(F.sum(source).alias(f"sum_{source}") for source in SIGNALS.values()),
        *(count(source).alias(f"count_{source}") for source in SIGNALS.values()),
    )
    grouped = daily_stats.withColumn("month", month_label("date")).groupingSets(
        list(GRAINS.values()), *GRAINS["market_day"]
    )
    return grouped.agg(
        _grain_name().alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.sum("negative_rows").alias("negative_rows"),
        *(
            try_divide(F.sum(f"sum_{source}"), F.sum(f"count_{source}")).alias(name)
            for name, source in SIGNALS.items()
        ),
    ).select(*DASHBOARD_ROLLUP.schema.names)


def _grain_name() -> Column:
    def get_grouping_id(keys: tuple[str, ...]) -> int:
        return int(
            "".join("0" if name in keys else "1" for name in GRAINS["market_day"]), 2
        )

    return coalesce(
        *(
            when(grouping_id() == get_grouping_id(keys), grain)
            for grain, keys in GRAINS.items()
        )
    )
