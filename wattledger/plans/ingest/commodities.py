"""Build the daily commodity dimension from gas and carbon quote files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    bool_and,
    bool_or,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wattledger.errors import DataQualityError
from wattledger.functions.columns import all_not_null
from wattledger.operators.daily import fill_gaps
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import COMMODITIES, DAY_KEY, LONG, MARKET_KEY, STRING, schema
from wattledger.sources.quotes import CARBON, GAS, parse_quote_lines, read_quote_lines
from wattledger.sources.scratch import Scratch
from wattledger.sources.tables import TableSpec
from wattledger.sources.warehouse import DIM_COMMODITY_PRICES, Warehouse

log = logging.getLogger(__name__)

PRICE_COLUMNS = {GAS: "gas_p_per_therm", CARBON: "carbon_eur_per_tco2"}

QUOTE_FINDINGS = TableSpec(
    "quote_findings",
    schema(
        market_id=LONG,
        commodity=STRING,
        finding=STRING,
        file_id=LONG,
        file_name=STRING,
        line=STRING,
    ),
)

_FINDING_MESSAGES = {
    "skipped_file": "files were skipped for lack of a date or price column",
    "skipped_line": "lines were skipped for lack of a real date",
    "per_mwh_header": "files label carbon per MWh; their prices are taken as per tonne, unconverted",
    "empty_series": "series of a market and commodity hold no price at all",
}


@dataclass(frozen=True)
class CommodityLoadReport:
    """Summary of a load: the dimension row count and the number of findings by type."""

    rows: int
    findings: dict[str, int]


def aggregate_daily_quotes(lines: DataFrame, commodity: str) -> DataFrame:
    """Return the commodity's mean price and non-null price count (``quotes``) per market and date."""
    dated = lines.filter((col("commodity") == commodity) & all_not_null("date"))
    return dated.groupBy(*DAY_KEY).agg(
        avg("price").alias(PRICE_COLUMNS[commodity]), F.count("price").alias("quotes")
    )


def _align_daily_series(lines: DataFrame) -> DataFrame:
    """Align daily mean gas and carbon prices, using conditional aggregation in place of a full outer join."""
    mean_prices = [
        avg(when(col("commodity") == commodity, col("price"))).alias(name)
        for commodity, name in PRICE_COLUMNS.items()
    ]
    return lines.filter(all_not_null("date")).groupBy(*DAY_KEY).agg(*mean_prices)


def build_commodity_dimension(
    lines: DataFrame, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Build gap-filled gas and carbon prices for every date in either series, with the configured EUR/GBP rate.

    Gaps are forward-filled, and leading gaps are backfilled from the earliest price. Markets that
    are missing either series entirely are dropped.
    """
    price_columns = list(PRICE_COLUMNS.values())
    filled = fill_gaps(_align_daily_series(lines), price_columns)
    return filled.filter(all_not_null(*price_columns)).withColumn(
        "eur_gbp", lit(params.eur_gbp)
    )


def build_fill_report(lines: DataFrame) -> DataFrame:
    """Count the quoted, forward-filled, backfilled and unfilled days per market and commodity.

    ``backfilled_days`` use a price from a later date, and ``max_age_days`` is the age of the stalest
    forward-filled price. ``unfilled_days`` belong to a series with no prices, whose market is not loaded.
    """
    series = [
        struct(
            lit(commodity).alias("commodity"),
            when(all_not_null(name), col("date")).alias("quoted_on"),
        )
        for commodity, name in PRICE_COLUMNS.items()
    ]
    last_quote_date = F.max("quoted_on").over(
        Window.partitionBy(*MARKET_KEY, "commodity").orderBy("date")
    )
    commodity_days = _align_daily_series(lines).select(*DAY_KEY, inline(array(*series)))
    age = col("age")
    days_before_first_quote = count_if(age.isNull())
    has_quotes = F.count(age) > 0
    return (
        commodity_days.withColumn("age", datediff("date", last_quote_date))
        .groupBy(*MARKET_KEY, "commodity")
        .agg(
            count_if(age == 0).alias("quoted_days"),
            count_if(age > 0).alias("carried_days"),
            when(has_quotes, days_before_first_quote)
            .otherwise(0)
            .alias("backfilled_days"),
            when(has_quotes, 0)
            .otherwise(days_before_first_quote)
            .alias("unfilled_days"),
            F.max(age).alias("max_age_days"),
        )
    )


def audit_quote_files(files: DataFrame) -> DataFrame:
    """Report the resolved price column and parse failure counts for each stored file."""
    has_line, has_date, has_price = (
        col(name).isNotNull() for name in ("line", "date", "price")
    )
    count_conditions = {
        "line_count": has_line,
        "bad_dates": has_line & ~has_date,
        "null_prices": has_date & ~has_price,
    }
    is_readable = col("price_column").isNotNull()
    return (
        parse_quote_lines(files)
        .groupBy("file_id", "market_id", "commodity", "price_column")
        .agg(
            *(
                when(is_readable, count_if(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
            bool_or(has_date & has_price).alias("usable"),
        )
    )


def quote_findings(
    lines: DataFrame, commodities: Sequence[str] = (GAS, CARBON)
) -> DataFrame:
    """Return findings for skipped files and lines, carbon files labelled per MWh, and series with no prices."""
    file_columns = ("market_id", "commodity", "file_id", "file_name")
    file_finding = when(col("price_column").isNull(), "skipped_file").when(
        col("price_column").contains("/MWh"), "per_mwh_header"
    )
    flagged_files = (
        lines.select(*file_columns, file_finding.alias("finding"))
        .filter(all_not_null("finding"))
        .distinct()
    )
    skipped_lines = lines.filter(all_not_null("line") & col("date").isNull()).select(
        *file_columns, lit("skipped_line").alias("finding"), "line"
    )
    priced_commodities = collect_set(
        when(all_not_null("date", "price"), col("commodity"))
    )
    empty_series = (
        lines.groupBy(*MARKET_KEY)
        .agg(array_except(lit(list(commodities)), priced_commodities).alias("unpriced"))
        .select(
            *MARKET_KEY,
            explode("unpriced").alias("commodity"),
            lit("empty_series").alias("finding"),
        )
    )
    return skipped_lines.unionByName(
        flagged_files, allowMissingColumns=True
    ).unionByName(empty_series, allowMissingColumns=True)


def report_findings(
    lines: DataFrame, warehouse: Warehouse, commodities: Sequence[str] = (GAS, CARBON)
) -> dict[str, int]:
    """Overwrite the findings table, log a warning per finding type, and return the counts by type."""
    table = warehouse.table(QUOTE_FINDINGS)
    table.write(quote_findings(lines, commodities))
    counts = dict(table.read().groupBy("finding").count().collect())
    for finding, count in sorted(counts.items()):
        log.warning(
            "%d %s; see %s", count, _FINDING_MESSAGES[finding], QUOTE_FINDINGS.name
        )
    return counts


def validate_dimension(dimension: DataFrame) -> int:
    """Return the row count, raising ``DataQualityError`` on duplicate (market, date) keys or null values."""
    daily_stats = dimension.groupBy(*DAY_KEY).agg(
        F.count("*").alias("copies"),
        bool_and(all_not_null(*COMMODITIES.names)).alias("filled"),
    )
    row_count, duplicate_days, null_days = daily_stats.agg(
        F.count("*"), count_if(col("copies") > 1), count_if(~col("filled"))
    ).first()
    if duplicate_days or null_days:
        raise DataQualityError(
            f"commodity dimension: {duplicate_days} repeated days, {null_days} days with nulls"
        )
    return row_count


def load_quote_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    params: MarketParams = DEFAULTS,
    strict: bool = False,
) -> CommodityLoadReport:
    """Replace the dimension rows of every market whose quote lines contain both a gas and a carbon series.

    Other markets keep their existing rows. With ``strict``, a missing series or an empty result raises
    ``DataQualityError`` before the dimension is modified.
    """
    table = warehouse.table(DIM_COMMODITY_PRICES)
    with Scratch(warehouse.spark) as scratch:
        lines = scratch.keep(lines)
        findings = report_findings(lines, warehouse)
        dimension = scratch.keep(build_commodity_dimension(lines, params))
        row_count = validate_dimension(dimension)
        if not row_count or "empty_series" in findings:
            message = (
                "some markets lack a gas or carbon series"
                if row_count
                else "the quote files give no rows"
            )
            if strict:
                raise DataQualityError(message)
            log.error("%s; their earlier rows stay in %s", message, table.spec.name)
        table.replace_matching(dimension, MARKET_KEY)
    return CommodityLoadReport(row_count, findings)


def load_commodities(
    warehouse: Warehouse,
    gas_path: str,
    carbon_path: str,
    *,
    market_id: int | None = None,
    params: MarketParams = DEFAULTS,
    strict: bool = False,
) -> CommodityLoadReport:
    """Read the gas and carbon CSV files and load them with :func:`load_quote_lines`.

    Each path is a file, glob or directory, either for the given ``market_id`` or with ``market_id=N`` partitions.
    """
    lines = read_quote_lines(warehouse.spark, gas_path, carbon_path, market_id)
    return load_quote_lines(lines, warehouse, params, strict)
