"""Key columns and schemas for the stored feeds and core warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MARKET_KEY = ("market_id",)
DAY_KEY = ("market_id", "date")
PERIOD = ("market_id", "date", "settlement_period")

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``columns`` as nullable fields."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


PERIOD_KEY_SCHEMA = schema(market_id=LONG, date=DATE, settlement_period=INT)

_FEED_KEY_SCHEMA = schema(market_id=LONG, settlement_date=DATE, settlement_period=INT)
_LEGACY_KEY_SCHEMA = schema(
    market_id=LONG, settlementdate=STRING, settlementperiod=STRING
)

FEED_SCHEMAS = {
    "price_records": schema(
        _FEED_KEY_SCHEMA,
        record_id=LONG,
        sbp_gbp_mwh=DOUBLE,
        ssp_gbp_mwh=DOUBLE,
        published_at=TIMESTAMP,
    ),
    "fuel_readings": schema(
        _FEED_KEY_SCHEMA,
        fuel_type=STRING,
        generation_mw=DOUBLE,
        reading_at=TIMESTAMP,
        published_at=TIMESTAMP,
    ),
    "demand_records": schema(
        _FEED_KEY_SCHEMA, record_id=LONG, demand_mw=DOUBLE, published_at=TIMESTAMP
    ),
    "commodity_days": schema(
        market_id=LONG,
        price_date=DATE,
        gas_p_per_therm=DOUBLE,
        carbon_eur_per_tco2=DOUBLE,
        eur_gbp=DOUBLE,
    ),
    "api_responses": schema(
        response_id=LONG,
        market_id=LONG,
        dataset=STRING,
        request_date=DATE,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "quote_files": schema(
        file_id=LONG,
        market_id=LONG,
        commodity=STRING,
        file_name=STRING,
        received_at=TIMESTAMP,
        csv_text=STRING,
    ),
    "legacy_system_prices": schema(
        _LEGACY_KEY_SCHEMA, systembuyprice=STRING, systemsellprice=STRING
    ),
    "legacy_fuel_mix": schema(_LEGACY_KEY_SCHEMA, fueltype=STRING, generation=STRING),
    "legacy_demand_indo": schema(_LEGACY_KEY_SCHEMA, demand=STRING),
    "legacy_commodity_prices": schema(
        market_id=LONG, price_date=STRING, gas_p_therm=STRING, carbon_eur_mwh=STRING
    ),
}

STAGED_PRICES = schema(PERIOD_KEY_SCHEMA, sbp_gbp_mwh=DOUBLE, ssp_gbp_mwh=DOUBLE)
STAGED_FUEL = schema(PERIOD_KEY_SCHEMA, fuel_type=STRING, generation_mw=DOUBLE)
STAGED_DEMAND = schema(PERIOD_KEY_SCHEMA, demand_mw=DOUBLE)
COMMODITIES = schema(
    market_id=LONG,
    date=DATE,
    gas_p_per_therm=DOUBLE,
    carbon_eur_per_tco2=DOUBLE,
    eur_gbp=DOUBLE,
)
FACT = schema(
    STAGED_PRICES,
    wind_pct=DOUBLE,
    gas_gbp_mwh=DOUBLE,
    carbon_gbp_mwh=DOUBLE,
    spark_spread_gbp_mwh=DOUBLE,
    clean_spark_spread_gbp_mwh=DOUBLE,
)
