"""The warehouse, a directory of tables, and the specs of the core tables shared by all jobs."""

from pyspark.sql import SparkSession

from wattledger import schemas
from wattledger.schemas import DAY_KEY, PERIOD
from wattledger.sources.folders import Location
from wattledger.sources.scratch import Scratch
from wattledger.sources.tables import Table, TableSpec

STG_SYSTEM_PRICES = TableSpec(
    "stg_system_prices", schemas.STAGED_PRICES, "date", order=PERIOD
)
STG_FUEL_MIX = TableSpec("stg_fuel_mix", schemas.STAGED_FUEL, "date", order=PERIOD)
STG_DEMAND_INDO = TableSpec(
    "stg_demand_indo", schemas.STAGED_DEMAND, "date", order=PERIOD
)
DIM_COMMODITY_PRICES = TableSpec(
    "dim_commodity_prices", schemas.COMMODITIES, "date", order=DAY_KEY
)

# Monthly partitions and files sorted by date and period keep range queries efficient without an index.
FACT_POWER_MARKET = TableSpec(
    "fact_power_market",
    schemas.FACT,
    "date",
    order=("date", "settlement_period", "market_id"),
)

FACT_INPUTS = (STG_SYSTEM_PRICES, STG_FUEL_MIX, DIM_COMMODITY_PRICES)
CORE_TABLES = (*FACT_INPUTS, STG_DEMAND_INDO, FACT_POWER_MARKET)


class Warehouse:
    """A collection of tables under one root directory, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, Scratch(spark).folder.path)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it has been written yet."""
        return Table(spec, self.root)
