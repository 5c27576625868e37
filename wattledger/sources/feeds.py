"""Readers that load feeds with explicit schemas. Each feed is stored as ``NAME.parquet`` in a shared directory."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from wattledger.schemas import DOUBLE, LONG, FEED_SCHEMAS, STRING, TIMESTAMP, schema

BATCH_BYTES = 64 * 2**30

FEED_FILES_SCHEMA = schema(feed=STRING, path=STRING, bytes=LONG, modified_at=TIMESTAMP)

_DATE_COLUMNS = ("settlement_date", "price_date")


def _standardise_column(field: StructField) -> Column:
    if field.name in _DATE_COLUMNS:
        return col(field.name).alias("date")
    if field.dataType == DOUBLE:
        return nanvl(field.name, lit(None)).alias(field.name)
    return col(field.name)


def _standardise_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(*map(_standardise_column, raw_df.schema))


@dataclass(frozen=True)
class Feeds:
    """Batch feed reader that renames the settlement or quote date to ``date`` and converts NaN to null."""

    spark: SparkSession
    folder: str

    def prices(self) -> DataFrame:
        """Read balancing prices, one row per delivered record."""
        return _standardise_columns(self.as_stored("price_records"))

    def prices_below(self, threshold: float) -> DataFrame:
        """Read records with a buy price below ``threshold``, filtering before NaN conversion for predicate pushdown."""
        return _standardise_columns(
            self.as_stored("price_records").filter(col("sbp_gbp_mwh") < threshold)
        )

    def readings(self) -> DataFrame:
        """Read generation data, one row per delivered fuel reading."""
        return _standardise_columns(self.as_stored("fuel_readings"))

    def demand(self) -> DataFrame:
        """Read demand data, one row per delivered record."""
        return _standardise_columns(self.as_stored("demand_records"))

    def commodities(self) -> DataFrame:
        """Read gas and carbon prices, one row per market and quote date."""
        return _standardise_columns(self.as_stored("commodity_days"))

    def responses(self) -> DataFrame:
        """Read saved market data API responses, one row per request attempt."""
        return self.as_stored("api_responses")

    def quote_files(self) -> DataFrame:
        """Read downloaded CSV files of daily quotes, one row per file."""
        return self.as_stored("quote_files")

    def as_stored(self, feed_name: str) -> DataFrame:
        """Read any stored table, including legacy tables, without standardising its columns."""
        return self.spark.read.schema(FEED_SCHEMAS[feed_name]).parquet(
            f"{self.folder}/{feed_name}.parquet"
        )

    def files(self, *feed_names: str) -> DataFrame:
        """List file metadata for the given feeds as ``FEED_FILES_SCHEMA`` rows, without opening the files."""
        listing_dfs = (
            self.spark.read.format("binaryFile")
            .load(f"{self.folder}/{feed_name}.parquet")
            .select(lit(feed_name), "path", "length", "modificationTime")
            for feed_name in feed_names
        )
        return reduce(DataFrame.union, listing_dfs).toDF(*FEED_FILES_SCHEMA.names)


@dataclass(frozen=True)
class FeedFiles(Feeds):
    """Feed reader restricted to specific files, given as ``(feed, path)`` pairs."""

    chosen: tuple[tuple[str, str], ...] = ()

    def as_stored(self, feed_name: str) -> DataFrame:
        paths = [path for feed, path in self.chosen if feed == feed_name]
        if not paths:
            return self.spark.createDataFrame([], FEED_SCHEMAS[feed_name]).limit(0)
        reader = self.spark.read.schema(FEED_SCHEMAS[feed_name])
        return reader.option("basePath", f"{self.folder}/{feed_name}.parquet").parquet(
            *paths
        )


@dataclass(frozen=True)
class FeedStreams(Feeds):
    """Feed reader that exposes each feed as a streaming file source."""

    batch_bytes: int = BATCH_BYTES

    def as_stored(self, feed_name: str) -> DataFrame:
        # Use a glob pattern so that the feed can be either a single file or a directory.
        glob_pattern = f"{self.folder}/{{{feed_name}.parquet}}"
        return create_file_stream_reader(
            self.spark, FEED_SCHEMAS[feed_name], self.batch_bytes
        ).parquet(glob_pattern)


def create_file_stream_reader(
    spark: SparkSession, source_schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader that processes about ``batch_bytes`` per micro-batch."""
    # By default, Spark ignores files over a week older than the newest one, which would skip restored files.
    return spark.readStream.schema(source_schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
