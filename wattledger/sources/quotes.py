"""Read CSV files of daily gas and carbon quotes, using each file's own header.

Spark's CSV reader applies one header to every file in a load and would silently misalign columns
across vendor layouts. Files are therefore read whole, and each line is parsed using its file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from wattledger.functions.parsing import (
    parse_number,
    parse_quote_day,
    split_csv_line,
    unquote,
)
from wattledger.schemas import LONG, STRING, schema
from wattledger.sources.folders import Location

GAS = "gas"
CARBON = "carbon"

# Header names for the quote date and each commodity's price. Price headers are in priority order.
DATE_HEADER = "Date"
PRICE_HEADERS = {
    GAS: ("Price",),
    CARBON: ("Price (EUR/t)", "Price (EUR/tonne)", "Price (EUR/MWhe)", "Price"),
}

_BYTE_ORDER_MARK = r"^\x{FEFF}"

_BUNDLE_SUFFIX = ".jsonl"
_BUNDLE_SCHEMA = schema(
    file_id=LONG, file_name=STRING, market_id=LONG, commodity=STRING, csv_text=STRING
)


def read_quote_files(
    spark: SparkSession, path: str, commodity: str, market_id: int | None = None
) -> DataFrame:
    """Return one row per CSV file: ``file_id``, ``file_name``, ``market_id``, ``commodity`` and the full ``csv_text``.

    ``path`` may be a file, glob pattern or directory. Either pass a ``market_id`` for all files or
    store them in ``market_id=N`` partition directories. Standalone files have a null ``file_id``. A path
    ending in ``.jsonl`` is a bundle of downloads written by :func:`export_quote_files`, in which case
    ``market_id`` filters it to one market.
    """
    if path.rstrip("/").endswith(_BUNDLE_SUFFIX):
        bundle_df = (
            spark.read.schema(_BUNDLE_SCHEMA).option("mode", "FAILFAST").json(path)
        )
        commodity_filter = col("commodity") == commodity
        return bundle_df.filter(
            commodity_filter
            if market_id is None
            else commodity_filter & (col("market_id") == market_id)
        )
    files_df = spark.read.format("binaryFile").load(path)
    if (
        market_id is None
        and "market_id" not in files_df.columns
        and not files_df.isEmpty()
    ):
        raise ValueError(
            f"{path}: quote files need a market_id argument or market_id=N folders"
        )
    use_partition_column = market_id is None and "market_id" in files_df.columns
    return files_df.select(
        lit(None).cast("long").alias("file_id"),
        col("path").alias("file_name"),
        (col("market_id") if use_partition_column else lit(market_id))
        .cast("long")
        .alias("market_id"),
        lit(commodity).alias("commodity"),
        col("content").cast("string").alias("csv_text"),
    )


def read_quote_lines(
    spark: SparkSession, gas_path: str, carbon_path: str, market_id: int | None = None
) -> DataFrame:
    """Read the gas and carbon quote files and parse them with :func:`parse_quote_lines`."""
    gas_df = read_quote_files(spark, gas_path, GAS, market_id)
    return parse_quote_lines(
        gas_df.unionByName(read_quote_files(spark, carbon_path, CARBON, market_id))
    )


def export_quote_files(
    files_df: DataFrame, commodity: str, output_dir: Location
) -> str:
    """Export one commodity's downloads as a JSON Lines bundle. The output file count scales with data size."""
    path = (output_dir / f"{commodity}{_BUNDLE_SUFFIX}").path
    files_df.filter(col("commodity") == commodity).select(
        *_BUNDLE_SCHEMA.names
    ).write.json(path)
    return path


def parse_quote_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``csv_text`` into one row per non-empty data line.

    Each row has the file's ``price_column``, the raw ``line``, and its ``date`` and ``price`` (null if
    unparseable). A file with no data lines yields one row with a null ``line``. If the header
    lacks a date or price column, both ``line`` and ``price_column`` are null.
    """
    lines = split(regexp_replace("csv_text", _BYTE_ORDER_MARK, ""), r"\r?\n")
    with_headers_df = (
        files_df.withColumn("_lines", lines)
        .withColumn("_headers", transform(split_csv_line(get("_lines", 0)), unquote))
        .withColumn("price_column", _price_column())
    )
    data_lines = array_remove(F.slice("_lines", 2, size("_lines")), "")
    metadata_columns = [
        *(name for name in files_df.columns if name != "csv_text"),
        "price_column",
    ]
    with_indices_df = with_headers_df.select(
        *metadata_columns,
        (array_position("_headers", DATE_HEADER) - 1).cast("int").alias("_date_at"),
        (array_position("_headers", col("price_column")) - 1)
        .cast("int")
        .alias("_price_at"),
        when(col("price_column").isNotNull(), data_lines).alias("_body"),
    )
    exploded_df = with_indices_df.withColumn("line", explode_outer("_body")).withColumn(
        "_fields", split_csv_line(col("line"))
    )
    raw_quotes_df = exploded_df.select(
        *metadata_columns,
        "line",
        unquote(get("_fields", "_date_at")).alias("date"),
        _strip_thousands_separators(unquote(get("_fields", "_price_at"))).alias(
            "price"
        ),
    )
    return raw_quotes_df.withColumns(
        {"date": parse_quote_day(col("date")), "price": parse_number(col("price"))}
    )


def _price_column() -> Column:
    candidates = [
        when(
            (col("commodity") == commodity) & array_contains("_headers", header), header
        )
        for commodity, headers in PRICE_HEADERS.items()
        for header in headers
    ]
    return when(array_contains("_headers", DATE_HEADER), coalesce(*candidates))


def _strip_thousands_separators(price: Column) -> Column:
    # Carbon files may use a comma as the decimal separator, so removing it would inflate the price.
    return when(col("commodity") == GAS, replace(price, lit(","))).otherwise(price)
