"""Archive, classify and parse market data API responses.

A valid body has the form ``{"data": [record, ...]}``. A request covers one dataset for one market
and day. If it was made more than once, the latest valid response is used.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    from_json,
    inline_outer,
    json_array_length,
    json_object_keys,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from wattledger.functions.columns import in_date_range
from wattledger.functions.parsing import parse_iso_day, parse_number, parse_period
from wattledger.operators.periods import latest
from wattledger.schemas import FEED_SCHEMAS, STRING, schema
from wattledger.sources.feeds import create_file_stream_reader
from wattledger.sources.fields import Field, first_validation_error
from wattledger.sources.folders import Location

PRICE_DATASET = "system-prices"
FUEL_DATASET = "FUELINST"
DEMAND_DATASET = "INDO"
DATASETS = (PRICE_DATASET, FUEL_DATASET, DEMAND_DATASET)

REQUEST_KEY = ("market_id", "dataset", "request_date")
FETCH_ORDER = ("fetched_at", "response_id")

# Mappings from API field names to staging columns.
_KEY_FIELDS = (
    Field("date", ("settlementDate",), parse_iso_day, required=True),
    Field("settlement_period", ("settlementPeriod",), parse_period, required=True),
)
PRICE_FIELDS = (
    *_KEY_FIELDS,
    Field("sbp_gbp_mwh", ("systemBuyPrice",), parse_number),
    Field("ssp_gbp_mwh", ("systemSellPrice",), parse_number),
)
FUEL_FIELDS = (
    *_KEY_FIELDS,
    Field("fuel_type", ("fuelType",), required=True),
    Field("generation_mw", ("generation",), parse_number),
)
DEMAND_FIELDS = (
    *_KEY_FIELDS,
    Field("demand_mw", ("demand", "nationalDemand"), parse_number),
)

_RESPONSE_SCHEMA = FEED_SCHEMAS["api_responses"]
# `fuels` holds the fuel filter of a generation request, and is null for an unfiltered response.
_ARCHIVE_SCHEMA = schema(_RESPONSE_SCHEMA, fuels=ArrayType(STRING))
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# The default format truncates fetch timestamps to milliseconds, which could reorder two attempts.
_ARCHIVE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
ARCHIVE_PARTITION_COLUMNS = ("dataset", "request_date")
# Gzip files are not splittable and decompress to many times their size.
_RESPONSES_PER_FILE = 200


@dataclass(frozen=True)
class ResponseArchive:
    """JSON Lines archive of responses, partitioned by dataset and request date. New files are gzipped."""

    spark: SparkSession
    path: str

    def create(self) -> None:
        """Create the archive if needed. Reading a missing archive fails, so a mistyped path cannot empty a table."""
        Location(self.spark, self.path).make_folder()

    def save(
        self, responses_df: DataFrame, fuels: Sequence[str] = (), regroup: bool = True
    ) -> None:
        """Append responses, recording any ``fuels`` filter on generation requests. Saved responses are immutable.

        With ``regroup=False``, the rebalance shuffle is skipped and each task writes to every partition it has rows for.
        """
        output_df = responses_df.select(*_RESPONSE_SCHEMA.names)
        if fuels:
            output_df = output_df.withColumn(
                "fuels", when(col("dataset") == FUEL_DATASET, lit(list(fuels)))
            )
        if regroup:
            output_df = output_df.hint("rebalance", *ARCHIVE_PARTITION_COLUMNS)
        writer = output_df.write.mode("append").options(
            maxRecordsPerFile=_RESPONSES_PER_FILE, **_ARCHIVE_OPTIONS
        )
        writer.partitionBy(*ARCHIVE_PARTITION_COLUMNS).json(
            self.path, compression="gzip"
        )

    def read(
        self,
        dataset: str | None = None,
        first: dt.date | None = None,
        last: dt.date | None = None,
        fuels: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read responses for one or all datasets over a range of request dates, pruning other partitions.

        A fuel-filtered response is excluded unless it covers all of ``fuels`` (``None`` or empty means
        every fuel). This prevents a day's partial generation data from being treated as complete.
        """
        responses_df = (
            self.spark.read.schema(_ARCHIVE_SCHEMA)
            .options(mode="FAILFAST", **_ARCHIVE_OPTIONS)
            .json(self.path)
        )
        if dataset is not None:
            responses_df = responses_df.filter(col("dataset") == dataset)
        return _filter_by_fuel_coverage(
            responses_df.filter(in_date_range("request_date", first, last)), fuels
        )

    def stream(self) -> DataFrame:
        """Read the archive as a file stream, excluding fuel-filtered responses."""
        reader = create_file_stream_reader(self.spark, _ARCHIVE_SCHEMA).options(
            mode="FAILFAST", **_ARCHIVE_OPTIONS
        )
        return _filter_by_fuel_coverage(reader.json(self.path), None)

    def records(
        self,
        dataset: str,
        first: dt.date | None = None,
        last: dt.date | None = None,
        fuels: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return a dataset's valid, typed records for a range of request dates.

        ``fuels`` filters the generation dataset by exact fuel name; ``None`` or empty means all fuels.
        """
        entries_df = get_current_entries(
            self.read(dataset, first, last, fuels), dataset, fuels
        )
        return usable(entries_df).select(
            "market_id", *(field.name for field in get_dataset_fields(dataset))
        )


def _filter_by_fuel_coverage(
    archive_df: DataFrame, fuels: Sequence[str] | None
) -> DataFrame:
    covers_fuels = col("fuels").isNull()
    if fuels:
        covers_fuels |= size(array_except(lit(list(fuels)), "fuels")) == 0
    return archive_df.filter(covers_fuels).select(*_RESPONSE_SCHEMA.names)


def get_dataset_fields(dataset: str) -> tuple[Field, ...]:
    """Return a dataset's field mappings, defaulting to those shared by all of the API's demand datasets."""
    return {PRICE_DATASET: PRICE_FIELDS, FUEL_DATASET: FUEL_FIELDS}.get(
        dataset, DEMAND_FIELDS
    )


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each body with a ``verdict`` and, for valid responses, its ``records`` as JSON strings.

    The verdict is the first match among ``http_error`` (connection failure or status >= 400),
    ``bad_json`` (not a single complete JSON object), ``no_data`` (no ``data`` key holding an array or
    null), ``empty`` and ``ok``. The last two are valid.
    """
    is_http_success = coalesce(col("http_status") < 400, lit(False))
    # The object wrapper in `_parse_body` would accept trailing members after the body; an array rejects them.
    is_single_json_value = (
        json_array_length(concat(lit("["), col("body"), lit(",0]"))) == 2
    )
    parsed_df = responses_df.withColumn(
        "_parsed",
        when(is_http_success & is_single_json_value, _parse_body("array<string>")),
    )
    records = col("_parsed.body.data")
    # Only the few bodies without a data array reach the branches that reparse the JSON.
    json_keys = json_object_keys("body")
    verdict = (
        when(~is_http_success, "http_error")
        .when(col("_parsed.complete").isNull(), "bad_json")
        .when(records.isNotNull(), when(size(records) > 0, "ok").otherwise("empty"))
        .when(json_keys.isNull(), "bad_json")
        .when(
            array_contains(json_keys, "data")
            & _parse_body("string")["body"]["data"].isNull(),
            "empty",
        )
        .otherwise("no_data")
    )
    well_formed_records = when(col("_parsed.complete"), records)
    return parsed_df.withColumns(
        {"verdict": verdict, "records": well_formed_records}
    ).drop("body", "_parsed")


def _parse_body(data_type: str) -> Column:
    # Spark's JSON functions ignore anything after the first value. Append a sentinel field, which the
    # parser only reaches if the body is complete and has no trailing value.
    wrapped_json = concat(lit('{"body":'), col("body"), lit(',"complete":true}'))
    return from_json(
        wrapped_json,
        f"body struct<data: {data_type}>, complete boolean",
        _STRICT_JSON_OPTIONS,
    )


def is_valid_response() -> Column:
    """Return a predicate matching valid classified responses, including those with no records."""
    return col("verdict").isin("ok", "empty")


def drop_superseded(classified_df: DataFrame) -> DataFrame:
    """Keep the latest valid response per request, plus all invalid responses for reporting."""
    keyed_df = classified_df.withColumn(
        "_bad_id", when(~is_valid_response(), col("response_id"))
    )
    return latest(
        keyed_df,
        [*REQUEST_KEY, "_bad_id"],
        FETCH_ORDER,
        [*FETCH_ORDER, "verdict", "records"],
    ).drop("_bad_id")


def explode_responses(classified_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode responses into *entries*: one per record of a valid response, and one per invalid response.

    Each entry has its response's identifiers and, if it is a record, its ``position`` and typed ``fields``.
    Rejected entries also have a ``reason`` and the raw JSON ``record``.
    """
    id_columns = ["response_id", *REQUEST_KEY]
    record_schema = schema(
        **{source: STRING for field in fields for source in field.sources}
    )
    json_records = when(is_valid_response(), col("records")).otherwise(
        array(lit(None).cast("string"))
    )
    records_df = classified_df.select(
        *id_columns, "verdict", posexplode(json_records).alias("position", "record")
    )
    # Use a generator so the JSON is parsed once; a projection would be inlined into each downstream filter.
    raw_df = records_df.select(
        "*", inline_outer(array(from_json("record", record_schema)))
    )
    typed_df = raw_df.select(*records_df.columns, *(field.column() for field in fields))
    return (
        typed_df.withColumn(
            "reason",
            when(is_valid_response(), first_validation_error(fields)).otherwise(
                col("verdict")
            ),
        )
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
        .withColumn("position", when(is_valid_response(), col("position")))
        .drop("verdict")
    )


def get_current_entries(
    responses_df: DataFrame, dataset: str, fuels: Sequence[str] | None = None
) -> DataFrame:
    """Return the entries for one dataset, excluding superseded responses and unrequested fuels."""
    current_df = drop_superseded(
        classify_responses(responses_df.filter(col("dataset") == dataset))
    )
    entries_df = explode_responses(current_df, get_dataset_fields(dataset))
    if fuels and dataset == FUEL_DATASET:
        entries_df = entries_df.filter(
            col("fuel_type").isin(*fuels) | col("fuel_type").isNull()
        )
    return entries_df


def usable(entries_df: DataFrame) -> DataFrame:
    """Return the entries that passed validation and can be staged."""
    return entries_df.filter(col("reason").isNull())


def get_rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries that failed validation."""
    return entries_df.filter(col("reason").isNotNull())
