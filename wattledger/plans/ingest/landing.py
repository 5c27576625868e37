"""Export stored responses and quote files, unchanged, to the landing zone that the loaders read."""

import datetime as dt

from pyspark.sql.functions import avg, spark_partition_id

from wattledger.functions.columns import in_date_range
from wattledger.session import small_splits
from wattledger.sources.feeds import Feeds
from wattledger.sources.quotes import export_quote_files
from wattledger.sources.responses import ARCHIVE_PARTITION_COLUMNS, ResponseArchive
from wattledger.sources.warehouse import Warehouse

# Repartitioning shuffles every response body, so only do it if files would average fewer responses than this.
_MIN_RESPONSES_PER_FILE = 16


def land_responses(
    feeds: Feeds,
    warehouse: Warehouse,
    *datasets: str,
    first: dt.date | None = None,
    last: dt.date | None = None
) -> ResponseArchive:
    """Save stored responses to an archive in the warehouse, optionally filtered by dataset and request date."""
    archive = ResponseArchive(
        warehouse.spark, (warehouse.root / "landing" / "responses").path
    )
    responses = feeds.responses().filter(in_date_range("request_date", first, last))
    if datasets:
        responses = responses.filter(responses["dataset"].isin(*datasets))
    with small_splits(warehouse.spark):
        (avg_per_file,) = (
            responses.groupBy(spark_partition_id(), *ARCHIVE_PARTITION_COLUMNS)
            .count()
            .agg(avg("count"))
            .first()
        )
        archive.save(responses, regroup=(avg_per_file or 0) < _MIN_RESPONSES_PER_FILE)
    return archive


def land_quotes(feeds: Feeds, warehouse: Warehouse, commodity: str) -> str:
    """Export one commodity's stored quote files to the warehouse landing zone and return the output path."""
    return export_quote_files(
        feeds.quote_files(), commodity, warehouse.root / "landing" / "quotes"
    )
