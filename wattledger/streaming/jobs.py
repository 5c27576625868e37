"""Registry of streaming jobs and their input feeds, keyed by table name."""

from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.feeds import Feeds, FeedStreams
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming import fact, prices, readings, staging

_JOBS = {
    staging.LIVE_PRICES.name: (
        staging.start_price_staging,
        lambda feeds: [feeds.responses()],
    ),
    fact.LIVE_FACT.name: (
        fact.start_live_fact,
        lambda feeds: [
            feeds.prices(),
            feeds.readings(),
            Feeds(feeds.spark, feeds.folder).commodities,
        ],
    ),
    prices.ALERTS.name: (prices.start_alerts, lambda feeds: [feeds.prices()]),
    prices.PAIRS.name: (
        prices.start_pairing,
        lambda feeds: [feeds.prices(), feeds.demand()],
    ),
    readings.LIVE_WIND_SHARE.name: (
        readings.start_wind_share,
        lambda feeds: [feeds.readings()],
    ),
    readings.FEED_SESSIONS.name: (
        readings.start_sessions,
        lambda feeds: [feeds.readings()],
    ),
    readings.FEED_DELAYS.name: (
        readings.start_delay_monitor,
        lambda feeds: [feeds.readings()],
    ),
}

JOB_NAMES = tuple(_JOBS)


def start_named_job(
    name: str, feeds: FeedStreams, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the job that maintains the table ``name``, or resume it from its checkpoint in the warehouse."""
    start_query, get_inputs = _JOBS[name]
    return start_query(*get_inputs(feeds), warehouse, interval)
