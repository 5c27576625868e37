"""Requests to the live market data service, made from the executors."""

import datetime as dt
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    replace,
    shiftrightunsigned,
    url_encode,
    when,
    xxhash64,
)

from wattledger.schemas import DATE, INT, LONG, STRING, TIMESTAMP, schema
from wattledger.sources.responses import FUEL_DATASET, PRICE_DATASET, REQUEST_KEY

# The public balancing-market data service of Great Britain.
GB_SERVICE_URL = "https://data.elexon.co.uk/bmrs/api/v1"
TIMEOUT_SECONDS = 20

Transport = Callable[[str], tuple[int | None, str | None]]

_FETCH_RESULT_SCHEMA = schema(
    market_id=LONG,
    dataset=STRING,
    request_date=DATE,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)


def http_transport(timeout: float = TIMEOUT_SECONDS) -> Transport:
    """A function from a URL to its status and body. A failed connection gives two ``None``."""

    def get(url: str) -> tuple[int | None, str | None]:
        try:
            try:
                answer = urllib.request.urlopen(url, timeout=timeout)
            except urllib.error.HTTPError as refusal:
                answer = refusal
            with answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None

    return get


@dataclass(frozen=True)
class Service:
    """Where and how to ask.

    Attributes:
        base_url: The root of the service. ``{market_id}`` in it is replaced for each request.
        transport: Makes one request.
        connections: The most requests in flight at once, whatever the size of the cluster.
        fuels: Fuels to ask for; empty means all.
    """

    base_url: str = GB_SERVICE_URL
    transport: Transport = field(default_factory=http_transport)
    connections: int = 8
    fuels: Sequence[str] = ()

    def url(self) -> Column:
        """The URL of a request. Demand is asked for by UTC day of publication, the rest by settlement date."""
        dataset = col("dataset")
        day = col("request_date").cast("string")
        prices = format_string("balancing/settlement/system-prices/%s?format=json", day)
        fuel = format_string(
            "datasets/%1$s?format=json&settlementDateFrom=%2$s&settlementDateTo=%2$s%3$s",
            dataset,
            day,
            lit("".join(f"&{urlencode({'fuelType': name})}" for name in self.fuels)),
        )
        demand = format_string(
            "datasets/%1$s?format=json&publishDateTimeFrom=%2$sT00:00:00Z&publishDateTimeTo=%2$sT23:59:59Z",
            url_encode(dataset),
            day,
        )
        path = (
            when(dataset == PRICE_DATASET, prices)
            .when(dataset == FUEL_DATASET, fuel)
            .otherwise(demand)
        )
        root = replace(
            lit(self.base_url.rstrip("/")),
            lit("{market_id}"),
            col("market_id").cast("string"),
        )
        return concat(root, lit("/"), path)

    def fetch(self, requests: DataFrame) -> DataFrame:
        """One response per request, failures included. Every action asks again, so save the result first."""
        transport = self.transport

        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for *request, url in batch.itertuples(index=False):
                    status, body = transport(url)
                    yield pd.DataFrame(
                        [(*request, dt.datetime.now(dt.UTC), status, body)]
                    )

        addressed = requests.select(*REQUEST_KEY, self.url().alias("url")).repartition(
            self.connections, *REQUEST_KEY
        )
        answers = addressed.mapInPandas(ask, _FETCH_RESULT_SCHEMA)
        return answers.select(
            shiftrightunsigned(xxhash64(*REQUEST_KEY, "fetched_at"), 1).alias(
                "response_id"
            ),
            "*",
        )
