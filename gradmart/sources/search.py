"""Transports for fetching responses from the job search service.

A transport maps a DataFrame of requests to a DataFrame of responses, so neither has to fit on one machine.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from http.client import HTTPException, HTTPResponse
from pathlib import Path
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.operators.joins import Lookup
from gradmart.operators.numbering import with_row_number

REQUEST_KEY = ("country_code", "city_name", "page")

# Placeholder URL on a reserved domain, for plans and recordings that are not tied to a real service.
EXAMPLE_SERVICE_URL = "https://jobs.example"

_HEADERS = {
    "Accept": "application/json",
    "Content-Type": "application/json",
    "User-Agent": "gradmart",
}


class Transport(Protocol):
    """Interface for sending requests to the service at ``service_url``.

    ``origin`` indicates whether responses are ``live`` or ``recorded``. Jobs persist responses after every
    ``requests_per_slice`` requests, or in a single batch if it is ``None`` because requests are free to repeat.
    """

    service_url: str
    origin: str
    requests_per_slice: int | None

    def send(self, requests_df: DataFrame, page: int) -> DataFrame:
        """Request one ``page`` for each row (``country_code``, ``city_name``, ``url`` and any other columns).

        Adds ``status`` and ``body``, both null on a transport failure. The result is lazy, so materialize it before
        reusing it.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded responses from a table, to rebuild from an earlier crawl without calling the service."""

    pages: DataFrame
    service_url: str = EXAMPLE_SERVICE_URL
    origin = "recorded"
    requests_per_slice = None

    def send(self, requests_df: DataFrame, page: int) -> DataFrame:
        """Join each request to its latest recorded response. Unmatched requests are treated as transport failures."""
        join_keys = ["country_code", "city_name"]
        recorded_df = self._repeated.attach(
            self.pages.filter(F.col("page") == page), ["response_id"]
        )
        responses_df = recorded_df.filter(
            "last_id IS NULL OR last_id = response_id"
        ).select(*join_keys, "status", "body")
        # Use the requests as the build side of a shuffle hash join, so response bodies are neither sorted nor broadcast.
        return requests_df.hint("shuffle_hash").join(responses_df, join_keys, "left")

    @cached_property
    def _repeated(self) -> Lookup:
        """Lookup of the latest response ID for each request that was recorded more than once."""
        request_stats_df = self.pages.groupBy(*REQUEST_KEY).agg(
            F.max("response_id").alias("last_id"), F.count("*").alias("times")
        )
        return Lookup(request_stats_df.filter("times > 1").drop("times"), REQUEST_KEY)


@dataclass(frozen=True)
class HttpTransport:
    """Calls the live service from the executors.

    ``credentials`` are query parameters added only at send time, so they never appear in rows, plans or logs.
    ``pages_per_second`` is a cluster-wide rate limit (``None`` disables it): requests are partitioned across
    ``connections`` tasks, each with an equal share of the rate. Failed requests are not retried. If an executor is
    lost, Spark resends the requests of its unfinished tasks, and only one response per request is kept.
    """

    service_url: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    pages_per_second: float | None = 1.0
    connections: int = 4
    timeout_seconds: float = 30.0
    open_url: Callable[..., HTTPResponse] = field(default=urlopen, repr=False)
    requests_per_slice: int = 300
    origin = "live"

    def send(self, requests_df: DataFrame, page: int) -> DataFrame:
        """Send a GET request to each row's ``url``, which already includes the page number."""
        repartitioned_df = requests_df.repartition(self.connections, "url").withColumn(
            "_connection", F.spark_partition_id()
        )
        responses_df = repartitioned_df.mapInArrow(
            self._call_in_turn,
            f"{repartitioned_df.schema.toDDL()}, status int, body string",
        )
        return responses_df.drop("_connection")

    def _call_in_turn(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                self._await_turn(batch["_connection"][index].as_py())
                status, body = self._get(url)
                response_row = batch.slice(index, 1).append_column(
                    "status", pa.array([status], pa.int32())
                )
                yield response_row.append_column("body", pa.array([body], pa.string()))

    def _await_turn(self, connection_id: int) -> None:
        """Throttle by sleeping until this connection's next wall-clock slot. Also staggers tasks that start together."""
        if self.pages_per_second is not None:
            slot_seconds = 1 / self.pages_per_second
            time.sleep(
                (connection_id * slot_seconds - time.time())
                % (self.connections * slot_seconds)
            )

    def _get(self, url: str) -> tuple[int | None, str | None]:
        request = Request(
            f"{url}&{urlencode(self.credentials)}" if self.credentials else url,
            headers=_HEADERS,
        )
        try:
            with self._open(request) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, HTTPException):
            # The error message may contain the URL with its credentials, so do not re-raise or log it.
            return None, None

    def _open(self, request: Request) -> HTTPResponse | HTTPError:
        try:
            return self.open_url(request, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


def batch_requests(
    requests_df: DataFrame, order: Sequence[str], transport: Transport
) -> Iterator[DataFrame]:
    """Yield requests in batches, so that each batch's responses can be persisted before the next is sent."""
    batch_size = transport.requests_per_slice
    if batch_size is None:
        yield requests_df
        return
    numbered_df = with_row_number(requests_df, order, "_turn", start=0)
    for offset in range(0, numbered_df.count(), batch_size):
        yield numbered_df.filter(
            F.col("_turn").between(offset, offset + batch_size - 1)
        ).drop("_turn")


def read_secrets(path: str | None) -> dict[str, str]:
    """Load secrets from a JSON file, or return an empty dict if no ``path`` is given."""
    return json.loads(Path(path).read_text()) if path else {}


def configured_service(spark: SparkSession) -> HttpTransport | None:
    """The live service that the session's ``spark.gradmart.search.*`` settings describe, if they name its ``url``."""

    def get_setting(name: str, default: float | None = None) -> str | float | None:
        return spark.conf.get(f"spark.gradmart.search.{name}", None) or default

    if not get_setting("url"):
        return None
    return HttpTransport(
        get_setting("url"),
        read_secrets(get_setting("credentialsFile")),
        float(get_setting("pagesPerSecond", HttpTransport.pages_per_second)),
        int(get_setting("connections", HttpTransport.connections)),
        float(get_setting("timeoutSeconds", HttpTransport.timeout_seconds)),
    )
