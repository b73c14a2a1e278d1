"""Transports that fetch responses for a DataFrame of requests.

A transport takes rows with a ``url`` and a timeout in seconds, or None. It adds ``status_code``, ``body`` and
``problem``. If no response is received, the status code is null and ``problem`` describes the failure.
"""

import http.client
import math
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.runtime.joins import prefilter_by_keys

Transport = Callable[[DataFrame, float | None], DataFrame]

HTTP_OK = 200
_RESPONSE_SCHEMA = "status_code int, body binary, problem string"
_REQUESTS_PER_THREAD_AND_BATCH = 8


def open_url(url: str, timeout_seconds: float | None) -> tuple[int, bytes | None]:
    """Fetch an ``http``, ``https``, ``ftp`` or ``file`` URL and return the status code and full body."""
    encoded_url = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    try:
        with urllib.request.urlopen(encoded_url, timeout=timeout_seconds) as response:
            return response.status or HTTP_OK, response.read()
    except urllib.error.HTTPError as http_error:
        with http_error:
            return http_error.code, None


@dataclass(frozen=True)
class NetworkTransport:
    """Fetches URLs on the executors, using ``threads`` concurrent connections per task.

    ``links_per_task`` limits the work repeated when a task is retried. Responses are yielded in small batches to limit
    memory usage per task.
    """

    threads: int = 32
    links_per_task: int = 10_000
    opener: Callable[[str, float | None], tuple[int, bytes | None]] = open_url

    def __call__(self, requests: DataFrame, timeout_seconds: float | None) -> DataFrame:
        def fetch_url(url: str) -> tuple[int | None, bytes | None, str | None]:
            try:
                return *self.opener(url, timeout_seconds), None
            except (OSError, ValueError, EOFError, http.client.HTTPException) as error:
                return None, None, f"{type(error).__name__}: {error}"

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            size = self.threads * _REQUESTS_PER_THREAD_AND_BATCH
            with ThreadPoolExecutor(self.threads) as pool:
                for chunk in (
                    batch.slice(start, size)
                    for batch in batches
                    for start in range(0, len(batch), size)
                ):
                    status_codes, bodies, errors = zip(
                        *pool.map(fetch_url, chunk["url"].to_pylist())
                    )
                    yield (
                        chunk.append_column(
                            "status_code", pa.array(status_codes, pa.int32())
                        )
                        .append_column("body", pa.array(bodies, pa.binary()))
                        .append_column("problem", pa.array(errors, pa.string()))
                    )

        # URLs are small but expensive to fetch, so Spark's size-based partitioning would give too little parallelism.
        default_parallelism = requests.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            default_parallelism, math.ceil(requests.count() / self.links_per_task)
        )
        schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
        return requests.repartition(num_partitions, "url").mapInArrow(
            fetch_partition, schema
        )


@dataclass(frozen=True)
class RecordedTransport:
    """Replays responses from a table of ``url``, ``status_code``, ``delay_ms`` and ``body``, e.g. a crawl archive."""

    responses: DataFrame

    def __call__(self, requests: DataFrame, timeout_seconds: float | None) -> DataFrame:
        error = F.when(F.col("status_code").isNull(), "no connection")
        if timeout_seconds is not None:
            error = error.when(F.col("delay_ms") > timeout_seconds * 1000, "timed out")
        return requests.join(
            prefilter_by_keys(self.responses, requests, ["url"]), "url", "left"
        ).select(
            *requests.columns,
            F.when(error.isNull(), F.col("status_code")).alias("status_code"),
            "body",
            error.alias("problem"),
        )
