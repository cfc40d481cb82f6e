"""Send a DataFrame of requests and persist the responses."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched
from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, TimestampType

from assaylake.distributed.ranking import first_per_group
from assaylake.runtime import default_settings, materialize, register_pickle_by_value
from assaylake.schemas import INT, LONG, TEXT, record
from assaylake.sources import filesystem
from assaylake.sources.transports import (
    TOLERANT_POLICY,
    RetryPolicy,
    Transport,
    http_transport,
    send_with_retries,
)

register_pickle_by_value(__name__)

FETCH_RESULT = record(
    request_id=LONG,
    request_key=TEXT,
    attempts=INT,
    succeeded=BooleanType(),
    body=TEXT,
    error=TEXT,
    fetched_at=TimestampType(),
)

DEFAULT_CONCURRENCY = 8
REQUESTS_PER_SENDER = 5_000

# Response bodies can be several megabytes, so keep each task's input and output batches small.
_RESPONSES_PER_BATCH = 200
_BATCH_BYTES = 1 << 21


class FetchError(RuntimeError):
    """Raised when a required request fails. Responses fetched so far remain stored."""


@dataclass(frozen=True)
class Fetcher:
    """Send up to ``concurrency`` requests at once, using multiple threads per task if that exceeds the core count.

    Responses are committed roughly every ``requests_per_commit`` requests, which bounds how many are resent after a
    crash. The default scales with ``concurrency``. If given, ``recordings`` holds the recorded ``replies`` for each
    ``request_key``.
    """

    transport: Transport = http_transport
    policy: RetryPolicy = TOLERANT_POLICY
    concurrency: int = DEFAULT_CONCURRENCY
    requests_per_commit: int = 0
    recordings: DataFrame | None = None

    def fetch(
        self, requests: DataFrame, path: str, resend_failed: bool = False
    ) -> DataFrame:
        """Send the ``requests`` with no response at ``path`` yet, then return the stored response for every request.

        Requests need a unique ``request_id``, a ``request_key`` and any columns the transport reads. Failed requests
        are resent only if ``resend_failed`` or ``policy.stop_on_failure`` is set. The response store is append-only.
        """
        spark = requests.sparkSession
        filesystem.make_folder(spark, path)

        def read_responses(request_subset: DataFrame) -> DataFrame:
            stored = (
                spark.read.schema(FETCH_RESULT)
                .parquet(path)
                .join(request_subset, "request_id", "semi")
            )
            return first_per_group(
                stored, ["request_id"], [desc("succeeded"), desc("fetched_at")]
            )

        skip_failed = not (resend_failed or self.policy.stop_on_failure)
        completed = (
            spark.read.schema(FETCH_RESULT)
            .parquet(path)
            .where(col("succeeded") | lit(skip_failed))
        )
        pending = requests.join(completed, "request_id", "anti")
        commits = math.ceil(
            pending.count()
            / (self.requests_per_commit or REQUESTS_PER_SENDER * self.concurrency)
        )
        if self.recordings is not None:
            pending = pending.join(self.recordings, "request_key", "left")
        if commits:
            threads = math.ceil(
                self.concurrency / spark.sparkContext.defaultParallelism
            )
            tasks = self.concurrency // threads
            for files in batched(
                materialize(
                    pending.repartition(commits * tasks, "request_id")
                ).inputFiles(),
                tasks,
            ):
                request_batch = spark.read.schema(pending.schema).parquet(*files)
                with default_settings(
                    spark,
                    {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)},
                ):
                    self._send_all(
                        request_batch.repartition(tasks), threads
                    ).write.parquet(path, mode="append")
                if self.policy.stop_on_failure:
                    _require_success(read_responses(request_batch))
        return read_responses(requests)

    def _send_all(self, requests: DataFrame, threads: int) -> DataFrame:
        transport = self.transport
        policy = self.policy
        schema = to_arrow_schema(FETCH_RESULT)

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stop_event = Event()

            def send_request(request: dict) -> dict | None:
                if stop_event.is_set():
                    return None
                response = {
                    **request,
                    **send_with_retries(request, transport, policy),
                    "fetched_at": datetime.now(UTC),
                }
                # Raising here would make Spark retry the task and resend its requests.
                if policy.stop_on_failure and not response["succeeded"]:
                    stop_event.set()
                return {name: response.get(name) for name in schema.names}

            pending = (
                batch.slice(row, 1).to_pylist()[0]
                for batch in batches
                for row in range(batch.num_rows)
            )
            for response_batch in _batch_responses(
                filter(None, _map_in_threads(send_request, pending, threads))
            ):
                yield pa.RecordBatch.from_pylist(response_batch, schema)
            # Spark keeps idle workers alive, so release unused memory that their Arrow pools would otherwise retain.
            pa.default_memory_pool().release_unused()

        return requests.mapInArrow(send_batches, FETCH_RESULT)


def _map_in_threads(
    send: Callable[[dict], dict | None], requests: Iterable[dict], threads: int
) -> Iterator[dict | None]:
    """Yield the results of ``send`` in no guaranteed order, consuming a request only when a thread is free."""
    with ThreadPoolExecutor(threads) as pool:
        in_flight = set()
        for request in requests:
            in_flight.add(pool.submit(send, request))
            if len(in_flight) == threads:
                done, in_flight = wait(in_flight, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in in_flight)


def _batch_responses(responses: Iterable[dict]) -> Iterator[list[dict]]:
    batch, total_body_size = [], 0
    for response in responses:
        batch.append(response)
        total_body_size += len(response["body"] or "")
        if total_body_size >= _BATCH_BYTES or len(batch) == _RESPONSES_PER_BATCH:
            yield batch
            batch, total_body_size = [], 0
    if batch:
        yield batch


def _require_success(responses: DataFrame) -> None:
    failure = responses.where(~col("succeeded")).select("request_key", "error").first()
    if failure is not None:
        raise FetchError(
            f"The request for {failure.request_key} failed: {failure.error}"
        )
