"""Geocoding provider calls that run inside Spark tasks.

This module is shipped to the executors with the tasks, so it imports nothing else from the package.
"""

import json
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext

Client = Callable[[str | None], list]
ClientFactory = Callable[[], Client]

_MAX_ATTEMPTS = 4
_TIMEOUT_S = 30
# Values of the `status` field in the web service's response body.
_SUCCESS_STATUSES = ("OK", "ZERO_RESULTS")
_RETRYABLE_STATUSES = ("OVER_QUERY_LIMIT", "UNKNOWN_ERROR")


class _RateLimitedWorker:
    """A client throttled to its share of the rate limit. Retries also count against the limit."""

    def __init__(self, client: Client, min_interval_s: float, backoff_s: float):
        self._client = client
        self._spacing_s = min_interval_s
        self._backoff_s = backoff_s
        self._next_call = time.monotonic() + min_interval_s

    def ask(self, address: str | None) -> tuple[str | None, str | None]:
        """Geocode an address, retrying transient errors. Return `(response_json, None)` or `(None, error)`."""
        for attempt in range(_MAX_ATTEMPTS):
            self._wait_for_turn()
            try:
                results = self._client(address)
                if not isinstance(results, list):
                    raise TypeError(
                        f"expected a list of results, got {type(results).__name__}"
                    )
                return json.dumps(results, allow_nan=False), None
            except Exception as error:
                error_message = f"{type(error).__name__}: {error}"
                if not isinstance(error, (ConnectionError, TimeoutError)):
                    break
                self._next_call = max(
                    self._next_call, time.monotonic() + self._backoff_s * 2**attempt
                )
        return None, error_message

    def _wait_for_turn(self) -> None:
        wait_s = self._next_call - time.monotonic()
        if wait_s > 0:
            time.sleep(wait_s)
        self._next_call = time.monotonic() + self._spacing_s


@dataclass(frozen=True)
class ProviderPool:
    """Distributes `workers` across `tasks`. Calls are I/O-bound, so each task runs its workers as threads."""

    make_client: ClientFactory
    workers: int
    tasks: int
    calls_per_second: float = 0
    backoff_s: float = 0.5

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Geocode one task's `address` batches, yielding batches of `address`, `response` and `error_code`."""
        num_threads = len(
            range(
                TaskContext.get().partitionId() % self.tasks, self.workers, self.tasks
            )
        )
        min_interval_s = (
            self.workers / self.calls_per_second if self.calls_per_second else 0
        )
        thread_local = threading.local()

        def geocode(address: str | None) -> tuple[str | None, str | None]:
            if not hasattr(thread_local, "worker"):
                thread_local.worker = _RateLimitedWorker(
                    self.make_client(), min_interval_s, self.backoff_s
                )
            return thread_local.worker.ask(address)

        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                addresses = batch.column("address")
                outcomes = list(
                    (pool.map if num_threads > 1 else map)(
                        geocode, addresses.to_pylist()
                    )
                )
                yield pa.record_batch(
                    {
                        "address": addresses,
                        "response": pa.array(
                            [response for response, _ in outcomes], pa.string()
                        ),
                        "error_code": pa.array(
                            [error for _, error in outcomes], pa.string()
                        ),
                    }
                )


def http_get(url: str) -> bytes:
    """Fetch the response body. Errors omit the URL because it contains the API key and errors are persisted."""
    try:
        with urlopen(url, timeout=_TIMEOUT_S) as response:
            return response.read()
    except HTTPError as error:
        is_retryable = error.code == 429 or error.code >= 500
        raise (ConnectionError if is_retryable else RuntimeError)(
            f"HTTP {error.code}"
        ) from None
    except OSError as error:
        raise ConnectionError(type(error).__name__) from None
    except Exception as error:
        raise RuntimeError(type(error).__name__) from None


@dataclass(frozen=True)
class WebClient:
    """Client for a service that responds to `GET url?address=...&key=...` with `{"status": ..., "results": [...]}`."""

    url: str
    api_key: str = field(repr=False)
    fetch: Callable[[str], bytes | str] = http_get

    def __call__(self, address: str | None) -> list:
        if not address or address.isspace():
            raise ValueError("no address")
        query = urlencode({"address": address, "key": self.api_key})
        response = json.loads(
            self.fetch(f"{self.url}{'&' if '?' in self.url else '?'}{query}")
        )
        status = response.get("status")
        if status not in _SUCCESS_STATUSES:
            raise (ConnectionError if status in _RETRYABLE_STATUSES else RuntimeError)(
                status
            )
        return response.get("results", [])
