"""Call the bookkeeping API from executors with retries, logging every attempt."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from pathlib import Path
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.arrow import register_pickle_by_value

register_pickle_by_value(__name__)

# Delays after the first and second failed attempts; the third attempt is final.
BACKOFF_SECONDS = (1, 2)
MAX_ATTEMPTS = len(BACKOFF_SECONDS) + 1
TIMEOUT_SECONDS = 60

_BATCH_BYTES = 16 << 20
_ATTEMPT_SCHEMA = """
    attempt int, requested_at timestamp, elapsed_ms int, http_status int, content binary,
    content_disposition string, error string"""


class Response(NamedTuple):
    """The result of one attempt. ``http_status`` is None if no response was received."""

    http_status: int | None
    content: bytes | None = None
    content_disposition: str | None = None
    error: str | None = None
    retry_after: float = 0


class Service(Protocol):
    """Interface for sending requests, which are rows with a ``tenant_id`` and a ``path``."""

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        """Add any columns that ``send`` needs, such as settings from a tenant table."""
        return requests_df

    def send(self, request: dict, attempt: int) -> Response:
        """Send the request once. Runs on executors and returns failures instead of raising."""

    def pause(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass(frozen=True)
class TokenFiles:
    """Reads bearer tokens from a directory mounted on all executors, one file per tenant ID.

    The file is read on every request, so tokens can be rotated while a job is running.
    """

    folder: str

    def __call__(self, tenant_id: int) -> str:
        return Path(self.folder, str(tenant_id)).read_text().strip()


@dataclass(frozen=True)
class HttpService(Service):
    """Client for the live API. ``token_for`` runs on executors to get a tenant's bearer token."""

    base_url: str
    token_for: Callable[[int], str]
    timeout: float = TIMEOUT_SECONDS

    def __post_init__(self) -> None:
        if not self.base_url.startswith("https://"):
            raise ValueError("bearer tokens are sent to https addresses only")

    def send(self, request: dict, attempt: int) -> Response:
        http_request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{request['path']}"
        )
        http_request.add_header("Accept", "application/json")
        try:
            token = self.token_for(request["tenant_id"])
            # Downloads may redirect to other hosts, which must not receive the token.
            http_request.add_unredirected_header("Authorization", f"Bearer {token}")
            with urllib.request.urlopen(http_request, timeout=self.timeout) as response:
                disposition = response.headers["Content-Disposition"]
                return Response(response.status, response.read(), disposition)
        except urllib.error.HTTPError as http_error:
            retry_after = _parse_retry_after(http_error.headers.get("Retry-After", ""))
            return Response(
                http_error.code, error=str(http_error), retry_after=retry_after
            )
        except (OSError, HTTPException) as error:
            return Response(None, error=repr(error))


def _parse_retry_after(header: str) -> float:
    """Parse a Retry-After header (seconds or HTTP date) into seconds, or 0 if it is invalid."""
    if header.strip().isdecimal():
        return int(header)
    date = parsedate_tz(header)
    return max(mktime_tz(date) - time.time(), 0) if date else 0


def send_with_retries(service: Service, request: dict) -> Iterator[dict]:
    """Send a request until it succeeds or exhausts its retries, yielding a record per attempt."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        requested_at = datetime.now(UTC)
        start_time = time.monotonic()
        response = service.send(request, attempt)
        elapsed_ms = int(1000 * (time.monotonic() - start_time))
        timing = {
            "attempt": attempt,
            "requested_at": requested_at,
            "elapsed_ms": elapsed_ms,
        }
        yield timing | response._asdict()
        if attempt == MAX_ATTEMPTS or (
            response.http_status is not None and response.http_status < 400
        ):
            return
        service.pause(max(BACKOFF_SECONDS[attempt - 1], response.retry_after))


def fetch(
    requests_df: DataFrame,
    service: Service,
    keep_columns: Sequence[str],
    max_connections: int,
) -> DataFrame:
    """Send the requests and return one row per attempt, including the request's ``keep_columns``.

    At most ``max_connections`` requests run concurrently. Every action on the result calls the API
    again, so write it exactly once. Task retries are safe because the requests are read-only.
    """
    schema = StructType(
        [
            *requests_df.select(*keep_columns).schema,
            *StructType.fromDDL(_ATTEMPT_SCHEMA),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, buffered_bytes = [], 0
            for request in batch.to_pylist():
                for record in send_with_retries(service, request):
                    records.append(
                        {name: request[name] for name in keep_columns} | record
                    )
                    buffered_bytes += len(record["content"] or b"")
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    prepared_df = service.prepare(requests_df).repartition(
        max_connections, "tenant_id", "path"
    )
    return prepared_df.mapInArrow(fetch_partition, schema)
