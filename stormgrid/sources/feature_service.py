"""Read a full layer from a paginated feature service, fetching pages on the executors."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stormgrid.operators.pages import ESRI_JSON, GEOJSON, WireFormat
from stormgrid.schemas import WGS84, OUTAGE_PAGES

PAGE_SIZE = 1000
TIMEOUT_SECONDS = 60

Transport = Callable[[str, Mapping[str, object]], tuple[int | None, str | None]]


class ServiceError(RuntimeError):
    """Raised when the service does not return a valid page of features."""


def http_get(
    url: str, parameters: Mapping[str, object]
) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body; both are None if there is no response."""
    try:
        with urlopen(
            f"{url}?{urlencode(parameters)}", timeout=TIMEOUT_SECONDS
        ) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


class ServiceResponse(NamedTuple):
    """A feature service response. ``content`` is the parsed body, or None on failure."""

    status: int | None
    body: str | None
    content: dict | None

    @property
    def size(self) -> int:
        features = (self.content or {}).get("features")
        return len(features) if isinstance(features, list) else 0


@dataclass(frozen=True)
class FeatureService:
    """Client for querying one layer of a feature service.

    ``where`` filters the rows, e.g. to recent edits. ``order_by`` must be unique, or pages may
    overlap. ``transport`` sends the requests; override it to add credentials.
    """

    url: str
    wire_format: WireFormat = GEOJSON
    where: str = "1=1"
    order_by: str = "OBJECTID"
    page_size: int = PAGE_SIZE
    transport: Transport = http_get

    def count(self) -> int:
        """Return the row count, or 0 if the service does not report one."""
        content = self._ask(f=ESRI_JSON.parameter, returnCountOnly="true").content
        return (content or {}).get("count", 0)

    def page(self, offset: int, size: int) -> ServiceResponse:
        return self._ask(
            f=self.wire_format.parameter,
            outFields="*",
            outSR=WGS84,
            orderByFields=self.order_by,
            resultOffset=offset,
            resultRecordCount=size,
        )

    def pages(
        self, start: int, stop: float = math.inf
    ) -> Iterator[tuple[int, ServiceResponse]]:
        """Yield ``(offset, response)`` from ``start`` until ``stop``, an empty page or a failure.

        The offset advances by the number of features received rather than requested, since a
        service may cap its pages at any size.
        """
        while start < stop:
            response = self.page(start, self.page_size)
            if start + response.size > stop:
                response = self.page(start, stop - start)
            yield start, response
            if response.size == 0:
                return
            start += response.size

    def _ask(self, **parameters: object) -> ServiceResponse:
        url = f"{self.url.rstrip('/')}/query"
        status, body = self.transport(url, {"where": self.where, **parameters})
        try:
            content = json.loads(body or "") if status == 200 else None
        except ValueError:
            content = None
        is_valid = isinstance(content, dict) and "error" not in content
        return ServiceResponse(status, body, content if is_valid else None)


def scan_service(
    spark: SparkSession,
    service: FeatureService,
    poll_id: int = 0,
    connections: int = 8,
    keep_failures: bool = False,
) -> DataFrame:
    """Poll the service once and return one row per raw page, ending with an empty page.

    The layer is split across at most ``connections`` tasks. The last task reads to the end, so an
    inaccurate count causes no data loss. An HTTP error or an error body raises ``ServiceError``.
    With ``keep_failures`` it is returned as a row instead, for the sync to log.
    """
    page_size = service.page(0, service.page_size).size or service.page_size
    total_rows = service.count()
    rows_per_task = page_size * max(1, math.ceil(total_rows / page_size / connections))
    num_tasks = max(1, math.ceil(total_rows / rows_per_task))
    arrow_schema = to_arrow_schema(OUTAGE_PAGES.schema)

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            stop = (
                (task_id + 1) * rows_per_task if task_id + 1 < num_tasks else math.inf
            )
            for offset, response in service.pages(task_id * rows_per_task, stop):
                if response.content is None and not keep_failures:
                    details = f"status {response.status}, {response.body!r:.200}"
                    raise ServiceError(f"{service.url} at offset {offset}: {details}")
                now = datetime.now(timezone.utc)
                row = (
                    poll_id,
                    service.url,
                    now,
                    offset,
                    response.status,
                    response.body,
                )
                yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    return spark.range(0, num_tasks, numPartitions=num_tasks).mapInArrow(
        fetch_pages, OUTAGE_PAGES.schema
    )
