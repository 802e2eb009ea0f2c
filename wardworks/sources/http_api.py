"""Fetch pages from an open-data portal over HTTP, running the requests on the executors."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import IO
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object

from wardworks.sources.api import PageRequest
from wardworks.sources.json_records import parse_records
from wardworks.storage.scratch import materialize

# The portal's access token header and system row ID field.
_TOKEN_HEADER = "X-App-Token"
_ROW_ID = ":id"


@dataclass(frozen=True)
class HttpApi:
    """Client for `<base_url>/<dataset>.json` endpoints that accept `$select`, `$where`, `$order`, `$limit` and `$offset`.

    Attributes:
        base_url: Base URL of the dataset endpoints.
        connections: Maximum number of concurrent page requests.
        opener: Opens a request with a timeout, like `urlopen`. Override it to use a proxy or another transport.
    """

    base_url: str
    connections: int = 8
    opener: Callable[..., IO[bytes]] = urlopen

    def http_request(self, page: PageRequest) -> Request:
        """Build the HTTP request for a page."""
        params = {
            "$where": _build_where_clause(page),
            "$order": ",".join(
                _ROW_ID if name == "record_id" else name for name in page.order
            ),
            "$limit": page.limit,
            **(
                {"$select": f"{_ROW_ID},*"} if page.within else {"$offset": page.offset}
            ),
        }
        request = Request(
            f"{self.base_url.rstrip('/')}/{quote(page.dataset, safe='')}.json?{urlencode(params)}"
        )
        request.add_unredirected_header(_TOKEN_HEADER, page.token)
        return request

    def fetch(self, spark: SparkSession, pages: Sequence[PageRequest]) -> DataFrame:
        """Fetch the pages and return their records. A failed request fails its task, which Spark retries."""
        request_specs = [
            (self.http_request(page), page.timeout_seconds, page.offset, page.limit)
            for page in pages
        ]
        opener = self.opener

        # This closure references nothing from this package, so executors do not need it installed.
        def download_pages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoder = json.JSONDecoder()
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                request, timeout, offset, limit = request_specs[index]
                with opener(request, timeout=timeout) as response:
                    text = response.read().decode("utf-8").strip()
                if not (text.startswith("[") and text.endswith("]")):
                    raise ValueError(
                        f"The page at offset {offset} is not a complete JSON array"
                    )
                bodies, start = [], 1
                while start < len(text) - 1:
                    if text[start] in ", \t\r\n":
                        start += 1
                    else:
                        _, end = decoder.raw_decode(text, start)
                        bodies.append(text[start:end])
                        start = end
                yield pa.record_batch(
                    {
                        "record_id": pa.array(
                            range(offset + 1, offset + 1 + len(bodies)), pa.int64()
                        ),
                        "page_offset": pa.array([offset] * len(bodies), pa.int64()),
                        "body": pa.array(bodies, pa.string()),
                    }
                )
                if len(bodies) < limit:
                    return

        page_indexes_df = spark.range(
            0,
            len(request_specs),
            numPartitions=min(len(request_specs), self.connections),
        )
        responses_df = materialize(
            page_indexes_df.mapInArrow(
                download_pages, "record_id long, page_offset long, body string"
            )
        )
        if pages[0].within:
            responses_df = responses_df.withColumn(
                "row_id", get_json_object("body", f"$['{_ROW_ID}']")
            )
        records_df = parse_records(responses_df).drop("body", "is_valid")
        return materialize(records_df.withColumn("fetch_position", col("record_id")))


def _build_where_clause(page: PageRequest) -> str:
    def quote_literal(value: object) -> str:
        return "'" + str(value).replace("'", "''") + "'"

    cursor_expr = page.cursor_text
    bounds = page.within
    if not bounds:
        return f"{cursor_expr} > {quote_literal(page.cursor)}"
    predicate = f"{cursor_expr} > {quote_literal(bounds.after_text)}"
    if bounds.after_row is not None:
        predicate = f"({predicate} OR {cursor_expr} = {quote_literal(bounds.after_text)} AND {_ROW_ID} > {quote_literal(bounds.after_row)})"
    return (
        predicate
        if bounds.until is None
        else f"{predicate} AND {cursor_expr} <= {quote_literal(bounds.until)}"
    )
