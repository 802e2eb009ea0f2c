"""Extraction from a paginated API.

Pages are requested in batches, which the executors fetch in parallel. Only each page's size and last key are
collected to the driver, never the records.

Extraction by creation time uses offset pagination. That is unsafe by modification time, because an updated record
moves to the end and shifts all later offsets. That mode uses keyset pagination within fixed time ranges instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import count, pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from wardworks.operators.frames import union_all
from wardworks.operators.numbering import with_row_number
from wardworks.schemas import REQUEST_KEY
from wardworks.sources.cursors import DATASET, DEFAULT_CURSOR
from wardworks.sources.json_records import valid_records
from wardworks.storage.scratch import checkpoint
from wardworks.storage.tables import append_batch

_FETCH_BATCH_GROWTH_FACTOR = 8
_MAX_FETCH_BATCH_PAGES = 4096
_NUM_TIME_RANGES = 8


@dataclass(frozen=True)
class TimeRange:
    """A keyset range from (`after_text`, `after_row`), exclusive, to `until`, inclusive.

    If `after_row` is None, the range starts after all records whose cursor value is `after_text`.
    """

    after_text: str
    after_row: str | int | None
    until: str | None

    def ends_before(self, cursor_value: str) -> bool:
        """Return whether the range ends before the given cursor value."""
        return self.until is not None and self.until < cursor_value

    def holds(self, cursor_value: Column, row_id: Column) -> Column:
        """Return whether the record with this cursor value and row ID is in the range."""
        is_after_start = (cursor_value > self.after_text) | (
            (cursor_value == self.after_text) & (row_id > lit(self.after_row))
        )
        return (
            is_after_start
            if self.until is None
            else is_after_start & (cursor_value <= self.until)
        )


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of records whose `cursor_text` is greater than `cursor`, sorted ascending by `order`.

    If `within` is set, the page contains that range's first `limit` records, and `offset` is only used to number them.
    """

    dataset: str
    cursor_text: str
    cursor: str
    order: tuple[str, ...]
    limit: int
    offset: int
    token: str = field(repr=False)
    timeout_seconds: int
    within: TimeRange | None = None


class PagedApi(Protocol):
    """Interface for a paginated API client."""

    def fetch(self, spark: SparkSession, pages: Sequence[PageRequest]) -> DataFrame:
        """Fetch the pages into a DataFrame that can be reused without repeating the API calls.

        The result has `record_id`, `fetch_position` (1-based), `page_offset` and the declared columns. Pages
        requested by time range also include the API's own `row_id`.
        """


@dataclass(frozen=True)
class ApiSource:
    """An API dataset and its pagination settings.

    A cursor on `created_date` misses later updates to existing requests; one on `last_modified_date` captures them.
    """

    api: PagedApi
    token: str = field(repr=False)
    dataset: str = DATASET
    cursor_column: str = "created_date"
    default_cursor: str = DEFAULT_CURSOR
    page_size: int = 50_000
    timeout_seconds: int = 60

    @property
    def follows_changes(self) -> bool:
        """Whether updating a record changes its position in the sort order."""
        return self.cursor_column != "created_date"

    @property
    def cursor_text(self) -> str:
        """The SQL expression compared with the cursor. Unmodified records fall back to their creation time."""
        return (
            f"coalesce({self.cursor_column}, created_date)"
            if self.follows_changes
            else self.cursor_column
        )

    @property
    def cursor_name(self) -> str:
        """The cursor's name in the control table."""
        return (
            f"{self.dataset}:{self.cursor_column}"
            if self.follows_changes
            else self.dataset
        )

    def page(
        self, cursor: str, page_index: int, time_range: TimeRange | None = None
    ) -> PageRequest:
        """Build the request for a 0-based page index. A total sort order ensures no record is skipped between pages."""
        return PageRequest(
            dataset=self.dataset,
            cursor_text=self.cursor_text,
            cursor=cursor,
            order=(
                (self.cursor_text, "record_id")
                if time_range
                else (self.cursor_text, REQUEST_KEY, "record_id")
            ),
            limit=self.page_size,
            offset=page_index * self.page_size,
            token=self.token,
            timeout_seconds=self.timeout_seconds,
            within=time_range,
        )


class TableBackedApi:
    """Serves page requests from a table of API records, for offline loads and replays."""

    def __init__(self, records: DataFrame) -> None:
        self._records = records
        self._results: dict[tuple, DataFrame] = {}

    def fetch(self, spark: SparkSession, pages: Sequence[PageRequest]) -> DataFrame:
        """Return the records for the given pages. The underlying result set is sorted once and reused."""
        first_page, last_page = pages[0], pages[-1]
        cache_key = (
            first_page.dataset,
            first_page.cursor_text,
            first_page.cursor,
            first_page.order,
        )
        if cache_key not in self._results:
            self._results[cache_key] = self._ordered_result(first_page)
        if first_page.within:
            return self._range_pages(self._results[cache_key], pages)
        row_offset = col("fetch_position") - 1
        paged = self._results[cache_key].withColumn(
            "page_offset", row_offset - row_offset % first_page.limit
        )
        return paged.filter(
            col("page_offset").between(first_page.offset, last_page.offset)
        )

    @staticmethod
    def _range_pages(result: DataFrame, pages: Sequence[PageRequest]) -> DataFrame:
        position = col("fetch_position")
        range_filters = [
            page.within.holds(expr(page.cursor_text), col("record_id"))
            for page in pages
        ]
        start_positions = result.agg(
            *(F.min(when(in_range, position)) for in_range in range_filters)
        ).first()
        offsets = (
            when(
                in_range & (position < (start or 0) + page.limit),
                lit(page.offset).cast("long"),
            )
            for page, in_range, start in zip(
                pages, range_filters, start_positions, strict=True
            )
        )
        paged = result.withColumns(
            {"page_offset": coalesce(*offsets), "row_id": col("record_id")}
        )
        return paged.filter(col("page_offset").isNotNull())

    def _ordered_result(self, page: PageRequest) -> DataFrame:
        records = valid_records(
            self._records.filter(col("dataset_name") == page.dataset)
        ).drop("dataset_name")
        # Checkpoint first; otherwise sampling for the sort would parse every record a second time.
        after_cursor = checkpoint(records.filter(expr(page.cursor_text) > page.cursor))
        return with_row_number(
            after_cursor,
            [expr(key).asc_nulls_last() for key in page.order],
            "fetch_position",
        )


def fetch_incremental(
    spark: SparkSession, source: ApiSource, cursor: str, now: datetime | None = None
) -> tuple[DataFrame, int]:
    """All records after the cursor, and their number. `now` only helps to share out the work."""
    if source.follows_changes:
        return _fetch_in_ranges(spark, source, cursor, _compute_range_ends(cursor, now))
    batches: list[DataFrame] = []
    page_indices = range(1)
    while True:
        pages = [source.page(cursor, page_index) for page_index in page_indices]
        batch = source.api.fetch(spark, pages)
        page_sizes = dict(batch.groupBy("page_offset").count().collect())
        last_offset = next(
            (
                page.offset
                for page in pages
                if page_sizes.get(page.offset, 0) < page.limit
            ),
            None,
        )
        if last_offset is not None:
            return union_all(
                [*batches, batch.filter(col("page_offset") <= last_offset)]
            ), last_offset + page_sizes.get(last_offset, 0)
        batches.append(batch)
        page_indices = range(
            page_indices.stop,
            page_indices.stop
            + min(
                len(page_indices) * _FETCH_BATCH_GROWTH_FACTOR, _MAX_FETCH_BATCH_PAGES
            ),
        )


def land_incremental(
    spark: SparkSession,
    source: ApiSource,
    cursor: str,
    landing_dir: str,
    label: str,
    now: datetime | None = None,
) -> DataFrame:
    """Fetch the records after the cursor into the landing folder and read them back. If none, nothing lands."""
    records, record_count = fetch_incremental(spark, source, cursor, now)
    return (
        append_batch(records, f"{landing_dir}/api_batches", label)
        if record_count
        else records
    )


def _fetch_in_ranges(
    spark: SparkSession, source: ApiSource, cursor: str, range_ends: list[str]
) -> tuple[DataFrame, int]:
    """Fetch each time range with keyset pagination, and return the records and their count.

    A partial page completes a range only if a record beyond that range was already seen, since until then updates
    can still enter it. The extract finishes once all ranges before the latest record are complete; the next
    extract resumes from that record.
    """
    ranges = [
        TimeRange(start, None, end)
        for start, end in pairwise([cursor, *range_ends, None])
    ]
    batches, page_indices, record_count, high_watermark = [], count(), 0, cursor
    last_key = max_by(struct(expr(source.cursor_text), "row_id"), "fetch_position")
    while True:
        pages = [
            source.page(cursor, next(page_indices), time_range) for time_range in ranges
        ]
        batches.append(source.api.fetch(spark, pages))
        summaries = (
            batches[-1].groupBy("page_offset").agg(F.count("*"), last_key).collect()
        )
        page_sizes, last_keys = (
            {summary[0]: summary[index] for summary in summaries} for index in (1, 2)
        )
        if any(None in tuple(key) for key in last_keys.values()):
            raise ValueError(
                "The API sent a record without the time or the row id that it is ordered by"
            )

        full_page_offsets = {
            offset for offset, size in page_sizes.items() if size >= source.page_size
        }
        ranges = [
            (
                TimeRange(*last_keys[page.offset], page.within.until)
                if page.offset in last_keys
                else page.within
            )
            for page in pages
            if page.offset in full_page_offsets
            or not page.within.ends_before(high_watermark)
        ]
        record_count, high_watermark = record_count + sum(page_sizes.values()), max(
            [high_watermark, *(value for value, _ in last_keys.values())]
        )
        if not full_page_offsets and not any(
            time_range.ends_before(high_watermark) for time_range in ranges
        ):
            return union_all(batches).drop("row_id"), record_count


def _compute_range_ends(cursor: str, now: datetime | None) -> list[str]:
    try:
        start = datetime.fromisoformat(cursor).replace(tzinfo=None)
    except ValueError:
        return []
    boundaries = (
        start + ((now or start) - start) * step / _NUM_TIME_RANGES
        for step in range(1, _NUM_TIME_RANGES)
    )
    return sorted(
        {
            end
            for boundary in boundaries
            if (end := boundary.isoformat(timespec="milliseconds")) > cursor
        }
    )
