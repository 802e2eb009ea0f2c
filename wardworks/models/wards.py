"""Ward maps and the ward dimension, which has one current row per ward and map.

The dimension is bitemporal. `effective_from` and `effective_to` define when a map was in effect and are used to
assign requests to it. `valid_from` and `valid_to` version the dimension rows as the map list is revised.
"""

from collections.abc import Sequence
from datetime import datetime
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.functions.logic import present
from wardworks.functions.text import composite_key
from wardworks.models.staging import stage
from wardworks.operators.frames import literal_array, scalar
from wardworks.operators.history import (
    open_versions,
    versions_by_comparison,
    versions_by_timestamp,
)
from wardworks.operators.joins import join_point_in_time
from wardworks.schemas import REQUEST_KEY, WARD_MAP_SCHEMA
from wardworks.storage.scratch import checkpoint

END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59)
WARD_HISTORY_KEY = ("ward_map_key", "valid_from")

# The map list is manually maintained config that grows by about one map a decade. It is inlined into the query plan,
# so assigning requests to maps needs no join. Exceeding this limit indicates the wrong input table.
MAX_LIST_ROWS = 10_000


class WardMap(NamedTuple):
    """A version of the town's ward boundaries and its effective period. Both bounds are inclusive."""

    map_version: str
    effective_from: datetime
    effective_to: datetime | None = None

    def holds(self, timestamp: Column) -> Column:
        """Return whether the map was in effect at `timestamp`."""
        has_started = timestamp >= timestamp_ntz_lit(self.effective_from)
        return (
            has_started
            if self.effective_to is None
            else has_started & (timestamp <= timestamp_ntz_lit(self.effective_to))
        )


def ward_maps(df: DataFrame) -> list[WardMap]:
    """Collect and validate the maps in one revision of the map list."""
    maps = [
        WardMap(*row) for row in df.select(*WardMap._fields).take(MAX_LIST_ROWS + 1)
    ]
    if len(maps) > MAX_LIST_ROWS:
        raise ValueError(
            f"A list of ward maps cannot have more than {MAX_LIST_ROWS} rows"
        )
    if any(
        ward_map.map_version is None or ward_map.effective_from is None
        for ward_map in maps
    ):
        raise ValueError("Every ward map needs a map_version and an effective_from")
    return maps


def latest_edition(revisions: DataFrame) -> list[WardMap]:
    """Return the maps with the latest `edited_at`, treating null as earliest."""
    return ward_maps(
        revisions.filter(
            col("edited_at").eqNullSafe(
                timestamp_ntz_lit(scalar(revisions, F.max("edited_at")))
            )
        )
    )


def effective_map_version(maps: Sequence[WardMap], timestamp: Column) -> Column:
    """Return the version in effect at `timestamp`, or null. Resolve overlaps by latest start, then greatest name."""
    maps_by_priority = sorted(
        maps, key=attrgetter("effective_from", "map_version"), reverse=True
    )
    candidates = [
        when(ward_map.holds(timestamp), ward_map.map_version)
        for ward_map in maps_by_priority
    ]
    return coalesce(*candidates, lit(None).cast("string"))


def with_ward_map(requests: DataFrame, maps: Sequence[WardMap]) -> DataFrame:
    """Add `map_version` and `ward_map_key` as of creation time. Both are null if the ward or map is missing."""
    version = when(present("ward_id"), effective_map_version(maps, col("created_date")))
    return requests.withColumn("map_version", version).withColumn(
        "ward_map_key", _ward_map_key()
    )


def delivered_wards(raw: DataFrame) -> DataFrame:
    """Return the distinct non-null `ward_id` values in the raw deliveries."""
    return (
        stage(raw, ["ward_id"]).select("ward_id").filter(present("ward_id")).distinct()
    )


def ward_history_changes(
    history: DataFrame | None, wards: DataFrame, maps: Sequence[WardMap] | DataFrame
) -> DataFrame:
    """Return the ward history rows to upsert for a map list, or a revision log of any size (one run per revision).

    Every ward in `wards` or `history` is paired with every map in a revision. A map gets a new version only
    when `effective_from` increases; an earlier start, a changed `effective_to` or a removed map is ignored.
    """
    if isinstance(maps, DataFrame):
        # Only the earliest revision for each (map_version, effective_from) pair can create a version.
        grouped_revisions = maps.groupBy("map_version", "effective_from")
        first_revisions = grouped_revisions.agg(
            F.min(struct("edited_at", "effective_to")).alias("first")
        )
        map_struct = struct(
            "first.edited_at", "map_version", "effective_from", "first.effective_to"
        )
        map_array = first_revisions.agg(collect_list(map_struct)).scalar()
    else:
        map_array = literal_array(
            [(None, *ward_map) for ward_map in maps],
            f"edited_at timestamp_ntz, {WARD_MAP_SCHEMA.toDDL()}",
        )
    if history is not None:
        wards = checkpoint(wards.union(history.select("ward_id")).distinct())
    return versions_by_timestamp(
        history,
        _cross_join_maps(wards, map_array),
        ["ward_map_key"],
        col("effective_from"),
        "edited_at",
    )


def ward_history_corrections(
    history: DataFrame, maps: Sequence[WardMap], run_time: datetime
) -> DataFrame:
    """Return the rows to upsert so that current versions match the effective periods in `maps`.

    A correction's `valid_from` never precedes `effective_from`, so `ward_history_changes` does not supersede it.
    """
    expected = _cross_join_maps(
        history.select("ward_id").distinct(), literal_array(maps, WARD_MAP_SCHEMA)
    )
    stored = open_versions(history).select("ward_map_key", "valid_from")
    valid_from = greatest(
        timestamp_ntz_lit(run_time),
        "effective_from",
        expr("valid_from + INTERVAL 1 MICROSECOND"),
    )
    snapshot = expected.join(stored, "ward_map_key", "left").withColumn(
        "valid_from", valid_from
    )
    return versions_by_comparison(
        history,
        snapshot,
        ["ward_map_key"],
        ["effective_from", "effective_to"],
        "valid_from",
    )


def ward_dimension(history: DataFrame) -> DataFrame:
    """Format the history for reporting: flag open versions as `is_current` and end them at `END_OF_TIME`."""
    return history.select(
        "ward_map_key",
        "ward_id",
        *WardMap._fields,
        "valid_from",
        coalesce("valid_to", timestamp_ntz_lit(END_OF_TIME)).alias("valid_to"),
        col("valid_to").isNull().alias("is_current"),
    )


def ward_matches(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each request to all current dimension rows in effect at its creation, exposing overlaps and gaps.

    `matches` is the number of matching dimension rows. An unmatched request keeps one row with a count of 0.
    """
    joined = join_point_in_time(
        requests.select(REQUEST_KEY, "ward_id", "created_date"),
        dimension.filter("is_current"),
        key="ward_id",
        time="created_date",
        start="effective_from",
        end="effective_to",
    )
    match_count = (
        count("ward_map_key").over(Window.partitionBy(REQUEST_KEY)).alias("matches")
    )
    return joined.select(
        REQUEST_KEY,
        "ward_id",
        "created_date",
        "ward_map_key",
        "map_version",
        match_count,
    )


def _cross_join_maps(wards: DataFrame, maps: Column) -> DataFrame:
    ward_map_pairs = wards.select("ward_id", maps.alias("maps")).select(
        "ward_id", inline("maps")
    )
    return ward_map_pairs.select(_ward_map_key().alias("ward_map_key"), "*")


def _ward_map_key() -> Column:
    return composite_key(col("ward_id"), col("map_version"))
