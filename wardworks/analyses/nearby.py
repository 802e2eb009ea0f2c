"""Find repeat requests that exact address matching misses.

A request's neighbours are nearby requests of the same type, created shortly before it at a different address.

This is a spatial self-join, bucketed by type, grid cell and period. On the build side (`residents`), each request
belongs to one bucket. On the probe side (`visitors`), it is replicated to every bucket within its search range.
The matching strategy depends on the number of build rows and does not affect the result:

- small buckets are joined directly;
- skewed buckets are split into tiles of bounded size, each searched with a `PointTree`;
- colocated groups (same point and day) too large for a tile use running counts over a sliced timeline.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardworks.analyses.places import POINT, has_coordinates
from wardworks.analyses.repeats import COMPLAINT_KEYS, REPEAT_DAYS
from wardworks.functions.dates import epoch_day, descending_time_key
from wardworks.functions.logic import present
from wardworks.operators.frames import shuffles_sized_for, union_all
from wardworks.operators.joins import broadcast_if_small
from wardworks.operators.point_tree import PointTree, PointQueries
from wardworks.operators.sequences import with_running_aggregate
from wardworks.operators.spatial import (
    CELL_COLUMNS,
    distance,
    with_cell,
    explode_cells_in_radius,
)
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.scratch import checkpoint, materialize
from wardworks.storage.shipping import ship_package

SKEWED_BUCKET_THRESHOLD = 128
TILE_ROWS = 50_000

# A request is shuffled once on the build side and, on average, three times on the probe side.
_REPLICATION_FACTOR = 4

_BUCKET_KEYS = ["sr_type", *CELL_COLUMNS, "period"]
_COLOCATED_KEYS = ["sr_type", "other_x", "other_y", "other_day"]
_MATCH_SCHEMA = (
    "sr_number string, sr_type string, neighbours long, distance_feet double, "
    "other_created timestamp_ntz, other_number string"
)
_MATCH_COLUMNS = [field.split()[0] for field in _MATCH_SCHEMA.split(",")]
_OTHER_POSITION_ALIASES = dict(zip((*POINT, "day"), _COLOCATED_KEYS[1:], strict=True))
_OTHER_REQUEST_ALIASES = {
    REQUEST_KEY: "other_number",
    "created_date": "other_created",
    "street_address": "other_address",
}


def find_nearby_repeats(
    requests: DataFrame,
    feet: float = 300,
    days: int = REPEAT_DAYS,
    crowded_bucket: int = SKEWED_BUCKET_THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the neighbour count and nearest neighbour for each request with a match within `feet` and `days`.

    Distance ties are broken by latest creation time, then by lowest request number.
    """
    geocoded = materialize(
        requests.filter(
            present(*COMPLAINT_KEYS, "created_date") & has_coordinates()
        ).select(
            REQUEST_KEY,
            *COMPLAINT_KEYS,
            *POINT,
            "created_date",
            epoch_day(col("created_date")).alias("day"),
        )
    )
    with shuffles_sized_for(
        requests.sparkSession, geocoded.count() * _REPLICATION_FACTOR
    ):
        return materialize(
            _find_neighbours(geocoded, feet, days, crowded_bucket, tile_rows)
        )


def _find_neighbours(
    geocoded: DataFrame, feet: float, days: int, crowded_bucket: int, tile_rows: int
) -> DataFrame:
    day = col("day")
    # Larger buckets mean fewer copies of each request in the shuffle.
    cell_size, period_days = 4 * feet, 2 * (days + 1)
    period = floor(day / period_days)
    residents = with_cell(geocoded, *POINT, cell_size).withColumn("period", period)
    visitors = explode_cells_in_radius(
        geocoded, *POINT, lit(float(feet)), cell_size
    ).withColumn("period", explode(sequence(floor((day - days) / period_days), period)))
    distance_feet = distance(*POINT, "other_x", "other_y").alias("distance_feet")
    in_range = (distance_feet <= feet) & (day - col("other_day")).between(0, days)

    skewed_buckets = _find_skewed_keys(residents, _BUCKET_KEYS, crowded_bucket)
    unskewed_sides = (
        side.join(skewed_buckets, _BUCKET_KEYS, "left_anti")
        for side in (visitors, residents)
    )
    match_dfs = [_match_by_join(*unskewed_sides, distance_feet, in_range)]
    if not skewed_buckets.isEmpty():
        visitors, residents = (
            side.join(skewed_buckets, _BUCKET_KEYS, "left_semi")
            for side in (visitors, residents)
        )
        point_day_keys = [*_BUCKET_KEYS, *_OTHER_POSITION_ALIASES]
        skewed_points = _find_skewed_keys(residents, point_day_keys, tile_rows)
        match_dfs.append(
            _match_by_tree_search(
                visitors,
                residents.join(skewed_points, point_day_keys, "left_anti"),
                feet,
                days,
                tile_rows,
            )
        )
        if not skewed_points.isEmpty():
            probes = (
                visitors.join(
                    skewed_points.withColumnsRenamed(_OTHER_POSITION_ALIASES),
                    _BUCKET_KEYS,
                )
                .filter(in_range)
                .select("*", distance_feet)
            )
            colocated = residents.join(
                skewed_points, point_day_keys, "left_semi"
            ).withColumnsRenamed(_OTHER_POSITION_ALIASES)
            match_dfs.append(_match_by_timeline(probes, colocated))

    nearest = F.min(
        struct(
            "distance_feet", descending_time_key(col("other_created")), "other_number"
        )
    )
    return (
        union_all(df.select(*_MATCH_COLUMNS) for df in match_dfs)
        .groupBy(REQUEST_KEY, "sr_type")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            nearest["other_number"].alias("nearest_sr_number"),
            F.min("distance_feet").alias("distance_feet"),
        )
    )


def _find_skewed_keys(df: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    return broadcast_if_small(
        df.groupBy(*keys).count().filter(col("count") > threshold).drop("count")
    )


def _match_by_join(
    visitors: DataFrame, residents: DataFrame, distance_feet: Column, in_range: Column
) -> DataFrame:
    candidates = residents.withColumnsRenamed(
        _OTHER_POSITION_ALIASES | _OTHER_REQUEST_ALIASES
    ).hint("merge")
    is_eligible = (col("other_created") < col("created_date")) & (
        col("other_address") != col("street_address")
    )
    return (
        visitors.join(candidates, _BUCKET_KEYS)
        .filter(in_range & is_eligible)
        .select("*", distance_feet, lit(1).alias("neighbours"))
    )


def _match_by_tree_search(
    visitors: DataFrame, residents: DataFrame, feet: float, days: int, tile_rows: int
) -> DataFrame:
    """Salt both sides of each bucket and search every pair of probe and build shards as one tile."""
    ship_package(visitors.sparkSession)
    sides = {"visiting": visitors, "residing": residents}
    shards_per_side = [
        df.groupBy(*_BUCKET_KEYS).agg(ceil(count("*") / tile_rows).alias(name))
        for name, df in sides.items()
    ]
    shard_counts = broadcast_if_small(
        shards_per_side[0].join(shards_per_side[1], _BUCKET_KEYS)
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        salted = (
            sides[side]
            .join(shard_counts, _BUCKET_KEYS)
            .withColumn(side, pmod(xxhash64(REQUEST_KEY), side))
        )
        replicated = salted.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        )
        return replicated.toDF(*replicated.columns)

    tiles = [
        assign_tiles(*names).groupBy(*_BUCKET_KEYS, *sides)
        for names in (sides, reversed(sides))
    ]
    search = partial(_search_tile, feet, days)
    return (
        tiles[0]
        .cogroup(tiles[1])
        .applyInArrow(lambda left, right: search(left, right), _MATCH_SCHEMA)
    )


def _search_tile(
    feet: float, days: int, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    residents = residents.sort_by(
        [("created_date", "ascending"), (REQUEST_KEY, "descending")]
    )
    addresses = pa.concat_arrays(
        residents["street_address"].chunks + visitors["street_address"].chunks
    )
    address_ids = addresses.dictionary_encode().indices.to_numpy()
    build_points, probe_points = (
        np.column_stack([side[axis].to_numpy() for axis in POINT])
        for side in (residents, visitors)
    )
    start = np.searchsorted(
        residents["day"].to_numpy(), visitors["day"].to_numpy() - days
    )
    stop = np.searchsorted(
        residents["created_date"].to_numpy(), visitors["created_date"].to_numpy()
    )

    tree = PointTree(build_points, address_ids[: len(build_points)], len(address_ids))
    counts, nearest_indices, distances = tree.ask(
        PointQueries(probe_points, address_ids[len(build_points) :], start, stop), feet
    )
    nearest = residents.select(["created_date", REQUEST_KEY]).take(nearest_indices)
    columns = [
        visitors[REQUEST_KEY],
        visitors["sr_type"],
        counts,
        distances,
        *nearest.columns,
    ]
    return pa.table(columns, _MATCH_COLUMNS).filter(counts > 0)


def _match_by_timeline(probes: DataFrame, colocated: DataFrame) -> DataFrame:
    """Count neighbours in a colocated group as all earlier build rows minus those at the probe's own address.

    The latest neighbour is the build row just before the probe or, if that row shares the probe's address, the one
    before that run of consecutive same-address rows. All rows in such a run have the same neighbour count, so the
    count serves as the join key between the probe and its run.
    """
    address_keys = [*_COLOCATED_KEYS, "street_address"]
    is_build_row = ~present("distance_feet")
    common_columns = [*address_keys, REQUEST_KEY, "created_date"]
    events = probes.select(*common_columns, "distance_feet").unionByName(
        colocated.select(*common_columns), allowMissingColumns=True
    )
    # On equal timestamps, sort probes before build rows, with the lowest request number last.
    order = [col("created_date"), is_build_row, desc(REQUEST_KEY)]
    for keys, name in ((_COLOCATED_KEYS, "rank"), (address_keys, "rank_at_address")):
        events = with_running_aggregate(
            events, keys, order, name, is_build_row.cast("long")
        ).fillna(0, name)
    events = checkpoint(
        events.withColumn("neighbours", col("rank") - col("rank_at_address"))
    )

    runs = (
        events.filter(is_build_row)
        .groupBy(*address_keys, "neighbours")
        .agg(F.min("rank").alias("run_start"))
    )
    candidates = (
        events.filter(is_build_row)
        .select(*_COLOCATED_KEYS, "rank", REQUEST_KEY, "created_date")
        .withColumnsRenamed(_OTHER_REQUEST_ALIASES)
    )
    return (
        events.filter(~is_build_row & (col("neighbours") > 0))
        .join(broadcast_if_small(runs), [*address_keys, "neighbours"], "left")
        .withColumn("rank", coalesce("run_start", "rank") - 1)
        .join(candidates, [*_COLOCATED_KEYS, "rank"])
    )
