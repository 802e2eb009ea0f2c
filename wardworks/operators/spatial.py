"""Planar distance joins, implemented as equi-joins on grid cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    try_subtract,
)

from wardworks.operators.frames import union_all
from wardworks.operators.joins import broadcast_if_small, restrict_to_keys
from wardworks.storage.scratch import checkpoint

CELL_COLUMNS = ["cell_x", "cell_y"]

# Coordinates beyond this are clamped to the outermost cells, so cell indices fit in 64 bits.
_MAX_COORDINATE = 1e12
_ROUNDING_MARGIN = 1e-6

_SITES_PER_CELL = 256
_SUBDIVISION = 4
_MAX_DEPTH = 10


def distance(
    x: str | Column, y: str | Column, other_x: str | Column, other_y: str | Column
) -> Column:
    """Return the Euclidean distance between two points."""
    dx = try_subtract(x, other_x)
    dy = try_subtract(y, other_y)
    return sqrt(dx * dx + dy * dy)


def _cell_index(coordinate: Column, size: float) -> Column:
    return floor(
        greatest(least(coordinate, lit(_MAX_COORDINATE)), lit(-_MAX_COORDINATE)) / size
    )


def with_cell(df: DataFrame, x: str, y: str, size: float) -> DataFrame:
    """Add `CELL_COLUMNS`, identifying the square grid cell that contains each point."""
    return df.withColumns(
        {
            name: _cell_index(col(axis), size)
            for name, axis in zip(CELL_COLUMNS, (x, y), strict=True)
        }
    )


def explode_cells_in_radius(
    df: DataFrame, x: str, y: str, radius: Column, size: float, nested: bool = False
) -> DataFrame:
    """Explode each row into one row per grid cell that may contain points within `radius` of it.

    With `nested`, `CELL_COLUMNS` must already identify a cell of the next coarser grid, and only its subcells are used.
    """
    for name, axis in zip(CELL_COLUMNS, (x, y), strict=True):
        low = _cell_index(col(axis) - radius - _ROUNDING_MARGIN, size)
        high = _cell_index(col(axis) + radius + _ROUNDING_MARGIN, size)
        if nested:
            first_subcell = col(name) * _SUBDIVISION
            low = greatest(low, first_subcell)
            high = least(high, first_subcell + (_SUBDIVISION - 1))
        df = df.withColumn(name, explode(sequence(low, high)))
    return df


def nearest_site(
    points_df: DataFrame, sites_df: DataFrame, x: str, y: str, label: str, radius: float
) -> DataFrame:
    """Return the `distance` and `label` of the nearest site for each distinct point that has one within `radius`.

    Ties are broken by the lowest label. The search is exact and adapts to density. The distance to any site in a
    cell is an upper bound on the nearest distance, which prunes most cells. Points are compared directly with the
    sites in the remaining sparse cells, while dense cells are subdivided and searched the same way.
    """
    cell_size = 2.0 * radius
    sites_df = checkpoint(
        sites_df.groupBy(col(x).alias("site_x"), col(y).alias("site_y")).agg(
            F.min(label).alias(label)
        )
    )
    pending_df = (
        points_df.select(x, y).distinct().withColumn("reach", lit(float(radius)))
    )
    pair_dfs = []
    for depth in range(_MAX_DEPTH + 1):
        indexed_sites_df = with_cell(sites_df, "site_x", "site_y", cell_size)
        candidates_df = explode_cells_in_radius(
            pending_df, x, y, col("reach"), cell_size, nested=depth > 0
        )
        candidates_df = checkpoint(
            _prune_candidate_cells(candidates_df, indexed_sites_df, x, y)
        )
        should_subdivide = (col("sites") > _SITES_PER_CELL) & lit(depth < _MAX_DEPTH)
        pair_dfs.append(
            candidates_df.filter(~should_subdivide).join(indexed_sites_df, CELL_COLUMNS)
        )
        pending_df = candidates_df.filter(should_subdivide).drop("sites")
        if pending_df.isEmpty():
            break
        sites_df = checkpoint(
            restrict_to_keys(indexed_sites_df, pending_df, CELL_COLUMNS).drop(
                *CELL_COLUMNS
            )
        )
        cell_size /= _SUBDIVISION
    return (
        union_all(pair_dfs)
        .withColumn("distance", distance(x, y, "site_x", "site_y"))
        .filter(col("distance") <= col("reach"))
        .groupBy(x, y)
        .agg(F.min(struct("distance", label)).alias("nearest"))
        .select(x, y, "nearest.*")
    )


def _prune_candidate_cells(
    candidates_df: DataFrame, indexed_sites_df: DataFrame, x: str, y: str
) -> DataFrame:
    """Tighten each point's search radius and drop cells whose site bounding box lies outside it."""
    cell_stats_df = indexed_sites_df.groupBy(*CELL_COLUMNS).agg(
        count("*").alias("sites"),
        F.min("site_x").alias("west"),
        min_by("site_y", "site_x").alias("westmost_y"),
        F.max("site_x").alias("east"),
        F.min("site_y").alias("south"),
        F.max("site_y").alias("north"),
    )
    upper_bound = F.min(distance(x, y, "west", "westmost_y")).over(
        Window.partitionBy(x, y)
    )
    bbox_distance = distance(
        x, y, greatest("west", least(x, "east")), greatest("south", least(y, "north"))
    )
    return (
        candidates_df.join(broadcast_if_small(cell_stats_df), CELL_COLUMNS)
        .withColumn("reach", least("reach", upper_bound))
        .filter(bbox_distance <= col("reach"))
        .select(x, y, "reach", *CELL_COLUMNS, "sites")
    )
