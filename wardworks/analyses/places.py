"""Spatial analyses of requests. Coordinates are planar, in feet; 0 or less means the location is unknown."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    when,
)

from wardworks.analyses.resolution import STREET_KEYWORDS
from wardworks.functions.logic import holds, present
from wardworks.functions.text import contains_any
from wardworks.operators.graph import connected_components
from wardworks.operators.joins import broadcast_if_small
from wardworks.operators.spatial import nearest_site, with_cell
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.scratch import checkpoint

POINT = ("x_coordinate", "y_coordinate")

# Exclusive upper bound for valid coordinates.
_MAX_COORDINATE = 100_000_000


def has_coordinates() -> Column:
    """Return whether both coordinates of a request are known."""
    return holds((col("x_coordinate") > 0) & (col("y_coordinate") > 0))


def fill_missing_area(requests: DataFrame, radius_feet: float = 1000) -> DataFrame:
    """Impute each missing community area from the nearest request within `radius_feet` that has one."""
    area_col = "community_area_id"
    # Build both join sides in one pass: donors are deduplicated by point, requests without an area keep their key.
    locations = checkpoint(
        requests.filter(~present(area_col) | ((col(area_col) > 0) & has_coordinates()))
        .groupBy(when(~present(area_col), col(REQUEST_KEY)).alias(REQUEST_KEY), *POINT)
        .agg(F.min(area_col).alias(area_col))
    )
    missing = locations.filter(~present(area_col)).drop(area_col)
    nearest = nearest_site(
        missing.filter(has_coordinates()),
        locations.filter(present(area_col)),
        *POINT,
        area_col,
        radius_feet,
    )
    return missing.join(broadcast_if_small(nearest), list(POINT), "left").select(
        REQUEST_KEY,
        when(present(area_col), "filled")
        .when(has_coordinates(), "no_donor")
        .otherwise("no_point")
        .alias("outcome"),
        col(area_col).alias("filled_area_id"),
        col("distance").alias("distance_feet"),
    )


def find_hotspots(
    requests: DataFrame,
    keywords: Sequence[str] = STREET_KEYWORDS,
    cell_feet: int = 1320,
    density_factor: int = 2,
) -> DataFrame:
    """Cluster adjacent grid cells with at least `density_factor` times the mean request count of non-empty cells."""
    is_eligible = (
        contains_any(col("sr_type"), keywords)
        & has_coordinates()
        & (greatest(*POINT) < _MAX_COORDINATE)
    )
    # Cell IDs are column-major, with a padding row so that adjacency does not wrap into the next column.
    height = _MAX_COORDINATE // cell_feet + 2
    cells = checkpoint(
        with_cell(requests.filter(is_eligible), *POINT, cell_feet)
        .groupBy((col("cell_x") * height + col("cell_y")).alias("node"))
        .agg(count("*").alias("requests"), *(F.sum(axis).alias(axis) for axis in POINT))
    )
    cell_count, total_requests = cells.agg(count("*"), F.sum("requests")).first()
    dense_cells = cells.filter(
        col("requests").cast("decimal(19)") * cell_count
        >= density_factor * (total_requests or 0)
    )
    forward_neighbours = array(
        *(col("node") + offset for offset in (1, height - 1, height, height + 1))
    )
    edges = dense_cells.select(
        col("node").alias("src"), explode(forward_neighbours).alias("dst")
    ).join(dense_cells.select(col("node").alias("dst")), "dst", "left_semi")
    anchor = coalesce("component", "node")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(
            floor(anchor / height).alias("anchor_x"),
            (anchor % height).alias("anchor_y"),
        )
        .agg(
            count("*").alias("cells"),
            F.sum("requests").alias("requests"),
            (F.sum("x_coordinate") / F.sum("requests")).alias("centre_x"),
            (F.sum("y_coordinate") / F.sum("requests")).alias("centre_y"),
        )
    )
