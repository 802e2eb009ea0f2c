"""Impact of ward redistricting on request volumes and address assignments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    struct,
    when,
    year,
)

from wardworks.functions.dates import timestamp_ntz_lit, descending_time_key
from wardworks.functions.logic import present
from wardworks.functions.numbers import safe_divide
from wardworks.models.wards import WardMap
from wardworks.operators.frames import scalar
from wardworks.operators.numbering import ranked_report
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.scratch import checkpoint

# Map versions before and after the latest redistricting, and the year range to compare.
OLD_MAP = "2015_MAP"
NEW_MAP = "2023_MAP"
COMPARED_YEARS = (2022, 2026)


def volume_shift(
    requests: DataFrame,
    years: tuple[int, int] = COMPARED_YEARS,
    old_map: str = OLD_MAP,
    new_map: str = NEW_MAP,
) -> DataFrame:
    """Count each ward's requests under the old and new maps. `requests` must include `map_version`.

    The two maps cover periods of different length; `daily_rates` corrects for that.
    """
    version = col("map_version")
    old_count = count_if(version == old_map)
    new_count = count_if(version == new_map)
    report = (
        requests.filter(
            year("created_date").between(*years) & version.isin(old_map, new_map)
        )
        .groupBy("ward_id")
        .agg(
            old_count.alias("historical_map_volume"),
            new_count.alias("current_map_volume"),
            (new_count - old_count).alias("volume_shift"),
        )
    )
    return ranked_report(report, asc("ward_id"))


def reassignment_flows(
    requests: DataFrame, old_map: str = OLD_MAP, new_map: str = NEW_MAP
) -> DataFrame:
    """Build a crosswalk from old to new wards using the addresses seen under both maps.

    An address moves from the ward of its last request under the old map to that of its first under the new map.
    """
    version = col("map_version")
    created = col("created_date")

    def get_first_ward(map_version: str, sort_key: Column) -> Column:
        return F.min(
            when(version == map_version, struct(sort_key, REQUEST_KEY, "ward_id"))
        )["ward_id"]

    return (
        requests.filter(version.isin(old_map, new_map) & (col("street_address") != ""))
        .groupBy("street_address")
        .agg(
            get_first_ward(old_map, descending_time_key(created)).alias("old_ward_id"),
            get_first_ward(new_map, created).alias("new_ward_id"),
            count("*").alias("requests"),
        )
        .filter(present("old_ward_id", "new_ward_id"))
        .groupBy("old_ward_id", "new_ward_id")
        .agg(count("*").alias("addresses"), F.sum("requests").alias("requests"))
        .withColumn(
            "share_of_old_ward",
            col("addresses")
            / F.sum("addresses").over(Window.partitionBy("old_ward_id")),
        )
    )


def daily_rates(
    requests: DataFrame,
    maps: Sequence[WardMap],
    new_map: str = NEW_MAP,
    days: int = 365,
) -> DataFrame:
    """Compare each ward's demand in equal periods before and after a map took effect, relative to town-wide growth."""
    effective_from = timestamp_ntz_lit(
        next(
            (
                ward_map.effective_from
                for ward_map in maps
                if ward_map.map_version == new_map
            ),
            None,
        )
    )
    offset = col("created_date") - effective_from
    period = make_dt_interval(lit(days))
    is_after = col("created_date") >= effective_from
    per_ward = checkpoint(
        requests.filter(present("ward_id") & (offset >= -period) & (offset < period))
        .groupBy("ward_id")
        .agg(
            count_if(~is_after).alias("before_requests"),
            count_if(is_after).alias("after_requests"),
        )
    )
    before = col("before_requests")
    after = col("after_requests")
    town_growth = lit(scalar(per_ward, safe_divide(F.sum(after), F.sum(before)))).cast(
        "double"
    )
    return per_ward.withColumns(
        {
            "before_per_day": before / days,
            "after_per_day": after / days,
            "relative_growth": safe_divide(safe_divide(after, before), town_growth),
        }
    )
