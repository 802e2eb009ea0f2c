"""Build and query the star schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardworks.models.calendar import build_calendar
from wardworks.models.dimensions import (
    LOCATION,
    SERVICE_TYPE,
    Dimension,
    dimension_values,
)
from wardworks.models.fact import FACT_INPUTS, build_fact
from wardworks.models.staging import current_requests
from wardworks.models.wards import (
    WardMap,
    delivered_wards,
    ward_dimension,
    ward_history_changes,
)
from wardworks.operators.frames import run_concurrently
from wardworks.operators.joins import PlaceholderLookup, join_lookups

# Columns of the denormalized table used by reporting tools.
EXPORT_COLUMNS = (
    "sr_number",
    "status",
    "origin",
    "street_address",
    "resolution_time_days",
    "sr_type",
    "sr_short_code",
    "owner_department",
    "community_area_id",
    "zip_code",
    "police_beat",
    "precinct",
    "ward_id",
    "map_version",
    "created_year",
    "created_quarter",
    "created_day_name",
    "created_on_weekend",
    "closed_year",
    "closed_month_name",
)


@dataclass(frozen=True)
class Star:
    """The request fact table and its four dimensions."""

    fact: DataFrame
    service_types: DataFrame
    locations: DataFrame
    wards: DataFrame
    calendar: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the fact and dimension tables, keyed by published name."""
        return {
            "fct_requests": self.fact,
            SERVICE_TYPE.name: self.service_types,
            LOCATION.name: self.locations,
            "dim_ward": self.wards,
            "dim_date": self.calendar,
        }

    def requests(self) -> DataFrame:
        """Join the fact table to the service type, location and ward dimensions for analytical queries."""
        return join_lookups(self.fact.drop("ward_id"), self._described_by())

    def export(self) -> DataFrame:
        """Join the fact table to all dimensions, using the date dimension for both created and closed dates."""
        created_dates = self.calendar.select(
            col("date_key").alias("created_date_key"),
            col("date_year").alias("created_year"),
            col("date_quarter").alias("created_quarter"),
            col("day_name").alias("created_day_name"),
            col("is_weekend").alias("created_on_weekend"),
        )
        closed_dates = self.calendar.select(
            col("date_key").alias("closed_date_key"),
            col("date_year").alias("closed_year"),
            col("month_name").alias("closed_month_name"),
        )
        lookups = {
            **self._described_by(),
            "created_date_key": created_dates,
            "closed_date_key": closed_dates,
        }
        return join_lookups(self.fact.drop("ward_id", "created_year"), lookups).select(
            *EXPORT_COLUMNS
        )

    def _described_by(self) -> dict[str, DataFrame]:
        return {
            SERVICE_TYPE.key: self.service_types,
            LOCATION.key: self.locations,
            "ward_map_key": self.wards.filter("is_current").select(
                "ward_map_key", "ward_id", "map_version"
            ),
        }


def build_star(raw: DataFrame, maps: Sequence[WardMap]) -> Star:
    """Build the star schema from raw deliveries without a stored warehouse. The fact table is evaluated lazily."""
    spark = raw.sparkSession
    values, requests = run_concurrently(
        spark,
        partial(dimension_values, raw),
        partial(current_requests, raw, FACT_INPUTS),
    )

    def build_dimension(dimension: Dimension) -> tuple[DataFrame, PlaceholderLookup]:
        members = dimension.new_members(values)
        return members, dimension.key_lookup(members)

    (service_types, service_type_keys), (locations, location_keys), wards, calendar = (
        run_concurrently(
            spark,
            partial(build_dimension, SERVICE_TYPE),
            partial(build_dimension, LOCATION),
            lambda: ward_dimension(
                ward_history_changes(None, delivered_wards(values), maps)
            ),
            partial(build_calendar, spark),
        )
    )
    fact = build_fact(requests, service_type_keys, location_keys, maps)
    return Star(fact, service_types, locations, wards, calendar)
