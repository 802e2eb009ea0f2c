"""Read-only serving layer that runs the three analyses using only the stored star schema."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardworks.analyses import redistricting, repeats, resolution
from wardworks.functions.text import contains_any
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE
from wardworks.operators.joins import join_lookups
from wardworks.plans.warehouse import Warehouse


@dataclass(frozen=True)
class PublishedStar:
    """Queries warehouse models by name. Dimensions are inner-joined, so unmatched fact rows are excluded."""

    table: Callable[[str], DataFrame]

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Open the warehouse stored in `folder`. No catalog is required."""
        return cls(Warehouse(spark, folder).model)

    @classmethod
    def in_namespace(cls, spark: SparkSession, namespace: str) -> Self:
        """Open the warehouse published in the given catalog schema."""
        return cls(lambda name: spark.table(f"{namespace}.{name}"))

    def resolution_trend(self) -> DataFrame:
        """Return median days to complete street repairs by area and year, excluding the unknown-area placeholder."""
        area = col("community_area_id")
        dimensions = {
            SERVICE_TYPE.key: self._service_types().filter(
                contains_any(col("sr_type"), resolution.STREET_KEYWORDS)
            ),
            LOCATION.key: self.table(LOCATION.name)
            .select(LOCATION.key, area)
            .filter(area != -1),
            "created_date_key": self.table("dim_date").select(
                col("date_key").alias("created_date_key")
            ),
        }
        return resolution.resolution_trend(
            join_lookups(self.table("fct_requests"), dimensions, "inner")
        )

    def repeat_complaints(self) -> DataFrame:
        """Rank service types by their share of repeat requests at the same address."""
        dimensions = {SERVICE_TYPE.key: self._service_types()}
        return repeats.repeat_complaints(
            join_lookups(self.table("fct_requests"), dimensions, "inner")
        )

    def redistricting_shift(
        self, years: tuple[int, int] = redistricting.COMPARED_YEARS
    ) -> DataFrame:
        """Compare each ward's request volume under the old and new maps, pruning partitions outside `years`."""
        facts = self.table("fct_requests").filter(col("created_year").between(*years))
        wards = (
            self.table("dim_ward")
            .filter("is_current")
            .select("ward_map_key", "ward_id", "map_version")
        )
        return redistricting.volume_shift(
            join_lookups(facts, {"ward_map_key": wards}, "inner"), years
        )

    def _service_types(self) -> DataFrame:
        return self.table(SERVICE_TYPE.name).select(SERVICE_TYPE.key, "sr_type")
