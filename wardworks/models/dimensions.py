"""The location and service type dimensions, derived from the raw records."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col

from wardworks.functions.logic import any_of, present
from wardworks.models.staging import STAGED_NAMES, stage
from wardworks.operators.frames import scalar
from wardworks.operators.joins import PlaceholderLookup, join_null_safe
from wardworks.operators.numbering import with_row_number
from wardworks.storage.scratch import checkpoint
from wardworks.storage.tables import Table


@dataclass(frozen=True)
class Dimension:
    """A dimension built from distinct combinations of staged columns, with a gapless surrogate key.

    Attributes:
        name: The table name.
        key: The name of the surrogate key column.
        attributes: The staged columns that define a member.
        needs_any: A raw record produces a member only if at least one of these columns is not null.
        matched_on: The join keys used to look up a request's member, each mapped to its null placeholder.
            Surrogate keys are assigned in order of these columns, then the remaining attributes.
    """

    name: str
    key: str
    attributes: tuple[str, ...]
    needs_any: tuple[str, ...]
    matched_on: Mapping[str, int | str]

    def new_members(
        self, raw: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Return the members in `raw` that are not in `existing`, with keys continuing from the current maximum.

        Existing keys never change, so foreign keys in previously written facts stay valid.
        """
        staged = stage(raw, self.attributes)
        members = (
            staged.filter(any_of(map(present, self.needs_any)))
            .select(*self.attributes)
            .distinct()
        )
        max_key = 0
        if existing is not None:
            members = join_null_safe(
                members, existing.select(*self.attributes), self.attributes, "left_anti"
            )
            max_key = scalar(existing, F.max(self.key)) or 0
        sort_order = map(
            asc_nulls_last, dict.fromkeys([*self.matched_on, *self.attributes])
        )
        return with_row_number(
            members, list(sort_order), self.key, after=max_key
        ).select(self.key, *self.attributes)

    def key_lookup(self, members: DataFrame) -> PlaceholderLookup:
        """Return a lookup that assigns each request the lowest surrogate key among its matching members."""
        return PlaceholderLookup(members, self.matched_on, self.key, self.key)

    def extend(
        self, table: Table, raw: DataFrame, label: str = ""
    ) -> PlaceholderLookup:
        """Append new members from `raw` to the dimension table and return a key lookup over the full table."""
        table.append(self.new_members(raw, table.read_if_exists()), label)
        return self.key_lookup(table.read())

    def as_reported(self, requests: DataFrame, raw: DataFrame) -> DataFrame:
        """Resolve the first join key to the value a join to this dimension would return, without building it.

        The join returns the request's own value, with one exception: a null resolves to the placeholder if a
        matching raw record contains the literal placeholder value, because that member has the lower surrogate key.
        """
        join_key, placeholder = next(iter(self.matched_on.items()))
        placeholder_rows = stage(raw, self.matched_on).filter(
            col(join_key) == placeholder
        )
        joined = PlaceholderLookup(
            placeholder_rows, self.matched_on, join_key, "_placeholder"
        ).add_to(requests)
        return joined.withColumn(join_key, coalesce(join_key, "_placeholder")).drop(
            "_placeholder"
        )


LOCATION = Dimension(
    name="dim_location",
    key="location_key",
    attributes=(
        "community_area_id",
        "zip_code",
        "police_district",
        "police_sector",
        "police_beat",
        "precinct",
        "sanitation_division_days",
        "electrical_district",
        "electricity_grid",
    ),
    needs_any=("community_area_id", "zip_code"),
    matched_on={"community_area_id": -1, "zip_code": "", "police_beat": ""},
)

SERVICE_TYPE = Dimension(
    name="dim_service_type",
    key="service_type_key",
    attributes=("sr_type", "sr_short_code", "created_department", "owner_department"),
    needs_any=("sr_type",),
    matched_on={"sr_type": "", "sr_short_code": ""},
)


def dimension_values(raw: DataFrame) -> DataFrame:
    """Return the distinct raw service types, locations and wards in a single scan.

    Each row populates one of the three grouping sets and leaves the other columns null, so the result can replace
    the raw records when building dimensions.
    """
    raw_names = {staged: name for name, staged in STAGED_NAMES.items()}
    groups = SERVICE_TYPE.attributes, LOCATION.attributes, ["ward_id"]
    grouping_sets = [[raw_names.get(name, name) for name in group] for group in groups]
    return checkpoint(
        raw.groupingSets(grouping_sets, *chain(*grouping_sets)).count().drop("count")
    )
