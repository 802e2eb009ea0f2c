"""Address standardization and fuzzy matching.

Rules normalize case and whitespace, strip remarks and abbreviate words such as 'Avenue'. Typos are matched with
blocking keys: a street name is indexed under itself and each single-character deletion, so names that differ by
one insertion, deletion, substitution or transposition share a key. The highest-ranked spelling is selected for
each key, which avoids pairwise comparisons. Keys include the house number and grid cell, so similarly named
streets in different locations are not merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    left,
    length,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from wardworks.analyses.places import POINT, has_coordinates
from wardworks.analyses.repeats import COMPLAINT_KEYS, count_repeats
from wardworks.functions.logic import present
from wardworks.functions.text import upper_preserving_length
from wardworks.operators.graph import find_chain_roots
from wardworks.operators.joins import broadcast_if_small
from wardworks.operators.spatial import CELL_COLUMNS, with_cell
from wardworks.storage.scratch import checkpoint

# Postal abbreviations of directions and street types.
DIRECTIONS = {"NORTH": "N", "SOUTH": "S", "EAST": "E", "WEST": "W"}
STREET_TYPES = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "PLAZA": "PLZ",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
}

_REMARK_PATTERN = r"(?s)(?<=.)(?:[,;(]|\s-\s).*"
_SEPARATOR_PATTERN = r"[\s\p{Zs}.]+"


def _regex_alternation(abbreviations: dict[str, str]) -> str:
    return "|".join([*abbreviations, *abbreviations.values()])


# Captures house number, optional direction, street name and optional street type. Non-matching text is not split.
_ADDRESS_PATTERN = rf"(?s)^(\d[^ ]*) (?:({_regex_alternation(DIRECTIONS)}) )?(.+?)(?: ({_regex_alternation(STREET_TYPES)}))?\z"


def _abbreviate(word: Column, abbreviations: dict[str, str]) -> Column:
    lookup = map_from_arrays(
        lit(list(abbreviations)), lit(list(abbreviations.values()))
    )
    return coalesce(try_element_at(lookup, word), word)


def with_standardized_address(df: DataFrame) -> DataFrame:
    """Parse `street_address` into `number`, `direction`, `name` and `kind`, and add its `standard` form."""
    without_remark = regexp_replace("street_address", _REMARK_PATTERN, "")
    normalized = trim(
        regexp_replace(upper_preserving_length(without_remark), _SEPARATOR_PATTERN, " ")
    )
    tokens = split(regexp_replace("tidy", _ADDRESS_PATTERN, "$1\n$2\n$3\n$4"), "\n")
    house_number, direction, street_name, street_type = (
        nullif(get("pieces", index), lit("")) for index in range(4)
    )
    components = {
        "number": when(street_name.isNotNull(), house_number),
        "direction": _abbreviate(direction, DIRECTIONS),
        "name": street_name,
        "kind": _abbreviate(street_type, STREET_TYPES),
    }
    standardized = (
        when(present("name"), concat_ws(" ", *components))
        .when(col("tidy") != "", col("tidy"))
        .otherwise(col("street_address"))
    )
    tokenized = df.withColumn("tidy", normalized).withColumn("pieces", tokens)
    return (
        tokenized.withColumns(components)
        .withColumn("standard", standardized)
        .drop("tidy", "pieces")
    )


def resolve_addresses(
    requests: DataFrame, cell_size_feet: int = 300, min_name_length: int = 4
) -> DataFrame:
    """Build a crosswalk from every non-blank `street_address` to its `resolved_address`.

    `resolution` is 'unchanged' if the two differ at most in case, 'standardized' for a rule-based change and
    'corrected' for a typo fix. `requests` counts the requests with that spelling. Street names that contain a digit
    or are shorter than `min_name_length` are standardized but never corrected, because a single character can
    distinguish two such streets.
    """
    coordinates = {axis: when(has_coordinates(), col(axis)) for axis in POINT}
    address_cell_counts = checkpoint(
        with_standardized_address(
            with_cell(
                requests.filter(col("street_address") != "").withColumns(coordinates),
                *POINT,
                cell_size_feet,
            )
            .groupBy(
                "street_address",
                when(present(*POINT), struct(*CELL_COLUMNS)).alias("cell"),
            )
            .agg(count("*").alias("requests"))
        )
    )
    resolved_address = coalesce("corrected", "standard")
    resolution = (
        when(present("corrected"), "corrected")
        .when(
            col("standard") == upper_preserving_length(col("street_address")),
            "unchanged",
        )
        .otherwise("standardized")
    )
    return (
        address_cell_counts.groupBy("street_address", "standard")
        .agg(F.sum("requests").alias("requests"))
        .join(
            broadcast_if_small(
                _find_spelling_corrections(address_cell_counts, min_name_length)
            ),
            "standard",
            "left",
        )
        .select(
            "street_address",
            resolved_address.alias("resolved_address"),
            resolution.alias("resolution"),
            "requests",
        )
    )


def with_resolved_addresses(requests: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replace each `street_address` with its resolved form for use in the repeat analyses."""
    lookup = broadcast_if_small(crosswalk.select("street_address", "resolved_address"))
    joined = requests.join(lookup, "street_address", "left")
    resolved = joined.withColumn(
        "street_address", coalesce("resolved_address", "street_address")
    )
    return resolved.select(*requests.columns)


def hidden_repeats(requests: DataFrame) -> DataFrame:
    """Compare repeat counts by exact address and by resolved address for each service type."""
    complaints = checkpoint(requests.select(*COMPLAINT_KEYS, "created_date", *POINT))
    resolved = with_resolved_addresses(complaints, resolve_addresses(complaints))
    exact_counts = count_repeats(complaints).withColumnRenamed(
        "repeats", "exact_repeats"
    )
    resolved_counts = count_repeats(resolved).select(
        "sr_type", col("repeats").alias("resolved_repeats")
    )
    additional_repeats = col("resolved_repeats") - col("exact_repeats")
    return exact_counts.join(resolved_counts, "sr_type").withColumn(
        "hidden_repeats", additional_repeats
    )


def _find_spelling_corrections(
    address_cell_counts: DataFrame, min_name_length: int
) -> DataFrame:
    """Map each misspelled `standard` address to its `corrected` form."""
    street_name = col("name")
    candidates = address_cell_counts.filter(
        (length(street_name) >= min_name_length) & ~street_name.rlike(r"\d")
    )
    # Rank by distinct house numbers first: real streets have many and typos have few, regardless of request volume.
    house_counts = candidates.groupBy("name").agg(
        count_distinct("number").alias("houses")
    )
    variant_hashes = transform(
        sequence(lit(0), length(street_name)),
        lambda index: xxhash64(
            concat(left(street_name, index), substr(street_name, index + 2))
        ),
    )
    # Each window partition holds only the distinct spellings of one address, regardless of its request volume.
    blocking_keys = ("number", "direction", "kind", "cell")
    ranking_key = struct("houses", "requests", length(street_name), "standard")
    preferred_spellings = (
        candidates.filter(present("cell"))
        .groupBy(*blocking_keys, "name", "standard")
        .agg(F.sum("requests").alias("requests"))
        .withColumn("spellings", count("*").over(Window.partitionBy(*blocking_keys)))
        .filter(col("spellings") > 1)
        .join(broadcast_if_small(house_counts), "name")
        .withColumn("variant", explode(array_distinct(variant_hashes)))
        .withColumn(
            "elected",
            F.max(ranking_key).over(Window.partitionBy(*blocking_keys, "variant")),
        )
        .groupBy(col("standard").alias("node"))
        .agg(F.max("elected")["standard"].alias("parent"))
    )
    roots = find_chain_roots(
        preferred_spellings.withColumn("parent", nullif("parent", "node"))
    )
    return roots.filter(present("root")).select(
        col("node").alias("standard"), col("root").alias("corrected")
    )
