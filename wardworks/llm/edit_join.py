"""Partition-based edit distance self-join (Li, Deng, Wang and Feng, 2011), using only Spark built-in functions.

A line that allows k edits is split into k + 1 segments, which become its index entries. With at most k edits, one
segment stays intact, so a similar line can find it by looking up the few substrings that could match that segment.

Each line generates dozens of lookup keys, which together are much larger than its text. The index is therefore
processed one shard at a time, with a Bloom filter on the shard's keys, so only lookups that may match are materialized
or shuffled. Lookups identify their line by a surrogate ID, so their size does not depend on the original ID.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_max,
    arrays_overlap,
    bit_count,
    call_function,
    col,
    collect_list,
    encode,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardworks.llm.edit_distance import (
    banded_edit_distance,
    strip_common_affixes,
    let,
    with_affixes_trimmed,
)
from wardworks.llm.gram_counts import count_diff_lower_bound, gram_counts
from wardworks.operators.dedup import top_per_key
from wardworks.operators.frames import literal_array, union_all, with_column_once
from wardworks.operators.joins import hint_by_size, restrict_to_keys
from wardworks.operators.key_filter import FULL_AT_KEYS, split_by_keys
from wardworks.storage.scratch import materialize, release_shuffles, scratch_space

CHARS_PER_EDIT = 12
SKEWED_BUCKET_THRESHOLD = 32

# In a skewed bucket, compare each line with this many of the earliest probes, and with the rest only if none match.
_LEADERS = 16

# A shard holds an eighth of the index, with at least this many entries and at most the Bloom filter's capacity.
MIN_SHARD_ENTRIES = 1 << 22
_NUM_SHARDS = 8
_LAYOUT_SCHEMA = "allowed int, width int, shortest int, longest int, entries long"
_PAIR_COLUMNS = ("line_id", "other_id", "allowed")
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
_SMALL_PAGE_OPTIONS = _NO_DICTIONARY_OPTIONS | {
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_CLASSES_PER_CELL = 3
_LETTER_COUNT_GROUPS = {"common_letters": " etaoinr", "other_letters": "shdlucbg"}
_SIGNATURE_COLUMNS = ("line_id", "length", *_LETTER_COUNT_GROUPS, "parities")

# Spark's banded Levenshtein supports codegen but is quadratic in string length; the bit-parallel version is linear.
_BIT_PARALLEL_MIN_BYTES = 2_000


class _IndexShard(NamedTuple):
    """An index shard: a subset of `segments` for adjacent `layouts`, with an estimated number of `entries`."""

    layouts: list[Row]
    segments: range
    entries: int


def find_similar_pairs(
    lines: DataFrame,
    max_edits: int,
    crowded_bucket: int = SKEWED_BUCKET_THRESHOLD,
    min_edits: int | None = None,
) -> DataFrame:
    """Return each pair of similar lines once, as `line_id`, `other_id` and their edit distance `edits`.

    `lines` must have a unique `line_id` and a `line`; null lines never match. The distance threshold is `max_edits`.
    With `min_edits`, it is one edit per `CHARS_PER_EDIT` characters of the shorter line, clamped to those two bounds.

    Templated lines share segments without being similar, so candidates are filtered by `_letter_count_signatures`
    before verification. At the lowest threshold, they are also filtered by `_parity_bitmask`, and buckets with more
    than `crowded_bucket` probes are split by `_blocking_keys`. At higher thresholds, edits could affect every character
    class, so those skewed buckets are filtered by `gram_counts` instead. No filter causes false negatives.
    """
    fewest = max_edits if min_edits is None else min(min_edits, max_edits)
    with scratch_space(lines.sparkSession, "lines") as space:
        name = struct(F.length("line").alias("length"), "line_id")
        lines, candidates, skewed = _generate_candidates(
            lines, name, fewest, max_edits, crowded_bucket, space
        )
        if skewed is not None:
            candidates = candidates.union(
                _skewed_candidates(skewed, skewed, fewest).select(*_PAIR_COLUMNS)
            )
        similar = _verified(
            materialize(candidates.distinct(), space), lines, max_edits, space
        )
        longer_id, shorter_id = (
            func("name", "other_name")["line_id"] for func in (greatest, least)
        )
        return materialize(
            similar.select(
                longer_id.alias("line_id"), shorter_id.alias("other_id"), "edits"
            )
        )


def find_near_duplicate_lines(
    lines: DataFrame,
    max_edits: int,
    crowded_bucket: int = SKEWED_BUCKET_THRESHOLD,
    min_edits: int | None = None,
) -> DataFrame:
    """Return each `line_id` that comes later in a `find_similar_pairs` pair, by the unique, sortable `place` column.

    One match is enough to mark a duplicate, which avoids comparing all pairs. In a skewed bucket, each line is compared
    with the earliest lines first. Unmatched lines are then compared with all earlier lines, so the result is exact.
    """
    fewest = max_edits if min_edits is None else min(min_edits, max_edits)
    is_later = col("place") > col("other.place")

    def pair_with_earlier(unmatched: DataFrame, earlier: DataFrame) -> DataFrame:
        # The longer line always probes for the shorter one, regardless of order, so join in both directions.
        forward = (
            _skewed_candidates(unmatched, earlier, fewest)
            .filter(is_later)
            .select(*_PAIR_COLUMNS)
        )
        return forward.union(
            _skewed_candidates(earlier, unmatched, fewest)
            .filter(~is_later)
            .select(*_PAIR_COLUMNS)
        )

    with scratch_space(lines.sparkSession, "lines") as space:
        name = struct("place", "line_id")
        lines, candidates, skewed = _generate_candidates(
            lines, name, fewest, max_edits, crowded_bucket, space, "name.place"
        )

        def find_duplicates(candidates: DataFrame) -> DataFrame:
            similar = _verified(
                materialize(candidates.distinct(), space), lines, max_edits, space
            )
            later_id = when(col("name") > col("other_name"), col("line_id")).otherwise(
                col("other_id")
            )
            return similar.select(
                later_id.alias("line_id"), greatest("name", "other_name").alias("name")
            ).distinct()

        if skewed is None:
            return materialize(find_duplicates(candidates).select("name.line_id"))
        earliest = top_per_key(
            skewed.select("key", "line_id", "place"),
            ["key"],
            [col("place")],
            _LEADERS,
            "rank",
        )
        leaders = materialize(
            restrict_to_keys(skewed, earliest, ["key", "line_id"]), space
        )
        duplicates = materialize(
            find_duplicates(
                candidates.union(_leader_candidates(skewed, leaders, fewest))
            ),
            space,
        )
        unmatched = materialize(
            skewed.join(hint_by_size(duplicates.drop("name")), "line_id", "left_anti"),
            space,
        )
        release_shuffles(lines.sparkSession)
        return materialize(
            duplicates.union(
                find_duplicates(pair_with_earlier(unmatched, skewed))
            ).select("name.line_id")
        )


def _allowed_edits(fewest: int, max_edits: int, length: Column) -> Column:
    return least(
        greatest(floor(length / CHARS_PER_EDIT), lit(fewest)), lit(max_edits)
    ).cast("int")


def _store_sorted_by_length(
    lines: DataFrame, name: Column, fewest: int, max_edits: int, space: str
) -> DataFrame:
    """Materialize the lines with their `_SIGNATURE_COLUMNS`, sorted by length so each shard can skip Parquet pages.

    In the result, `line_id` is a surrogate ID and the `name` struct holds the caller's original identifier.
    """
    valid = lines.select(name.alias("name"), "line").select("*", "name.*").dropna()
    sorted_lines = valid.select(
        "name", "line", F.length("line").alias("length")
    ).sortWithinPartitions("length")
    parities = when(
        _allowed_edits(fewest, max_edits, col("length") - fewest) == fewest,
        _parity_bitmask(_code_points()),
    )
    signature = {
        "line_id": monotonically_increasing_id(),
        **_letter_count_signatures(col("line")),
        "parities": parities,
    }
    return materialize(
        sorted_lines.withColumns(signature), space, **_SMALL_PAGE_OPTIONS
    )


def _generate_candidates(
    lines: DataFrame,
    name: Column,
    fewest: int,
    max_edits: int,
    crowded_bucket: int,
    space: str,
    *extra_cols: str,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the lines that may have a match, candidate pairs from sparse buckets, and any probes from skewed buckets.

    The probes include `extra_cols`. The full copy of the input is deleted to free disk space for the subsequent joins.
    """
    allowed = partial(_allowed_edits, fewest, max_edits)
    spark = lines.sparkSession
    candidate_dfs = []
    skewed_dfs = []
    with scratch_space(spark, "index") as index_space:
        release_shuffles(spark)
        lines = _store_sorted_by_length(lines, name, fewest, max_edits, index_space)
        shards = list(_plan_index_shards(lines, allowed))
        for shard in shards:
            with scratch_space(spark, "keys") as shard_space:
                sparse, skewed = _build_probes(
                    lines, shard, fewest, crowded_bucket, shard_space
                )
                candidate_dfs.append(
                    materialize(
                        _sparse_candidates(sparse, fewest).select(*_PAIR_COLUMNS), space
                    )
                )
                if skewed is not None:
                    skewed_dfs.append(materialize(skewed, space))
            if len(shards) > 1:
                release_shuffles(spark)
        line_ids = union_all(
            [
                *map(_explode_pair_ids, candidate_dfs),
                *(df.select("line_id") for df in skewed_dfs),
            ]
        )
        distinct_ids = materialize(line_ids.distinct(), index_space)
        lines = _apply_bloom_filter(
            lines.select("line_id", "line", "name"), distinct_ids, "line_id"
        )
        lines = materialize(lines, space, **_SMALL_PAGE_OPTIONS)
    if not skewed_dfs:
        return lines, union_all(candidate_dfs), None
    skewed = union_all(skewed_dfs)
    texts = materialize(
        _apply_bloom_filter(
            lines.select("line_id", "line", *extra_cols), skewed, "line_id"
        ),
        space,
    )
    counts = gram_counts(
        texts.filter(allowed(F.length("line")) > fewest),
        ignored="".join(_LETTER_COUNT_GROUPS.values()),
    )
    if extra_cols:
        skewed = skewed.join(texts.drop("line").hint("merge"), "line_id")
    # Probes with the same key are very similar, so sorting them improves compression in every later shuffle.
    skewed = skewed.join(counts.hint("merge"), "line_id", "left").sortWithinPartitions(
        "key", *_LETTER_COUNT_GROUPS
    )
    return lines, union_all(candidate_dfs), materialize(skewed, space)


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("line_id", "other_id")).alias("line_id"))


def _plan_index_shards(
    lines: DataFrame, allowed: Callable[[Column], Column]
) -> Iterator[_IndexShard]:
    """Split the index into shards. Keys include their layout and segment, so matches never cross shards.

    Collects one row per layout to the driver. Widths keep three significant bits, so layouts are few at any scale.
    """
    layouts = sorted(
        lines.select("length", inline(array(_segment_layout(col("length"), allowed))))
        .groupBy("allowed", "width")
        .agg(
            *map(
                expr,
                (
                    "min(length) AS shortest",
                    "max(length) AS longest",
                    "sum(allowed + 1) AS entries",
                ),
            )
        )
        .collect()
    )
    capacity = min(
        max(
            sum(layout.entries for layout in layouts) // _NUM_SHARDS, MIN_SHARD_ENTRIES
        ),
        FULL_AT_KEYS,
    )
    groups: list[list[Row]] = []
    for layout in layouts or [
        Row(allowed=0, width=0, shortest=0, longest=0, entries=1)
    ]:
        if (
            not groups
            or sum(row.entries for row in groups[-1]) + layout.entries > capacity
        ):
            groups.append([])
        groups[-1].append(layout)
    for group in groups:
        num_entries, num_segments = (
            sum(layout.entries for layout in group),
            group[-1].allowed + 1,
        )
        splits = min(math.ceil(num_entries / FULL_AT_KEYS), num_segments)
        yield from (
            _IndexShard(group, range(i, num_segments, splits), num_entries // splits)
            for i in range(splits)
        )


def _build_probes(
    lines: DataFrame, part: _IndexShard, fewest: int, crowded_bucket: int, space: str
) -> tuple[DataFrame, DataFrame | None]:
    """Build the shard's index entries and lookups that may share a key with another line, with `_SIGNATURE_COLUMNS`.

    Returns the probes from sparse buckets, then those from skewed buckets (None if no bucket is skewed).
    """
    first, last = part.layouts[0], part.layouts[-1]
    lines = lines.filter(
        col("length").between(first.shortest, last.longest + last.allowed)
    )
    store = partial(materialize, space=space, **_NO_DICTIONARY_OPTIONS)
    entries, lookups = _segment_keys(lines, part)
    buckets = store(entries.groupBy("key").agg(F.count("*").alias("entries")))
    lookups = store(split_by_keys(lookups, buckets, ["key"], part.entries)[0])

    # Count the hits per bucket: every probe except its first index entry.
    hits = buckets.filter(col("entries") > 1).select(
        "key", (col("entries") - 1).alias("visitors")
    )
    hit_counts = store(
        hits.union(lookups.select("key", lit(1)))
        .groupBy("key")
        .agg(F.sum("visitors").alias("n"))
    )
    probes = lookups.unionByName(
        store(_apply_bloom_filter(entries, hit_counts, "key", part.entries))
    )

    skewed_keys = hit_counts.filter(col("n") >= crowded_bucket).select("key")
    if skewed_keys.isEmpty():
        return probes, None
    skewed_keys, uses_blocking = hint_by_size(skewed_keys), col("allowed") == fewest
    sparse, skewed = (
        probes.join(skewed_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    skewed = skewed.withColumn("passed_over", array().cast("array<long>"))
    if first.allowed > fewest:
        return sparse, skewed
    texts = _apply_bloom_filter(
        lines.filter(col("parities").isNotNull()),
        skewed.filter(uses_blocking),
        "line_id",
    )
    blocked_probes = (
        skewed.filter(uses_blocking)
        .groupBy("line_id")
        .agg(
            collect_list(struct(*lookups.drop(*_SIGNATURE_COLUMNS).columns)).alias(
                "keys"
            )
        )
        .join(texts, "line_id")
        .select(
            *_SIGNATURE_COLUMNS,
            "keys",
            inline(let(_code_points(), lambda codes: _blocking_keys(codes, fewest))),
        )
        .select(*_SIGNATURE_COLUMNS, "cell", "passed_over", inline("keys"))
        .withColumn("key", xxhash64("key", "cell"))
        .drop("cell")
    )
    return sparse, skewed.filter(~uses_blocking).unionByName(blocked_probes)


def _apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, max_keys: int = FULL_AT_KEYS
) -> DataFrame:
    """Keep rows whose key is in the materialized `keys_df`, plus a few false positives. Sized for up to `max_keys`."""
    return split_by_keys(rows, keys_df, [key], min(keys_df.count(), max_keys))[0]


def _sparse_candidates(probes: DataFrame, fewest: int) -> DataFrame:
    """Return signature-filtered matches from buckets small enough to collect into one row, shuffling probes once."""
    bucket = collect_list(struct(*probes.drop("key").columns)).alias("bucket")
    buckets = (
        probes.repartition("key").groupBy("key").agg(bucket).filter(size("bucket") > 1)
    )
    entries = buckets.withColumn("other", explode("bucket")).filter("other.is_entry")
    return _filter_by_signature(entries.select("other", inline("bucket")), fewest)


def _filter_by_signature(matches: DataFrame, fewest: int) -> DataFrame:
    """Keep matches between a probe and an `other` index entry with the same key unless signatures rule them out."""
    length_diff = col("length") - col("other.length")
    threshold = col("allowed")
    return (
        matches.filter(
            length_diff.between(0, threshold)
            & (F.abs(length_diff - col("shift")) <= threshold - col("depth"))
        )
        .filter(_hamming_distance(*_LETTER_COUNT_GROUPS) + length_diff <= 2 * threshold)
        .filter(
            (threshold > fewest)
            | (_hamming_distance("parities") + length_diff <= 2 * threshold)
        )
        .filter(col("before").isNull() | (col("before") != col("other.before")))
        .filter((length_diff > 0) | (col("line_id") > col("other.line_id")))
        .withColumns({"other_id": col("other.line_id"), "shortfall": length_diff})
    )


def _skewed_candidates(
    probe_side: DataFrame, index_side: DataFrame, fewest: int
) -> DataFrame:
    """Join `probe_side` to the index entries in `index_side` (as `other`) on `key` and apply the candidate filters."""
    entry = struct(
        *index_side.drop("key", "allowed", "depth", "shift", "is_entry").columns
    )
    index = index_side.filter("is_entry").select("key", entry.alias("other"))
    return _filter_skewed_matches(probe_side.join(index.hint("merge"), "key"), fewest)


def _leader_candidates(skewed: DataFrame, leaders: DataFrame, fewest: int) -> DataFrame:
    """Pair each probe with the `leaders` that precede it in its bucket and apply the candidate filters.

    The longer line is assigned to the probe side after the join, so the skewed probes are shuffled only once.
    """
    probe = struct(*skewed.drop("key").columns)
    follower = col("follower")
    leader = col("leader")
    right = leaders.select("key", probe.alias("leader")).hint("merge")
    joined = (
        skewed.select("key", probe.alias("follower"))
        .join(right, "key")
        .filter(follower["place"] > leader["place"])
    )
    length_diff = follower["length"] - leader["length"]
    follower_is_probe = (length_diff > 0) | (
        (length_diff == 0) & (follower["line_id"] > leader["line_id"])
    )
    probe_side, index_side = (
        when(follower_is_probe, a).otherwise(b)
        for a, b in permutations((follower, leader))
    )
    matches = joined.select(
        probe_side.alias("seeker"), index_side.alias("other")
    ).select("seeker.*", "other")
    return _filter_skewed_matches(matches.filter("other.is_entry"), fewest).select(
        *_PAIR_COLUMNS
    )


def _filter_skewed_matches(matches: DataFrame, fewest: int) -> DataFrame:
    """Filter matches by signature and `gram_counts`, dropping pairs already covered by an earlier blocking key.

    The unigram counts cover the characters that the letter count signatures omit.
    """
    matches = _filter_by_signature(matches, fewest)
    unigram_diff, bigram_diff = (
        count_diff_lower_bound(col(c), col("other")[c]) for c in ("singles", "pairs")
    )
    length_diff = col("shortfall")
    threshold = col("allowed")
    is_close = (
        _hamming_distance(*_LETTER_COUNT_GROUPS) + unigram_diff + length_diff
        <= 2 * threshold
    ) & (bigram_diff + length_diff <= 4 * threshold)
    return matches.filter(~arrays_overlap("passed_over", "other.passed_over")).filter(
        (threshold == fewest) | is_close
    )


def _hamming_distance(*columns: str) -> Column:
    return sum(bit_count(col(name).bitwiseXOR(col("other")[name])) for name in columns)


def _verified(
    candidates: DataFrame, lines: DataFrame, max_edits: int, space: str
) -> DataFrame:
    """Return the candidate pairs within their `allowed` edit distance, with `name`, `other_name` and `edits`."""
    release_shuffles(lines.sparkSession)
    texts = _apply_bloom_filter(
        lines, materialize(_explode_pair_ids(candidates).distinct(), space), "line_id"
    )
    pairs = candidates.join(texts.hint("merge"), "line_id")
    pairs = pairs.join(
        texts.toDF("other_id", "other", "other_name").hint("merge"), "other_id"
    )

    def builtin_distance(left: Column, right: Column) -> Column:
        return call_function("levenshtein", left, right, col("allowed"))

    def stripped_distance(pair: Column) -> Column:
        strings = (pair[0], pair[1])
        is_short = octet_length(pair[0]) < _BIT_PARALLEL_MIN_BYTES
        return when(is_short, builtin_distance(*strings)).otherwise(
            banded_edit_distance(*strings, max_edits)
        )

    cols = (col("line"), col("other"))
    is_long = octet_length("line") >= _BIT_PARALLEL_MIN_BYTES
    distance = when(
        is_long, let(strip_common_affixes(*cols), stripped_distance)
    ).otherwise(builtin_distance(*cols))
    with_distance = with_column_once(
        with_affixes_trimmed(pairs, "line", "other"), "edits", distance
    )
    similar = with_distance.filter(col("edits").between(0, col("allowed")))
    return similar.select("line_id", "other_id", "name", "other_name", "edits")


def _segment_keys(lines: DataFrame, part: _IndexShard) -> tuple[DataFrame, DataFrame]:
    """Return the shard's index entries (each line's own segments, flagged `is_entry`) and lookups, each with a `key`.

    A line probes each layout of shorter lines within its edit threshold. Segments alternate between the start and end
    of the line and evenly divide the layout's shortest length. With k edits, the segment at `depth` i from one end only
    needs lookups where at most i edits fall on that side and at most k - i on the other. `before` is the lookup key of
    the adjacent outer segment at the same `shift`, if any. A pair that matches on it is already covered there.
    """
    length, threshold, segment, depth, shift = map(
        col, ("length", "allowed", "segment", "depth", "shift")
    )
    min_diff = greatest(length - col("longest"), lit(0))
    max_diff = least(length - col("shortest"), threshold)

    def boundary(offset: int) -> Column:
        return floor(
            (depth + offset).cast("long") * col("shortest") / (threshold + 1)
        ).cast("int")

    segments = (
        lines.select("*", inline(literal_array(part.layouts, _LAYOUT_SCHEMA)))
        .filter(min_diff <= max_diff)
        .select("*", _fixed_width_text())
        .withColumn("segment", explode(lit(list(part.segments))))
        .filter(segment <= threshold)
        .withColumn("depth", shiftright(segment, 1))
        .withColumns({"outer": boundary(-1), "near": boundary(0), "far": boundary(1)})
    )
    shifts = sequence(greatest(-depth, min_diff - (threshold - depth)), depth)
    is_entry = ((min_diff == 0) & (shift == 0)).alias("is_entry")
    key = _segment_key(segment, col("near") + shift, col("far") + shift).alias("key")
    outer_key = when(
        F.abs(shift) < depth,
        _segment_key(segment - 2, col("outer") + shift, col("near") + shift),
    )
    columns = (
        *_SIGNATURE_COLUMNS,
        threshold,
        depth,
        shift,
        key,
        outer_key.alias("before"),
        is_entry,
    )
    entries = segments.withColumn("shift", lit(0)).filter(is_entry)
    return entries.select(*columns), segments.withColumn(
        "shift", explode(shifts)
    ).filter(~is_entry).select(*columns)


def _segment_layout(length: Column, allowed: Callable[[Column], Column]) -> Column:
    """Return a struct of the edits `allowed` at this length and the `width` of every segment except the last.

    The width is rounded down to three significant bits so that lines of similar length share probes.
    """
    raw_width = greatest(floor(length / (allowed(length) + 1)), lit(0))
    unit = F.pow(lit(2), floor(log2(greatest(raw_width, lit(4)))) - 2)
    return struct(
        allowed(length).alias("allowed"),
        (raw_width - raw_width % unit).cast("int").alias("width"),
    )


def _fixed_width_text() -> Column:
    """Encode the line as UTF-32 (four bytes per character) to allow random access to substrings."""
    return encode(make_valid_utf8("line"), "UTF-32").alias("characters")


def _segment_key(segment: Column, near: Column, far: Column) -> Column:
    """Hash the characters from `near` to `far` into a join key. Odd segments count from the end of the line."""
    start = when(segment.bitwiseAND(1) == 0, near * 4 + 1).otherwise(far * -4)
    return xxhash64(
        "allowed", "width", segment, substring("characters", start, (far - near) * 4)
    )


def _letter_count_signatures(line: Column) -> dict[str, Column]:
    """Encode the count of each letter in `_LETTER_COUNT_GROUPS` as a byte, where consecutive counts differ by one bit.

    An insertion or deletion flips at most one bit, and a substitution at most two.
    """
    signatures = dict.fromkeys(_LETTER_COUNT_GROUPS, lit(0).cast("long"))
    for name, letters in _LETTER_COUNT_GROUPS.items():
        for byte_index, letter in enumerate(letters):
            # Remove each letter once counted, so later letters scan a shorter string.
            remaining = replace(line, lit(letter))
            count = octet_length(line) - octet_length(remaining)
            line = remaining
            code = call_function("shiftright", lit(0xFF00), count % 16).bitwiseAND(0xFF)
            signatures[name] = signatures[name].bitwiseOR(
                shiftleft(code.cast("long"), 8 * byte_index)
            )
    return signatures


def _code_points() -> Column:
    characters = when(col("line") == "", array()).otherwise(split("line", ""))
    return transform(characters, lambda character: F.ascii(character))


def _blocking_keys(codes: Column, max_edits: int) -> Column:
    """Generate blocking keys such that two similar lines share at least one, wherever the edits occur.

    Characters are assigned to classes by code point. An edit affects at most two classes, so at least three of the
    2 * `max_edits` + 3 classes have the same character sequence in both lines. Each key (`cell`) lists the classes it
    skipped (`passed_over`). A pair that matches on a skipped class is already covered by an earlier key.
    """
    num_classes = 2 * max_edits + _CLASSES_PER_CELL

    def hash_class(class_id: Column) -> Column:
        return xxhash64(
            class_id, F.filter(codes, lambda code: code % num_classes == class_id)
        )

    def build_keys(hashes: Column) -> Column:
        def build_key(class_ids: Column) -> Column:
            selected = transform(class_ids, lambda class_id: hashes[class_id])
            skipped = array_except(F.slice(hashes, 1, array_max(class_ids)), selected)
            return struct(
                xxhash64(selected).alias("cell"), skipped.alias("passed_over")
            )

        return transform(
            lit(list(map(list, combinations(range(num_classes), _CLASSES_PER_CELL)))),
            build_key,
        )

    return let(transform(lit(list(range(num_classes))), hash_class), build_keys)


def _parity_bitmask(codes: Column) -> Column:
    """Return a bitmask with one bit per code point modulo 64, set if it occurs an odd number of times.

    An insertion or deletion flips one bit, and a substitution at most two.
    """
    one = lit(1).cast("long")
    return aggregate(
        codes,
        one - 1,
        lambda acc, code: acc.bitwiseXOR(call_function("shiftleft", one, code % 64)),
    )
