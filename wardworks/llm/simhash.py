"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are deduplicated before the search, so its cost scales with the number of distinct fingerprints.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardworks.llm.documents import document_key, keyed_rows, sanitize_text
from wardworks.llm.workers import apply_to_column
from wardworks.operators.frames import literal_array
from wardworks.operators.graph import connected_components
from wardworks.operators.joins import broadcast_if_small, join_sparse
from wardworks.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 2
HOT_BUCKET_THRESHOLD = 64

_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 14


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Shingles are n-grams of `shingle_words` words with A-Z lowercased; a shorter text is a single shingle. A
    fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so a tie gives 0.
    Fingerprints within Hamming distance `max_distance` are connected. Null, empty and blank texts have fingerprint 0
    and so form one group. Rows with a null id still connect other rows; `component_id` is null only if every id in
    the component is null.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    representatives = _group_representatives(
        fingerprints, col("document.doc_id"), max_distance
    )
    return fingerprints.join(representatives, "fingerprint", "left").select(
        "document.doc_id",
        "fingerprint",
        coalesce("leader", "document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the lowest `doc_id` (nulls first) in each group. Identical rows are deduplicated too."""
    fingerprints = _fingerprints(docs, shingle_words)
    members = fingerprints.join(
        _group_representatives(fingerprints, col("document"), max_distance),
        "fingerprint",
    )
    member_counts = members.groupBy(
        "document", (col("document") == col("leader")).alias("leads")
    ).count()
    duplicates = materialize(
        member_counts.filter(~col("leads") | (col("count") > 1)).drop("count")
    )

    rows = keyed_rows(docs)
    unique_rows = join_sparse(
        rows, duplicates.select("document"), ["document"], "left_anti"
    )
    repeated_rows = join_sparse(
        rows, duplicates.filter("leads").select("document"), ["document"], "left_semi"
    )
    return unique_rows.unionByName(repeated_rows.dropDuplicates(["document"])).select(
        "row.*"
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all pairs `src` < `dst` of distinct `fingerprint` values within Hamming distance `max_distance`.

    Each bit segment has its own hash table. By the pigeonhole principle, a matching pair is within a smaller radius
    in at least one segment, so probing that radius in each segment finds every pair. To limit skew, buckets with more
    than `hot_bucket_threshold` entries are split by an extra join key. This loses no pairs, because matching
    fingerprints agree on at least one of `max_distance` + 1 interleaved sets of bits.
    """
    fingerprint = col("fingerprint")
    home_bucket = fingerprint.bitwiseAND(col("mask"))
    probe_masks = literal_array(
        _probe_masks(max_distance, segments), "mask long, flips long"
    )
    probes = (
        fingerprints.select("fingerprint", inline(probe_masks))
        .withColumn("bucket", home_bucket.bitwiseXOR(col("flips")))
        .filter(col("bucket") <= home_bucket)
    )
    is_entry = col("flips") == 0
    bucket_sizes = probes.filter(is_entry).groupBy("mask", "bucket").count()
    hot_buckets = broadcast_if_small(
        bucket_sizes.filter(col("count") > hot_bucket_threshold)
    )

    interleaved_masks = [
        _to_bitmask(range(start, _BITS, max_distance + 1))
        for start in range(max_distance + 1)
    ]
    sub_buckets = array(
        *(
            xxhash64(lit(mask), fingerprint.bitwiseAND(mask))
            for mask in interleaved_masks
        )
    )
    probes = probes.join(hot_buckets, ["mask", "bucket"], "left").withColumn(
        "cell",
        explode(when(col("count").isNotNull(), sub_buckets).otherwise(array(lit(0)))),
    )
    join_keys = ["mask", "bucket", "cell"]
    index_entries = probes.filter(is_entry).select(
        *join_keys, fingerprint.alias("entry")
    )
    candidates = probes.select(*join_keys, "fingerprint").join(index_entries, join_keys)
    return (
        candidates.filter(
            bit_count(fingerprint.bitwiseXOR(col("entry"))).between(1, max_distance)
        )
        .select(
            least(fingerprint, "entry").alias("src"),
            greatest(fingerprint, "entry").alias("dst"),
        )
        .distinct()
    )


def _probe_masks(max_distance: int, segments: int) -> list[tuple[int, int]]:
    """Return a (segment mask, bit-flip mask) pair for every probe."""
    radius, remainder = divmod(max_distance, segments)
    masks = []
    for segment in range(segments):
        bits = range(segment * _BITS // segments, (segment + 1) * _BITS // segments)
        # A pair missed by the first segments has so few differing bits left that radius - 1 suffices for the rest.
        max_flips = radius if segment <= remainder else radius - 1
        masks += [
            (_to_bitmask(bits), _to_bitmask(flips))
            for n in range(max_flips + 1)
            for flips in combinations(bits, n)
        ]
    return masks


def _to_bitmask(bits: range | tuple[int, ...]) -> int:
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(_BITS // 8), signed=True
    )


def _group_representatives(
    fingerprints: DataFrame, id_col: Column, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to the group's minimum `id_col`, returned as `leader`."""
    fingerprint_counts = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(
        find_hamming_pairs(fingerprint_counts, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    grouped = materialize(
        fingerprint_counts.join(components, "fingerprint", "left")
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = broadcast_if_small(
        grouped.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return broadcast_if_small(
        grouped.join(representatives, "component").select("fingerprint", "leader")
    )


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = apply_to_column(
        docs.sparkSession, partial(_simhashes, shingle_words), sanitize_text(), "long"
    )
    return materialize(docs.select(document_key(), simhash.alias("fingerprint")))


def _simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[i:] for i in range(min(shingle_words, len(words)))),
                strict=False
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        batches = (
            hashes[start : start + _HASH_BATCH_SIZE]
            for start in range(0, len(hashes), _HASH_BATCH_SIZE)
        )
        bit_counts = sum(
            np.unpackbits(batch.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint32)
            for batch in batches
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
