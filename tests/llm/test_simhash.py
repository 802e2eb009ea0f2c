"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import CONFLICTING_COLUMNS, article, documents, edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from wardworks.llm import queries
from wardworks.llm.simhash import drop_near_duplicates, find_hamming_pairs

RNG = random.Random(3)
ORIGINAL = article(RNG, 30)
ROWS = [(n, ORIGINAL + " more" * (n % 10)) for n in range(10, 22)] + [
    (30, "One TWO"),
    (31, "one\ttwo "),
    *edge_case_rows(),
]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[n : n + 3]), 42)
        for n in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def groups():
    components = []
    for row in ROWS:
        value = fingerprint(row[1])
        matches = [
            group
            for group in components
            if any((value ^ other).bit_count() <= 2 for _, other in group)
        ]
        components = [group for group in components if group not in matches] + [
            sum(matches, [(row, value)])
        ]
    return components


def test_groups_match_brute_force(spark, tmp_path, groups):
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            row[0],
            f"{value:016x}",
            min({member[0] for member, _ in group} - {None}, default=None),
        )
        for group in groups
        for row, value in group
    ]
    assert max(len({value for _, value in group}) for group in groups) > 2
    assert_same_rows(queries.simhash_groups(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_row_per_group(spark, groups):
    first_rows = [
        min((row for row, _ in group), key=lambda row: (row[0] is not None, row[0]))
        for group in groups
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, ROWS)),
        [(*row, *CONFLICTING_COLUMNS.values()) for row in first_rows],
    )


@pytest.mark.parametrize(
    ("max_distance", "segments", "crowded_bucket"), [(2, 2, 2), (4, 3, 64), (1, 4, 1)]
)
def test_hamming_pairs_match_brute_force(spark, max_distance, segments, crowded_bucket):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [0, 1, 20, 21, 31, 32, 42, 43, 62, 63]
    unsigned = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for _ in range(200)
    }
    values = sorted(value - (value >> 63 << 64) for value in unsigned)
    df = create_df(spark, [(value,) for value in values], "fingerprint long").coalesce(
        2
    )
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_same_rows(
        find_hamming_pairs(df, max_distance, segments, crowded_bucket), expected
    )
