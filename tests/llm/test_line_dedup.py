"""Test edit distance, the segment join and line deduplication against naive reference implementations."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    random_sentence,
)
from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.rows import create_df
from wardworks.llm import edit_join, line_dedup
from wardworks.llm.edit_distance import banded_edit_distance, with_affixes_trimmed
from wardworks.llm.edit_join import find_similar_pairs
from wardworks.llm.line_dedup import dedup_lines, drop_repeated_lines
from wardworks.operators.frames import scalar
from wardworks.operators.joins import measure_size_bytes

NOTICE = "All rights are reserved."


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *"abcxé😀"]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_banded_edit_distance_is_exact_within_band(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 3, 5, 9, 70])))
        for _ in range(500)
    ]
    pairs = [(text, apply_random_edits(rng, text, rng.randint(0, 7))) for text in texts]
    bands = (0, 1, 2, 5)
    result = create_df(spark, [*pairs, (None, "a")], "a string, b string").select(
        "a", "b", *(banded_edit_distance(col("a"), col("b"), band) for band in bands)
    )
    expected = [
        (*pair, *(d if d <= band else None for band in bands))
        for pair in pairs
        for d in [levenshtein(*pair)]
    ]
    assert_same_rows(result, [*expected, (None, "a", None, None, None, None)])


@pytest.mark.parametrize(("max_edits", "crowded_bucket"), [(2, 3), (3, 6)])
def test_join_finds_all_similar_pairs_in_sparse_and_hot_buckets(
    spark, max_edits, crowded_bucket
):
    rng = random.Random(max_edits)
    seeds = [
        "".join(rng.choices("abcdefg ", k=size))
        for size in (0, 2, 5, 12, 24, 30, 32, 48)
    ]
    lines = sorted(
        {
            apply_random_edits(rng, seed, rng.randint(0, 3))
            for seed in seeds
            for _ in range(25)
        }
    )
    candidates = (
        (a, b)
        for a, b in combinations(enumerate(lines), 2)
        if abs(len(a[1]) - len(b[1])) <= max_edits
    )
    expected = [
        (i, j, d)
        for (i, a), (j, b) in candidates
        if (d := levenshtein(a, b)) <= max_edits
    ]
    lines_df = create_df(
        spark, [*enumerate(lines), (-1, None)], "line_id int, line string"
    ).coalesce(2)
    result = find_similar_pairs(lines_df, max_edits, crowded_bucket).collect()
    assert_same_rows([(*sorted(pair), edits) for *pair, edits in result], expected)


def test_join_finds_all_pairs_when_edit_threshold_scales_with_length(spark):
    rng = random.Random(5)
    seeds = [
        random_sentence(rng, 60)[:size]
        for size in (20, 35, 37, 48, 72, 97, 143, 156, 182)
    ]
    lines = {
        apply_random_edits(rng, seed, rng.randint(0, len(seed) // 12 + 1))
        for seed in seeds
        for _ in range(12)
    }
    shifted = {
        line
        for seed in seeds
        for n in (0, 2, 3, 8, 12, 13)
        for line in (seed[n:], seed + "x" * n)
    }
    lines = sorted(lines | shifted)
    expected = []
    for (i, a), (j, b) in combinations(enumerate(lines), 2):
        threshold = min(max(min(len(a), len(b)) // 12, 2), 12)
        if (
            abs(len(a) - len(b)) <= threshold
            and (distance := levenshtein(a, b)) <= threshold
        ):
            expected.append((i, j, distance))
    lines_df = create_df(
        spark, list(enumerate(lines)), "line_id int, line string"
    ).coalesce(2)
    result = find_similar_pairs(lines_df, 12, crowded_bucket=3, min_edits=2).collect()
    assert {distance for *_, distance in expected} == set(range(1, 13))
    assert_same_rows([(*sorted(pair), edits) for *pair, edits in result], expected)


def test_index_over_filter_capacity_is_searched_in_batches_without_leaking_files(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(7)
    seeds = [random_sentence(rng, 60)[:size] for size in (154, 155, 156, 157, 160)]
    lines = sorted(
        {
            apply_random_edits(rng, seed, rng.randint(0, 9))
            for seed in seeds
            for _ in range(5)
        }
    )
    expected = [
        (i, j, d)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if (d := levenshtein(a, b)) <= 12
    ]
    filter_sizes = []
    original_split_by_keys = edit_join.split_by_keys

    def spy_split_by_keys(rows, members, keys, expected_keys):
        if keys == ["key"]:
            filter_sizes.append(expected_keys)
        return original_split_by_keys(rows, members, keys, expected_keys)

    monkeypatch.setattr(edit_join, "FULL_AT_KEYS", 160, raising=False)
    monkeypatch.setattr(edit_join, "split_by_keys", spy_split_by_keys)
    monkeypatch.setattr(
        "wardworks.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    lines_df = create_df(
        spark, list(enumerate(lines)), "line_id int, line string"
    ).coalesce(2)
    result = find_similar_pairs(lines_df, 12, min_edits=2).collect()
    assert_same_rows([(*sorted(pair), edits) for *pair, edits in result], expected)
    assert max(filter_sizes) <= 160
    assert len(list(tmp_path.iterdir())) == 1


def test_one_word_change_is_near_duplicate_only_for_long_lines(spark):
    rng = random.Random(6)
    cases = [
        (random_sentence(rng, 900)[:size], word_len)
        for size, word_len in ((25, 3), (90, 8), (900, 12), (3_000, 12))
    ]
    first, second = (
        [f"{text[:20]} {letter * word_len} {text[20:]}" for text, word_len in cases]
        for letter in "ex"
    )
    result = dedup_lines(
        documents(spark, [(1, "\n".join(first)), (2, "\n".join(second))])
    )
    assert_same_rows(
        result.select("doc_id", "text", "removed.edits"),
        [(1, "\n".join(first), []), (2, second[0], [8, 12, 12])],
    )


ROWS = [
    (20, f"{NOTICE}\nThe first text goes on.\n\n1.\n{NOTICE}"),
    (21, f"Another text begins here.\n\n2.\n1.\n{NOTICE.replace('ll', 'l')}\r\n"),
    (22, f"{NOTICE}\n \nThe first text goes on."),
    (23, "All bikes are reserved."),
]
EXPECTED_TEXTS = [
    f"{NOTICE}\nThe first text goes on.\n\n1.",
    "Another text begins here.\n\n2.\n",
    " ",
    ROWS[3][1],
]


def test_keeps_first_occurrence_of_each_line_without_python_udfs(spark):
    result = dedup_lines(documents(spark, ROWS + edge_case_rows()))
    expected_removed = [
        [(4, 20, 0, 0, 1)],
        [(3, 20, 3, 0, 0), (4, 20, 0, 2, 1)],
        [(0, 20, 0, 0, 1), (2, 20, 1, 0, 0)],
        [],
    ]
    cases = zip(ROWS, EXPECTED_TEXTS, expected_removed, strict=True)
    assert_same_rows(
        [(*row[:-1], list(map(tuple, row.removed))) for row in result.collect()],
        [
            (doc_id, deduped, text.count("\n") + 1, len(removed), removed)
            for (doc_id, text), deduped, removed in cases
        ]
        + [
            (doc_id, text, 0 if text is None else text.count("\n") + 1, 0, [])
            for doc_id, text in edge_case_rows()
        ],
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


def test_preserves_extra_columns_and_drops_fully_duplicated_documents(spark):
    expected = [
        (doc_id, text)
        for (doc_id, _), text in zip(ROWS, EXPECTED_TEXTS, strict=True)
        if doc_id != 22
    ] + edge_case_rows()
    result = drop_repeated_lines(documents(spark, ROWS + edge_case_rows()))
    assert_same_rows(
        result, [(*row, *CONFLICTING_COLUMNS.values()) for row in expected]
    )


def test_affix_trimming_uses_codegen_and_preserves_edit_distance(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "abé😀")
        for size in (0, 7, 8, 9, 64, 130)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, edits))
        for text in texts
        for edits in (0, 1, 1, 2, 5)
    ]
    pairs_df = create_df(
        spark,
        [(*pair, levenshtein(*pair)) for pair in pairs],
        "a string, b string, edits int",
    )
    trimmed = with_affixes_trimmed(pairs_df.repartition(1), "a", "b")
    assert "lambda" not in get_executed_plan(trimmed)
    assert all(
        levenshtein(a, b) == edits and (edits > 1 or len(a) <= 15)
        for a, b, edits in trimmed.collect()
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs in each edit-distance verification pass."""
    counts, original_verify = [], edit_join._verified

    def spy_verify(candidates, *args):
        counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(edit_join, "_verified", spy_verify)
    return counts


def test_templated_anagram_lines_are_pruned_before_verification(spark, verified):
    rng = random.Random(9)
    template = random_sentence(rng, 90)[:200]
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789éßЖ😀"
    # Synthetic data: 60 lines with a common prefix and a shuffled suffix, plus one true near duplicate.
    lines = [
        f"{template} {''.join(rng.sample(alphabet, len(alphabet)))}" for _ in range(60)
    ]
    lines_df = create_df(
        spark,
        list(enumerate([*lines, lines[0] + "!" * 12])),
        "line_id int, line string",
    ).coalesce(2)
    assert_same_rows(find_similar_pairs(lines_df, 12, min_edits=2), [(60, 0, 12)])
    assert verified == [1]


def test_drops_near_duplicates_without_all_pairs_comparison(spark, verified):
    text = random_sentence(random.Random(10), 150)[:300]
    rows = [(pos, f"{text[:pos]}#{text[pos + 1 :]}") for pos in range(300)]
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows)).select("doc_id", "text"), rows[:1]
    )
    assert sum(verified) < 40 * len(rows)


def test_falls_back_to_all_earlier_lines_when_no_bucket_leader_matches(
    spark, monkeypatch
):
    rng = random.Random(11)
    seeds = [random_sentence(rng, 60)[:size] for size in (24, 36, 60)]
    lines = sorted(
        {
            apply_random_edits(rng, seed, rng.randint(0, len(seed) // 12 + 1))
            for seed in seeds
            for _ in range(15)
        }
    )
    lines = sorted({*lines, *(apply_random_edits(rng, line, 2) for line in lines)})
    rng.shuffle(lines)
    pairs = combinations(enumerate(lines), 2)
    expected = {
        (-j,)
        for (_, a), (j, b) in pairs
        if levenshtein(a, b) <= max(min(len(a), len(b)) // 12, 2)
    }
    monkeypatch.setattr(edit_join, "_LEADERS", 1)
    lines_df = create_df(
        spark,
        [(-n, line, n) for n, line in enumerate(lines)],
        "line_id int, line string, place int",
    )
    assert_same_rows(
        edit_join.find_near_duplicate_lines(
            lines_df.coalesce(2), 12, crowded_bucket=2, min_edits=2
        ),
        expected,
    )


def test_lookup_count_and_row_size_stay_bounded_with_long_line_ids(spark, monkeypatch):
    rng = random.Random(12)
    text = random_sentence(rng, 150)[:380]
    # Synthetic data: long ids, and copies of one line with every combination of left and right padding.
    lines = [
        f"{'<' * left_pad}{text}{'>' * right_pad}"
        for left_pad in range(7)
        for right_pad in range(7)
    ]
    rows = [(rng.randbytes(500).hex(), line, pos) for pos, line in enumerate(lines)]
    max_lookup_counts = []
    avg_row_bytes = []
    original_segment_keys = edit_join._segment_keys

    def spy_segment_keys(*args):
        entries, lookups = original_segment_keys(*args)
        max_lookup_counts.append(
            scalar(lookups.groupBy("line_id").count(), F.max("count"))
        )
        avg_row_bytes.append(measure_size_bytes(lookups) / lookups.count())
        return entries, lookups

    monkeypatch.setattr(edit_join, "_segment_keys", spy_segment_keys)
    lines = create_df(spark, rows, "line_id string, line string, place int").coalesce(2)
    assert_same_rows(
        edit_join.find_near_duplicate_lines(lines, 12, min_edits=2),
        [row[:1] for row in rows[1:]],
    )
    assert max(max_lookup_counts) <= 72
    assert max(avg_row_bytes) <= 128


def test_counts_all_near_duplicate_pairs_without_rejoining_them(spark, monkeypatch):
    text = random_sentence(random.Random(13), 150)[:300]
    # Synthetic data: 30 copies of one line, each with a substitution at a different position.
    rows = [(pos, f"{text[:pos]}#{text[pos + 1 :]}") for pos in range(0, 300, 10)]
    join_input_counts = []
    original_join_digests = line_dedup._join_digests

    def spy_join_digests(digests, stored, keys):
        join_input_counts.append(stored.count())
        return original_join_digests(digests, stored, keys)

    monkeypatch.setattr(line_dedup, "_join_digests", spy_join_digests)
    removed = dedup_lines(documents(spark, rows)).select("doc_id", inline("removed"))
    assert_same_rows(
        removed, [(doc_id, 0, 0, 0, 2, len(rows) - 1) for doc_id, _ in rows[1:]]
    )
    assert max(join_input_counts) <= len(rows)


def test_affix_trimming_respects_multibyte_character_boundaries(spark):
    char_pairs = ("éè", "é©", "😀😁", "😀\U0005f600")
    pairs = [
        tuple(f"{'a' * size}{char}{'z' * size}" for char in chars)
        for chars in char_pairs
        for size in range(9)
    ]
    trimmed = with_affixes_trimmed(
        create_df(spark, pairs, "a string, b string"), "a", "b"
    ).collect()
    assert sorted(a.strip("az") + b.strip("az") for a, b in trimmed) == sorted(
        char_pairs * 9
    )
    assert all(levenshtein(a, b) == 1 and len(a) <= 7 for a, b in trimmed)


def test_scratch_copy_of_input_is_deleted_before_verification(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(14)
    # Synthetic data: 400 kB of incompressible random bytes, plus one near duplicate.
    lines = [rng.randbytes(500).hex() for _ in range(800)]
    bytes_on_disk = []
    original_verify = edit_join._verified

    def spy_verify(*args):
        bytes_on_disk.append(
            sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        )
        return original_verify(*args)

    monkeypatch.setattr(edit_join, "_verified", spy_verify)
    monkeypatch.setattr(
        "wardworks.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    lines_df = create_df(
        spark, list(enumerate([*lines, lines[0] + "!"])), "line_id int, line string"
    ).coalesce(2)
    assert_same_rows(find_similar_pairs(lines_df, 12, min_edits=2), [(800, 0, 1)])
    assert 0 < max(bytes_on_disk) < 40_000


def test_hot_bucket_matches_longer_and_shorter_leaders_in_single_join(
    spark, monkeypatch, verified
):
    text = random_sentence(random.Random(15), 150)[:300]
    # Synthetic data: near duplicates of one line, where the first is neither the longest nor the shortest.
    rows = [
        (pos, text + "#" * suffix_len, pos)
        for pos, suffix_len in enumerate([3, 0, 6, 1, 5, 2, 4])
    ]
    join_counts = []
    original_materialize = edit_join.materialize

    def spy_materialize(df, *args, **kwargs):
        if "other_id" in df.columns and not verified:
            join_counts.append(
                df._jdf.queryExecution().optimizedPlan().toString().count("Join Inner")
            )
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(edit_join, "materialize", spy_materialize)
    monkeypatch.setattr(edit_join, "_LEADERS", 1)
    lines_df = create_df(spark, rows, "line_id int, line string, place int").coalesce(2)
    duplicates = edit_join.find_near_duplicate_lines(
        lines_df, 12, crowded_bucket=1, min_edits=2
    )
    assert_same_rows(duplicates, [row[:1] for row in rows[1:]])
    assert verified[1:] == [0]
    assert sum(join_counts) == 1
