"""Test the positional index against a brute-force scan."""

import random
import re

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    random_sentence,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import create_df
from wardworks.expected_sql import expected_sql
from wardworks.llm import queries
from wardworks.llm.decontamination import PositionalIndex, drop_contaminated

BENCHMARK_SCHEMA = "item_id long, text string"

RNG = random.Random(1)
DOCS = [
    (n, " ".join(RNG.choices(["a", "B,", "c-d", "É"], k=RNG.randint(0, 40))))
    for n in range(10, 50)
] + edge_case_rows()
BENCHMARK = [
    (n, " ".join(RNG.choices("abcdÉ", k=RNG.randint(1, 9)))) for n in range(12)
]
BENCHMARK += [
    (20, None),
    (21, "?!"),
    (22, "é é"),
    (None, "a a a a"),
    BENCHMARK[3],
    (23, edge_case_rows()[4][1][:60]),
]


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def scan(text, window_words, slop):
    doc_words = words(text)
    for item_id, item_text in set(BENCHMARK):
        terms = words(item_text)
        size = min(window_words, len(terms))
        for item_start in range(len(terms) - size + 1 if terms else 0):
            for start in (
                pos for pos, word in enumerate(doc_words) if word == terms[item_start]
            ):
                lookahead = enumerate(doc_words[start : start + size + slop], start + 1)
                ends = [
                    next((n for n, word in lookahead if word == term), 0)
                    for term in terms[item_start:][:size]
                ]
                if all(ends):
                    yield item_id, item_start, start, ends[-1], ends[-1] - start == size


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("postings") / "index")
    PositionalIndex.build(documents(spark, DOCS), index_dir)
    return PositionalIndex.open(spark, index_dir)


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 400), (2, 1 << 20)])
def test_phrase_and_proximity_search_match_brute_force_scan(
    spark, index, slop, block_bytes
):
    matches = index.matches(
        create_df(spark, BENCHMARK, BENCHMARK_SCHEMA), 4, slop, block_bytes
    )
    scan_results = [(doc_id, text, list(scan(text, 4, slop))) for doc_id, text in DOCS]
    assert_same_rows(
        matches.select("document.doc_id", *matches.columns[1:]),
        [
            (doc_id, *match)
            for doc_id, _, doc_matches in scan_results
            for match in doc_matches
        ],
    )

    def summarize(doc_matches):
        matched_positions = {
            pos for _, _, start, end, _ in doc_matches for pos in range(start, end)
        }
        return len(matched_positions), sorted(
            {item_id for item_id, *_ in doc_matches} - {None}
        )

    assert_same_rows(
        index.report(matches),
        [
            (n, len(words(text)), *summarize(doc_matches))
            for n, text, doc_matches in scan_results
        ],
    )


def test_drops_only_contaminated_rows_without_matching_across_documents(spark):
    item_words = random_sentence(random.Random(2), 12).split()
    clean = [
        *edge_case_rows(),
        (8, " ".join(item_words[:9])),
        (9, " ".join(item_words[9:])),
    ]
    contaminated = [
        (None, "So: " + "\n".join(item_words[1:11]) + "..."),
        (6, " ".join(item_words)),
    ]
    result = drop_contaminated(
        documents(spark, clean + contaminated),
        create_df(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
    )
    assert_same_rows(result, [(*row, *CONFLICTING_COLUMNS.values()) for row in clean])


def test_empty_benchmark_has_no_matches(spark, index):
    assert {
        row.n_hit
        for row in index.report(
            index.matches(create_df(spark, [], BENCHMARK_SCHEMA))
        ).collect()
    } == {0}


def test_report_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, expected_sql("benchmark_contamination"), sample_dir)
