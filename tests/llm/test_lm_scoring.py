"""Test context-tree weighting (CTW) against its recursive definition."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, median

from tests.llm.corpus import documents, edge_case_rows, random_sentence
from tests.support.compare import assert_matches_sql, assert_same_rows
from wardworks.expected_sql import expected_sql
from wardworks.llm import queries
from wardworks.llm.lm_scoring import score_documents


def get_bit_events(text, depth):
    """Yield (prefix, context, bit) for each bit of the text and its end marker.

    The prefix holds the earlier bits of the same byte. The context holds the preceding bytes, most recent first.
    """
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def ctw_log_probability(events, level, depth):
    """Return the log probability of (context, bit) events under the subtree rooted at a node at `level`."""
    node_log_prob = 0.0
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        node_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return node_log_prob
    children_log_prob = sum(
        ctw_log_probability(child, level + 1, depth) for child in children.values()
    )
    return max(node_log_prob, children_log_prob) + math.log(
        (1 + math.exp(-abs(node_log_prob - children_log_prob))) / 2
    )


@pytest.mark.parametrize(("depth", "frequent_units"), [(2, 10**6), (4, 60)])
def test_scores_match_reference_for_broadcast_and_joined_units(
    spark, depth, frequent_units
):
    rng = random.Random(depth)
    rows = [(n, random_sentence(rng, 5)) for n in range(4)] + [
        (4, None),
        (None, "ba ba ba ba"),
        (10, "Ba de qu!"),
        (11, ""),
    ]
    training_texts = [text for doc_id, text in rows if doc_id not in (10, 11)]
    events = defaultdict(list)
    for text in training_texts:
        for prefix, context, bit in get_bit_events(text, depth):
            events[prefix].append((context, bit))
    counts = Counter(
        word
        for text in training_texts
        for word in [*(text or "").lower().split(), None]
    )

    @cache
    def log_prob(prefix, context, bit):
        return ctw_log_probability(
            [*events[prefix], (context, bit)], 0, depth
        ) - ctw_log_probability(events[prefix], 0, depth)

    def build_expected_row(doc_id, text):
        word_counts = [counts[word] for word in [*(text or "").lower().split(), None]]
        unigram_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in word_counts
        )
        bit_costs = [
            -log_prob(*event) / math.log(2) for event in get_bit_events(text, depth)
        ]
        unigram_stats = (
            len(word_counts),
            sum(map(bool, word_counts)),
            counts.total(),
            unigram_score,
        )
        return (
            doc_id,
            doc_id in (10, 11),
            *unigram_stats,
            -sum(bit_costs) * math.log10(2),
            8 * sum(bit_costs) / len(bit_costs),
        )

    scored = score_documents(
        documents(spark, rows),
        col("doc_id") >= 10,
        depth,
        frequent_units=frequent_units,
    )
    assert_same_rows(scored, [build_expected_row(*row) for row in rows])


def test_edge_case_rows_score_eight_bits_per_byte_without_training_data(spark):
    scored = score_documents(documents(spark, edge_case_rows()), lit(True))
    expected = [
        (n, -8 * math.log10(2) * (len((text or "").encode()) + 1), 8.0, 0)
        for n, text in edge_case_rows()
    ]
    assert_same_rows(
        scored.select("doc_id", "score", "bits_per_byte", "n_known"), expected
    )


def test_held_out_text_compresses_well_and_unigram_scores_match_reference_sql(
    spark, sample_dir
):
    scored = queries.language_model_scores(spark, sample_dir)
    assert scored.filter("held_out").agg(median("bits_per_byte")).first()[0] < 3
    assert_matches_sql(
        scored.drop("score", "bits_per_byte"),
        expected_sql("unigram_scores"),
        sample_dir,
    )
