"""Test line labelling against brute-force enumeration and quality metrics against a Python reference."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import article, documents, junk, edge_case_rows
from tests.support.compare import assert_matches_sql, assert_same_rows
from wardworks.expected_sql import expected_sql
from wardworks.inputs import read_table
from wardworks.llm import queries
from wardworks.llm.chain_crf import ChainCrf
from wardworks.llm.quality_rules import apply_quality_rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_forward_backward_match_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(20):
        model, features = ChainCrf(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(length, 3))
        paths = np.array(list(product((0, 1), repeat=length)))
        scores = paths @ features @ model.weights + [
            sum(model.transitions[x] for x in pairwise(y)) for y in paths
        ]
        assert (
            model.decode(features, np.array([0, 0, length])).tolist()
            == paths[scores.argmax()].tolist()
        )
        probabilities = np.exp(scores) / np.exp(scores).sum()
        marginals, transition_counts = model.expectations(features[None])
        assert marginals[0] == pytest.approx(probabilities @ paths)
        assert transition_counts[0, 1] == pytest.approx(
            probabilities @ (np.diff(paths) == 1).sum(axis=1)
        )


def test_training_learns_adjacent_label_correlation():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((200, 12)) < 0.1, axis=1) % 2
    features = (2 * labels - 1 + rng.normal(size=labels.shape))[..., None]
    model = ChainCrf(np.zeros(1), np.zeros((2, 2))).refit(
        features[:100], labels[:100], stiffness=1
    )
    decoded = model.decode(features[100:].reshape(-1, 1), np.arange(0, 1201, 12))
    assert (decoded == labels[100:].ravel()).mean() > (
        (features[100:, :, 0] > 0) == labels[100:]
    ).mean() + 0.04


def test_edge_case_counts_match_reference(spark):
    rows = [
        *edge_case_rows(),
        (10, "a b\nc a b c\n\n\nc a b c\n c a b c"),
        (11, "a b"),
        (12, "c a a a a"),
        (13, "x " * 60),
    ]
    verdicts_df = apply_quality_rules(documents(spark, rows))
    assert verdicts_df.columns.count("kept") == 1
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(text or "")) for n, text in rows],
    )


def test_content_line_ratio_determines_verdict(spark):
    rng = random.Random(4)
    page_text = f"Home | News | Sport\n\n{article(rng, 4)}\nShort.\n{article(rng, 1)}\nAll rights reserved."
    rows = [
        (1, page_text),
        (2, f"{article(rng, 1)}\n{junk(rng, 4)}"),
        (3, article(rng, 1)),
        (4, None),
    ]
    verdicts_df = apply_quality_rules(documents(spark, rows)).select(
        "doc_id", "boilerplate_lines", "kept"
    )
    assert_same_rows(
        verdicts_df,
        [(1, [0, 8], True), (2, [1, 2, 3, 4], False), (3, [], False), (4, [], False)],
    )


def test_verdicts_match_labels_and_counts_match_sql(spark, sample_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts_df.select("doc_id", *COUNT_COLUMNS),
        expected_sql("word_and_repetition_counts"),
        sample_dir,
    )
    labelled_rows = (
        verdicts_df.filter("NOT base_failed")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in labelled_rows]) > 0.98
