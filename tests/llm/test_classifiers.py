"""Test the quality and toxicity classifiers on held-out texts. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import article, documents, junk, labels, edge_case_rows
from tests.support.compare import assert_same_rows
from wardworks.inputs import read_table
from wardworks.llm import queries
from wardworks.llm.compression_quality import CompressionClassifier
from wardworks.llm.samples import LabelledSample, SampleLimit, labelled_sample
from wardworks.llm.toxicity import SubwordClassifier

INSULTS = ("snarfwhistle", "grumbolt", "zonkhead")
MISSPELT = ("snarfwhistel", "GRUMBOLLT", "z0nkhead")


def insulting(rng, insults=INSULTS):
    words = article(rng).split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_labelled_sample(negatives, positives):
    targets = np.repeat([0, 1], [len(negatives), len(positives)])
    return LabelledSample(
        pa.array(negatives + positives, pa.string()), targets, np.ones(len(targets))
    )


def texts(generate_text, seed, count=60):
    rng = random.Random(seed)
    return [generate_text(rng) for _ in range(count)]


def predict_probabilities(model, input_texts):
    return model.probabilities(pa.array(input_texts)).to_numpy()


@pytest.fixture(scope="module")
def models():
    return {
        "quality": CompressionClassifier.from_sample(
            make_labelled_sample(texts(junk, 1), texts(article, 2))
        ),
        "toxicity": SubwordClassifier.from_sample(
            make_labelled_sample(texts(article, 3), texts(insulting, 4))
        ),
    }


def test_compression_classifier_detects_unseen_junk_anywhere_in_text(models):
    bad, good = texts(junk, 5), texts(article, 6)
    assert (
        predict_probabilities(models["quality"], bad).max()
        < 0.3
        < predict_probabilities(models["quality"], good).min()
    )
    assert predict_probabilities(models["quality"], ["\n".join(good[:5] + bad)]) < 0.3


def test_unseen_misspellings_score_above_all_clean_texts(models):
    clean_scores = predict_probabilities(
        models["toxicity"], [*texts(article, 7), "", "ba"]
    )
    assert (
        clean_scores.max() < 0.3
        and predict_probabilities(models["toxicity"], texts(insulting, 8)).min() > 0.7
    )
    assert (
        predict_probabilities(
            models["toxicity"], texts(lambda rng: insulting(rng, MISSPELT), 9)
        ).min()
        > clean_scores.max()
    )


def test_detects_every_insult_in_large_vocabulary():
    rng = random.Random(10)
    common, rare = (
        ["".join(rng.choices("cfghjqxyz", k=12)) for _ in range(count)]
        for count in (300, 20)
    )
    rare = [
        insult.translate(str.maketrans("cfghjqxyz", "бгджзлфцщ")) for insult in rare
    ]
    toxic = [
        " ".join([article(rng), *common[n % 5 :: 5], rare[n % 20]]) for n in range(600)
    ]
    model = SubwordClassifier.from_sample(
        make_labelled_sample(texts(lambda rng: article(rng, 15), 11, 600), toxic)
    )
    known, unknown = (
        [" ".join([word] * 20) for word in words]
        for words in (common + rare, ["ω" * 12])
    )
    assert predict_probabilities(model, known).min() > max(
        0.7, *predict_probabilities(model, unknown)
    )


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_edge_case_scores_match_single_text_predictions(spark, models, kind):
    docs = documents(spark, edge_case_rows())
    scored = models[kind].score(docs)
    expected = [
        (doc_id, float(predict_probabilities(models[kind], [text or ""])[0]))
        for doc_id, text in edge_case_rows()
    ]
    assert scored.columns == docs.columns and all(
        0 <= score <= 1 for _, score in expected
    )
    assert_same_rows(scored.select("doc_id", "score"), expected)


@pytest.mark.parametrize("classifier", [CompressionClassifier, SubwordClassifier])
def test_falls_back_to_smoothed_prior_with_too_few_labels(classifier):
    assert predict_probabilities(
        classifier.from_sample(make_labelled_sample([], [])), ["a b", ""]
    ) == pytest.approx([1 / 2] * 2)
    assert predict_probabilities(
        classifier.from_sample(make_labelled_sample([], ["a", "b"])), ["a b", ""]
    ) == pytest.approx([3 / 4] * 2)
    assert np.isfinite(
        predict_probabilities(
            classifier.from_sample(make_labelled_sample([" ", "."], ["c", "d"])),
            ["a b", ""],
        )
    ).all()


def test_sample_respects_limits_and_excludes_invalid_or_conflicting_labels(spark):
    doc_rows = [(n, f"text {n}") for n in range(10, 40)] + [
        (1, None),
        (2, "tie"),
        (3, "tie"),
        (4, "odd"),
        (None, "none"),
    ]
    label_rows = [(n, int(n < 35)) for n in range(10, 40)] + [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 7),
        (4, None),
        (None, 0),
    ]
    sample = labelled_sample(
        documents(spark, doc_rows),
        labels(spark, label_rows, "good"),
        "good",
        SampleLimit(4, 3 * 7),
    )
    assert (
        sorted(zip(sample.labels, sample.weights, strict=True))
        == [(0, 5 / 3)] * 3 + [(1, 25 / 3)] * 3
    )
    assert [
        int(text[5:]) < 35 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_and_recall_exceed_thresholds(
    spark, sample_dir, query, label
):
    held_out = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    predicted, actual = np.array(held_out.select("predicted", label).collect()).T
    assert (predicted == actual).mean() > 0.95
    assert min((predicted[actual == value] == value).mean() for value in (0, 1)) > 0.7
