"""Quality rules: a conditional random field labels lines as content or boilerplate, and documents need enough content.

Documents are independent and the model has only about a dozen parameters, so scoring needs no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardworks.llm.arrays import to_list_array, sizes_to_offsets, parent_indices, sums
from wardworks.llm.chain_crf import ChainCrf
from wardworks.llm.documents import sanitize_text, with_struct_fields
from wardworks.llm.samples import LabelledSample, SampleLimit, labelled_sample
from wardworks.llm.text_lines import TextLines
from wardworks.llm.workers import apply_to_column

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SAMPLE_LIMIT = SampleLimit(texts=1_000, bytes=3 << 20)

# Heuristic initial weights for the line features. Positive weights indicate content.
_PRIOR_WEIGHTS = {
    "bias": -0.5,
    "length": 3.0,
    "ends_sentence": 1.5,
    "words_with_symbols": -10.0,
    "words_without_letters": -4.0,
    "words_in_capitals": -4.0,
    "exclaimed_words": -4.0,
    "stuttered_words": -6.0,
    "repeated_words": -1.0,
    "is_duplicate": -6.0,
    "is_notice": -8.0,
}
PRIOR_MODEL = ChainCrf(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.0, -1.0], [-1.0, 0.0]])
)

_PRIOR_STRENGTH = 5.0
_RUN_LINES, _SEQUENCE_LINES = 4, 16
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<long>"
)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    limit: SampleLimit = SAMPLE_LIMIT,
) -> ChainCrf:
    """Fit the line model on a `labelled_sample` of documents. Return `PRIOR_MODEL` if either class is missing."""
    return fit_line_model_from_sample(
        labelled_sample(docs, labels, label_column, limit)
    )


def fit_line_model_from_sample(sample: LabelledSample, seed: int = 0) -> ChainCrf:
    """Fit the line model. Lines inherit their document's label, but duplicates and notices are never content.

    Training on whole documents would underestimate label transitions, so the training sequences are built
    from shuffled short runs of lines, drawn from both high- and low-quality documents.
    """
    lines = TextLines(sample.texts)
    features = lines.features()
    labels = sample.labels[parent_indices(lines.offsets)] * ~(
        features["is_duplicate"] | features["is_notice"]
    )
    if len(set(sample.labels)) < 2 or len(labels) < _SEQUENCE_LINES:
        return PRIOR_MODEL
    run_ranks = np.random.default_rng(seed).permutation(len(labels))[
        np.arange(len(labels)) // _RUN_LINES
    ]
    sequence_indices = np.argsort(run_ranks, kind="stable")[
        len(labels) % _SEQUENCE_LINES :
    ].reshape(-1, _SEQUENCE_LINES)
    return PRIOR_MODEL.refit(
        _feature_matrix(features)[sequence_indices],
        labels[sequence_indices],
        _PRIOR_STRENGTH,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf = PRIOR_MODEL,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (words in repeated
    trigrams). `base_failed` flags documents with too few words or too many repeated ones, including null and empty
    texts. Any other document is kept if its `content_share`, the fraction of word characters in content lines, is at
    least `min_content_share`. `boilerplate_lines` lists the zero-based numbers of non-content lines that have a word.
    """
    metrics = apply_to_column(
        docs.sparkSession,
        partial(_compute_metrics, model),
        sanitize_text(),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passed = ~base_failed & (col("content_share") >= min_content_share)
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": passed}
    )


def _feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _compute_metrics(model: ChainCrf, texts: pa.Array) -> pa.StructArray:
    lines = TextLines(texts)
    is_content = model.decode(_feature_matrix(lines.features()), lines.offsets)
    sum_per_text = partial(sums, offsets=lines.offsets)
    metrics = {
        "n_words": sum_per_text(lines.words),
        "word_chars": sum_per_text(lines.chars),
        "n_symbols": sum_per_text(lines.symbols),
        "n_dup_lines": sum_per_text(lines.is_duplicate),
        "n_repeat_words": sum_per_text(lines.repeated_words),
        "content_share": sum_per_text(lines.chars * is_content)
        / sum_per_text(lines.chars).clip(1),
        "boilerplate_lines": to_list_array(
            lines.line_numbers[~is_content], sizes_to_offsets(sum_per_text(~is_content))
        ),
    }
    return pa.StructArray.from_arrays(metrics.values(), list(metrics))
