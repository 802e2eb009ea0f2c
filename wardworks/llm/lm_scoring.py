"""Text scoring with a byte-level context tree weighting model and a word unigram baseline.

Both models are unpruned tables of all distinct units (n-grams or words) in the corpus. Frequent units are the hot
keys; their number is bounded, so they are broadcast. All other units go through a shuffle join.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from wardworks.llm.arrays import (
    EncodedSequences,
    make_translation_table,
    factorize,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    sums,
    unpack,
)
from wardworks.llm.context_tree import gram_log_probabilities
from wardworks.llm.documents import sanitize_text
from wardworks.llm.workers import apply_to_column, map_slices
from wardworks.operators.frames import scalar, union_all
from wardworks.storage.scratch import materialize

DEPTH = 4
SMOOTHING = 0.1
FREQUENT_UNITS = 4_000_000

# Marks the start and end of every text. This byte never occurs in valid UTF-8.
_BOUNDARY = b"\xff"
_LOWER_CASE = make_translation_table(lower_case=True)
_LONGEST_BROADCAST_WORD = 24
_PARTIAL_SUMS_SCHEMA = "struct<n: long, log_prob: double, known: long, rare: array<{}>>"

# Each byte of text expands to several 64-bit values, so tasks use smaller slices than usual.
_SLICE_BYTES = 1 << 20
_COUNT_BUFFER_BYTES = 16 << 20


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    smoothing: float = SMOOTHING,
    frequent_units: int = FREQUENT_UNITS,
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score every row. ASCII letters are lowercased first.

    In addition to `doc_id` and `held_out`, the result contains:

    - `score`, the log10 probability of the text's bytes and an end marker, given contexts of up to `depth` bytes,
      and `bits_per_byte`, their average code length;
    - `base_score`, the log10 probability of its `n_tokens` tokens (words and end marker) under an additively
      smoothed unigram model; `n_known` of these tokens were seen among the `train_tokens`.

    A null or empty text is just the end marker. Duplicate rows are each counted. Without training text, a byte costs
    eight bits. Units with a relative frequency of at least 1 / `frequent_units` are broadcast, which caps their
    number at `frequent_units`.
    """
    texts = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), sanitize_text()
    )
    split_ngrams = partial(_byte_ngrams, depth)
    ngrams = materialize(
        gram_log_probabilities(_count_units(texts, split_ngrams, "long"), depth)
    )

    words = _count_units(texts, _words, "binary")
    train_tokens, vocab_size = words.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()
    words = words.withColumn(
        "log_prob",
        log10(
            (col("count") + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
        ),
    )

    scorers = {
        "words": _FrequentUnitScorer(
            _words,
            _collect_frequent_units(
                words, frequent_units, length("unit") <= _LONGEST_BROADCAST_WORD
            ),
        ),
        "grams": _FrequentUnitScorer(
            split_ngrams, _collect_frequent_units(ngrams, frequent_units, lit(True))
        ),
    }
    schema = f"words {_PARTIAL_SUMS_SCHEMA.format('binary')}, grams {_PARTIAL_SUMS_SCHEMA.format('long')}"
    sum_frequent = partial(_sum_frequent, scorers)
    partial_sums = apply_to_column(
        docs.sparkSession, sum_frequent, col("text"), schema, _SLICE_BYTES
    )
    partial_scores = texts.select(
        "doc_id",
        "held_out",
        partial_sums.alias("sums"),
        monotonically_increasing_id().alias("row"),
    )
    partial_scores = materialize(
        partial_scores.select("row", "doc_id", "held_out", "sums.*")
    )

    def add_rare_sum(model_name: str, metric: str) -> Column:
        return col(f"{model_name}.{metric}") + coalesce(
            col(f"{model_name}_{metric}"), lit(0)
        )

    score = add_rare_sum("grams", "log_prob")
    return partial_scores.join(
        _sum_rare(partial_scores, {"words": words, "grams": ngrams}), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        col("words.n").alias("n_tokens"),
        add_rare_sum("words", "known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        add_rare_sum("words", "log_prob").alias("base_score"),
        score.alias("score"),
        (-score * log2(lit(10)) / col("grams.n")).alias("bits_per_byte"),
    )


def _words(texts: pa.Array) -> EncodedSequences:
    return split_words(
        pc.binary_join_element_wise(texts.cast(pa.binary()), _BOUNDARY, b" "),
        _LOWER_CASE,
    )


def _byte_ngrams(depth: int, texts: pa.Array) -> EncodedSequences:
    """Return one n-gram per byte of each text, plus one for its end marker."""
    data, offsets = unpack(
        pc.binary_join_element_wise(
            _BOUNDARY * depth, texts.cast(pa.binary()), _BOUNDARY, b""
        )
    )
    padded = data.tobytes().translate(_LOWER_CASE) + bytes(8)
    within_text = np.ones(len(data), bool)
    within_text[concat_ranges(offsets[1:] - depth, np.full(len(texts), depth))] = False
    windows = np.ndarray(len(data), "<i8", padded, strides=(1,))[within_text]
    windows &= (1 << 8 * (depth + 1)) - 1
    codes, distinct = factorize(windows)
    byte, context = np.divmod(distinct.to_numpy(), 1 << 8 * depth)
    return EncodedSequences(
        codes, pa.array(context << 8 | byte), sizes_to_offsets(np.diff(offsets) - depth)
    )


def _count_units(
    texts: DataFrame, split: Callable[[pa.Array], EncodedSequences], unit_type: str
) -> DataFrame:
    """Return each distinct `unit` with its `count` in the training texts and its `occurrences` in all texts."""
    schema = f"unit {unit_type}, count long, occurrences long"
    partial_counts = map_slices(
        texts.drop("doc_id"), partial(_partial_unit_counts, split), schema, _SLICE_BYTES
    )
    return materialize(
        partial_counts.groupBy("unit").agg(
            *(F.sum(name).alias(name) for name in ("count", "occurrences"))
        )
    )


def _partial_unit_counts(
    split: Callable[[pa.Array], EncodedSequences], slices: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield counts per unit, aggregated map-side for as long as they fit in `_COUNT_BUFFER_BYTES`."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("unit", use_threads=False)
        return grouped.aggregate(
            [("count", "sum"), ("occurrences", "sum")]
        ).rename_columns(tables[0].column_names)

    buffer = []
    for batch in slices:
        codes, units, offsets = split(batch["text"])
        is_held_out = np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        occurrences = np.bincount(codes)
        counts = occurrences - np.bincount(codes[is_held_out], minlength=len(units))
        buffer.append(
            pa.table({"unit": units, "count": counts, "occurrences": occurrences})
        )
        if sum(table.nbytes for table in buffer) > _COUNT_BUFFER_BYTES:
            buffer = [merge_counts(buffer)]
            if buffer[0].nbytes > _COUNT_BUFFER_BYTES * 3 // 4:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _collect_frequent_units(
    model: DataFrame, max_units: int, size_filter: Column
) -> pa.Table:
    min_occurrences = (scalar(model, F.sum("occurrences")) or 0) / max_units
    frequent = model.filter(size_filter & (col("occurrences") >= min_occurrences))
    return (
        frequent.select("unit", "log_prob", (col("count") > 0).alias("known"))
        .toArrow()
        .combine_chunks()
    )


class _FrequentUnitScorer(NamedTuple):
    """A function that splits texts into units, paired with the model's lookup table of frequent units."""

    split: Callable[[pa.Array], EncodedSequences]
    model: pa.Table

    def add_up(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's unit count, the sums over its frequent units, and the list of its rare units."""
        codes, units, offsets = self.split(texts)
        indices = pc.index_in(self.model["unit"], value_set=units)
        matched = self.model.filter(indices.is_valid())
        indices = indices.drop_null().to_numpy()
        log_prob = np.zeros(len(units))
        known = np.zeros(len(units), bool)
        is_rare = np.ones(len(units), bool)
        log_prob[indices], known[indices], is_rare[indices] = (
            matched["log_prob"],
            matched["known"],
            False,
        )
        rare_positions = np.flatnonzero(is_rare[codes])
        rare_units = to_list_array(
            units.take(codes[rare_positions]), np.searchsorted(rare_positions, offsets)
        )
        columns = [
            np.diff(offsets),
            sums(log_prob[codes], offsets),
            sums(known[codes], offsets),
            rare_units,
        ]
        return pa.StructArray.from_arrays(columns, ["n", "log_prob", "known", "rare"])


def _sum_frequent(
    scorers: dict[str, _FrequentUnitScorer], texts: pa.Array
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [scorer.add_up(texts) for scorer in scorers.values()], list(scorers)
    )


def _sum_rare(partial_scores: DataFrame, models: dict[str, DataFrame]) -> DataFrame:
    """Return `<model>_log_prob` and `<model>_known` for each `row`, summed over its rare units."""
    matched = union_all(
        partial_scores.select("row", explode(f"{name}.rare").alias("unit"))
        .join(model, "unit")
        .select(
            "row",
            lit(name).alias("model"),
            "log_prob",
            (col("count") > 0).cast("long").alias("known"),
        )
        for name, model in models.items()
    )
    aggregations = (
        F.sum(when(col("model") == name, col(metric))).alias(f"{name}_{metric}")
        for name in models
        for metric in ("log_prob", "known")
    )
    return matched.groupBy("row").agg(*aggregations)
