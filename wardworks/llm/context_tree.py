"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision is identified by its bit prefix and has a context
tree over the preceding bytes. A node averages its own Krichevsky-Trofimov (KT) estimate with the product of its
children's probabilities. This depends only on the bit counts per context, not on their order, so counts can be
summed across partitions.

An n-gram is packed into an integer: the context, with the most recent byte most significant, then the predicted
byte. Sorting therefore makes the n-grams of each two-byte context contiguous. These subtrees are weighted on the
executors; the top two levels, with at most 65,536 nodes, are weighted on the driver.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from wardworks.llm.arrays import factorize
from wardworks.storage.shipping import ship_package

SHARED_DEPTH = 2
MAX_DEPTH = 6

_GRAMS_PER_BATCH = 200_000


class _TreeLevel(NamedTuple):
    """One level of the context trees. Keys are `context << 8 | decision`; `log_weighted` is the natural log of Pw."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


def gram_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add a `log_prob` column with the base-10 log probability of each n-gram's predicted byte given its context.

    The input has one row per distinct n-gram (`unit`) with its training `count`. Probabilities come from the trees
    weighted on all training text, and n-grams with a zero count are scored like any other. A task holds one subtree
    at a time, which is at most 256 ** (depth - 1) n-grams.
    """
    if not SHARED_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SHARED_DEPTH} and {MAX_DEPTH}")
    ship_package(ngrams.sparkSession)
    subtrees = ngrams.repartition(
        shiftright("unit", _subtree_shift(depth))
    ).sortWithinPartitions("unit")
    roots = subtrees.mapInArrow(
        partial(_subtree_roots, depth),
        "key long, zeros double, ones double, below double",
    )
    totals = roots.groupBy("key").sum("zeros", "ones", "below").toArrow()
    top_levels_broadcast = ngrams.sparkSession.sparkContext.broadcast(
        _shared_levels(*map(np.asarray, totals.columns))
    )
    schema = ngrams.withColumn("log_prob", lit(None).cast("double")).schema
    return subtrees.mapInArrow(
        lambda batches: _predict(depth, *top_levels_broadcast.value, batches), schema
    )


def _subtree_shift(depth: int) -> int:
    return 8 * (depth - SHARED_DEPTH + 1)


def _rebatch_by_subtree(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted n-grams so that no subtree is split across batches."""
    buffered = []
    for batch in batches:
        subtree_keys = batch["unit"].to_numpy() >> _subtree_shift(depth)
        last_subtree_start = int(np.searchsorted(subtree_keys, subtree_keys[-1]))
        if last_subtree_start and sum(map(len, buffered)) >= _GRAMS_PER_BATCH:
            yield pa.concat_batches([*buffered, batch[:last_subtree_start]])
            buffered = [batch[last_subtree_start:]]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _subtree_roots(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ngrams in _rebatch_by_subtree(depth, batches):
        for bit_index in range(8):
            roots, _ = _weigh_subtrees(ngrams, bit_index, depth)
            yield pa.record_batch(
                [_parent_keys(roots.keys), *roots[1:]],
                ["key", "zeros", "ones", "below"],
            )


def _predict(
    depth: int,
    offsets: np.ndarray,
    scales: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for ngrams in _rebatch_by_subtree(depth, batches):
        packed_ngrams = ngrams["unit"].to_numpy()
        log_prob = 0.0
        for bit_index in range(8):
            decisions, bits = _bit_decisions(packed_ngrams, bit_index)
            node = packed_ngrams >> 8 * depth << 8 | decisions
            log_prob += np.log10(
                offsets[bits, node]
                + scales[node] * _weigh_subtrees(ngrams, bit_index, depth)[1]
            )
        yield ngrams.append_column("log_prob", pa.array(log_prob))


def _bit_decisions(
    packed_ngrams: np.ndarray, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predicted byte's decision id (a 1 followed by the preceding bits) and bit value at `bit_index`."""
    prefixed_bytes = packed_ngrams & 0xFF | 0x100
    return prefixed_bytes >> (8 - bit_index), prefixed_bytes >> (7 - bit_index) & 1


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> 16 << 8 | keys & 0xFF


def _weigh_subtrees(
    ngrams: pa.RecordBatch, bit_index: int, depth: int
) -> tuple[_TreeLevel, np.ndarray]:
    """Return the subtree roots for one bit position and the probability they assign to each n-gram's bit."""
    packed_ngrams = ngrams["unit"].to_numpy()
    counts = ngrams["count"].to_numpy()
    decisions, bits = _bit_decisions(packed_ngrams, bit_index)
    keys = packed_ngrams >> 8 << 8 | decisions
    zeros = counts * (1 - bits)
    ones = counts * bits
    node_indices = np.arange(len(packed_ngrams))
    child_log_prob = None
    probability = 0.0
    for _ in range(depth - SHARED_DEPTH + 1):
        parent, keys = factorize(keys)
        zeros = np.bincount(parent, zeros)
        ones = np.bincount(parent, ones)
        child_log_prob, kt_weight = _weigh_nodes(
            zeros,
            ones,
            None if child_log_prob is None else np.bincount(parent, child_log_prob),
        )
        node_indices = parent[node_indices]
        probability += kt_weight[node_indices] * (
            _kt_estimates(zeros, ones)[bits, node_indices] - probability
        )
        level = _TreeLevel(keys.to_numpy(), zeros, ones, child_log_prob)
        keys = _parent_keys(level.keys)
    return level, probability


def _shared_levels(
    keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, child_log_prob: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each depth-1 node's per-bit offsets and scale, which map subtree to full-tree probabilities."""
    zeros, ones, child_log_prob = (
        np.bincount(keys, values, 1 << 16).reshape(256, 256)
        for values in (zeros, ones, child_log_prob)
    )
    log_weighted, kt_weight = _weigh_nodes(zeros, ones, child_log_prob)
    root_counts = zeros.sum(axis=0, keepdims=True), ones.sum(axis=0, keepdims=True)
    _, root_kt_weight = _weigh_nodes(
        *root_counts, log_weighted.sum(axis=0, keepdims=True)
    )
    offsets = root_kt_weight * _kt_estimates(*root_counts) + (
        1 - root_kt_weight
    ) * kt_weight * _kt_estimates(zeros, ones)
    return offsets.reshape(2, -1), ((1 - root_kt_weight) * (1 - kt_weight)).ravel()


def _weigh_nodes(
    zeros: np.ndarray, ones: np.ndarray, child_log_prob: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's log Pw and the posterior weight of its KT estimate. `child_log_prob` is None for leaves."""
    kt_log_prob = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if child_log_prob is None:
        return kt_log_prob, np.ones_like(kt_log_prob)
    log_total = np.logaddexp(kt_log_prob, child_log_prob)
    return log_total - math.log(2), np.exp(kt_log_prob - log_total)


def _kt_estimates(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities of the next bit being 0 and 1."""
    return (np.stack([zeros, ones]) + 0.5) / (zeros + ones + 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, distinct = factorize(values.ravel())
    return np.fromiter(map(math.lgamma, distinct.to_numpy()), float)[codes].reshape(
        values.shape
    )
