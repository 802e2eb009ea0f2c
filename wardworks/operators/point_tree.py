"""A k-d tree for batched radius counts and nearest-neighbour search within one task, without comparing all pairs."""

from typing import NamedTuple

import numpy as np

_QUERY_BATCH_SIZE = 2048


class PointQueries(NamedTuple):
    """Query points. Each searches the points with an index in [`first`, `stop`) and a label other than its own."""

    places: np.ndarray
    labels: np.ndarray
    first: np.ndarray
    stop: np.ndarray


class _Level(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    by_number: np.ndarray
    by_label: np.ndarray


class PointTree:
    """A k-d tree of indexed, labelled points. Labels are integers below `n_labels`.

    A node entirely within the radius is counted from its sorted point indices, minus those with the query's label.
    Only nodes that cross the radius boundary or may contain the nearest neighbour are expanded.
    """

    def __init__(self, points: np.ndarray, labels: np.ndarray, n_labels: int) -> None:
        self._size = len(points)
        self._n_labels = n_labels
        self._levels = []
        order = np.arange(self._size)
        for depth in range((self._size - 1).bit_length() + 1):
            bounds = np.arange((1 << depth) + 1) * self._size >> depth
            node = np.repeat(np.arange(1 << depth), np.diff(bounds))
            low, high = (
                ufunc.reduceat(points[order], bounds[:-1])
                for ufunc in (np.minimum, np.maximum)
            )
            keys = (
                np.sort(group * self._size + order)
                for group in (node, node * n_labels + labels[order])
            )
            self._levels.append(_Level(low, high, *keys))
            order = order[
                np.lexsort((points[order, (high - low).argmax(axis=1)[node]], node))
            ]
        self._point_of_leaf = order[bounds[:-1]]

    def ask(
        self, queries: PointQueries, radius: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's neighbour count within `radius`, and its nearest neighbour's index and distance.

        Ties are broken by the highest index.
        """
        starts = range(0, len(queries.labels), _QUERY_BATCH_SIZE)
        batches = (
            PointQueries(
                *(field[start : start + _QUERY_BATCH_SIZE] for field in queries)
            )
            for start in starts
        )
        return tuple(
            map(
                np.concatenate,
                zip(*(self._descend(batch, radius) for batch in batches), strict=True),
            )
        )

    def _descend(
        self, queries: PointQueries, radius: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query = np.arange(len(queries.labels))
        counts = np.zeros_like(query)
        best_dist = np.full(len(query), float(radius))
        node, counted, is_coincident = (
            np.zeros_like(query),
            np.zeros(len(query), bool),
            np.zeros(len(query), bool),
        )
        for depth, level in enumerate(self._levels):
            if depth:
                query, counted, is_coincident = (
                    np.repeat(values, 2) for values in (query, counted, is_coincident)
                )
                node = (2 * node[:, None] + [0, 1]).ravel()
            index_range = queries.first[query], queries.stop[query]
            n_same_label = self._count(
                level.by_label,
                node * self._n_labels + queries.labels[query],
                *index_range
            )
            n_eligible = self._count(level.by_number, node, *index_range) - n_same_label

            below = level.low[node] - queries.places[query]
            above = queries.places[query] - level.high[node]
            d_min = _euclidean_norm(np.maximum(below, above).clip(0))
            d_max = _euclidean_norm(np.minimum(below, above))
            np.add.at(counts, query, n_eligible * (~counted & (d_max <= radius)))
            np.minimum.at(best_dist, query[n_eligible > 0], d_max[n_eligible > 0])
            counted = counted | (d_max <= radius)
            # Coincident points stay in index order, so the right child wins the tie if it has an eligible point.
            loses_tie = is_coincident & (node % 2 == 0) & (np.roll(n_eligible, -1) > 0)
            should_expand = (
                (n_eligible > 0)
                & ~loses_tie
                & (d_min <= np.where(counted, best_dist[query], radius))
            )
            query, node, counted = (
                query[should_expand],
                node[should_expand],
                counted[should_expand],
            )
            is_coincident = (level.low[node] == level.high[node]).all(axis=1)

        nearest = np.zeros_like(counts)
        np.maximum.at(nearest, query, self._point_of_leaf[node])
        return counts, nearest, best_dist

    def _count(
        self, keys: np.ndarray, group: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(keys, group * self._size + stop) - np.searchsorted(
            keys, group * self._size + start
        )


def _euclidean_norm(offsets: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(offsets[:, 0] * offsets[:, 0] + offsets[:, 1] * offsets[:, 1])
