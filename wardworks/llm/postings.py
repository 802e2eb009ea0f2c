"""One segment of a positional inverted index: the postings of a few megabytes of consecutive documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from wardworks.llm.arrays import (
    EncodedSequences,
    batch_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Segment:
    """An index segment. Word positions are relative to the segment; document d starts at `doc_offsets[d]`.

    `postings` holds term << 32 | position in ascending order, so term t's posting list starts at `list_offsets[t]`.
    """

    terms: pa.Array
    list_offsets: np.ndarray
    postings: np.ndarray
    doc_offsets: np.ndarray

    @classmethod
    def invert(cls, words: EncodedSequences) -> Self:
        """Build a segment from tokenized documents."""
        postings = np.sort(words.codes << _POSITION_BITS | np.arange(len(words.codes)))
        return cls(
            words.vocabulary,
            sizes_to_offsets(np.bincount(words.codes)),
            postings,
            words.offsets,
        )

    def packed_positions(self) -> bytes:
        """Serialize the positions with delta encoding and byte stream splitting, which compresses well."""
        deltas = np.diff(self.postings.astype("<u4"), prepend=np.uint32(0))
        return deltas.view(np.uint8).reshape(-1, 4).T.tobytes()

    @classmethod
    def unpack(
        cls,
        terms: pa.Array,
        list_sizes: np.ndarray,
        positions: bytes,
        doc_sizes: np.ndarray,
    ) -> Self:
        """Deserialize a stored segment."""
        deltas = (
            np.frombuffer(positions, np.uint8).reshape(4, -1).T.flatten().view("<u4")
        )
        list_offsets = sizes_to_offsets(list_sizes)
        postings = parent_indices(list_offsets) << _POSITION_BITS | np.cumsum(
            deltas, dtype=np.uint32
        )
        return cls(terms, list_offsets, postings, sizes_to_offsets(doc_sizes))

    def search(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as (phrase, document, start, end), with start and end relative to the document.

        `phrases` has one row of terms per phrase. A phrase matches at a position if its terms occur in order from
        there, with at most `slop` intervening words in total; the shortest such match is returned.
        """
        list_sizes = np.diff(self.list_offsets)[phrases]
        rarest_first = np.argsort(list_sizes, axis=1)
        for batch in batch_slices(
            list_sizes.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, start = self._intersect(
                phrases[batch], rarest_first[batch], slop
            )
            phrase_idx += batch.start
            end = start
            for offset in range(phrases.shape[1]):
                end = self._next_position(phrases[phrase_idx, offset], end) + 1
            doc_idx = np.searchsorted(self.doc_offsets, start, "right") - 1
            doc_start = self.doc_offsets[doc_idx]
            is_match = (end - start <= phrases.shape[1] + slop) & (
                end <= self.doc_offsets[doc_idx + 1]
            )
            yield phrase_idx[is_match], doc_idx[is_match], (start - doc_start)[
                is_match
            ], (end - doc_start)[is_match]

    def _intersect(
        self, phrases: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate start positions by intersecting posting lists, each shifted back by its term's offset."""
        rarest_terms = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        list_sizes = np.diff(self.list_offsets)[rarest_terms]
        phrase_idx = parent_indices(sizes_to_offsets(list_sizes))
        max_starts = (
            self.postings[concat_ranges(self.list_offsets[rarest_terms], list_sizes)]
            & _POSITION_MASK
        ) - rarest_first[phrase_idx, 0]
        starts = max_starts[:, None] - np.arange(slop + 1)
        candidates = np.unique(
            (phrase_idx[:, None] << _POSITION_BITS | starts)[starts >= 0]
        )
        phrase_idx = candidates >> _POSITION_BITS
        start = candidates & _POSITION_MASK

        for offsets in rarest_first.T[1:]:
            offset = offsets[phrase_idx]
            within_slop = (
                self._next_position(phrases[phrase_idx, offset], start + offset)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        first_term_matches = self._next_position(phrases[phrase_idx, 0], start) == start
        return phrase_idx[first_term_matches], start[first_term_matches]

    def _next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after the given position, or an out-of-range sentinel if none."""
        indices = np.searchsorted(self.postings, terms << _POSITION_BITS | positions)
        found = indices < self.list_offsets[terms + 1]
        return np.where(
            found,
            self.postings.take(indices, mode="clip") & _POSITION_MASK,
            _POSITION_MASK >> 1,
        )
