"""Vectorized helpers for ragged arrays (flat values plus offsets), which let tasks avoid looping over words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to zero."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    non_empty = np.diff(offsets) > 0
    if non_empty.any():
        totals[non_empty] = np.add.reduceat(
            values, offsets[:-1][non_empty], dtype=totals.dtype
        )
    return totals


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning the integer codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_numpy_mask(mask: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return mask.to_numpy(zero_copy_only=False)


def unpack(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_translation_table(lower_case: bool, separators: bytes = b"") -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256)).translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    return table.lower() if lower_case else table


def translate(texts: pa.Array, table: bytes | None) -> pa.StringArray:
    """Apply a byte translation table to each text."""
    data, offsets = unpack(texts)
    buffers = offsets.astype(np.int32), data.tobytes().translate(table)
    return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class EncodedSequences(NamedTuple):
    """Dictionary-encoded sequences of words or other tokens. Each code is an index into `vocabulary`."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, table: bytes | None = None) -> EncodedSequences:
    """Translate the texts with `table`, split on ASCII whitespace and dictionary-encode the words as bytes."""
    split_texts = pc.ascii_split_whitespace(translate(texts, table))
    words = split_texts.values.view(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return EncodedSequences(
        *factorize(words.filter(is_word)),
        sizes_to_offsets(sums(is_word, split_texts.offsets.to_numpy()))
    )
