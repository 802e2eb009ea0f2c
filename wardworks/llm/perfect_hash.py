"""A minimal perfect hash function using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Each key is a pair of unsigned 64-bit hashes. The first selects its bucket. The bucket's pilot, mixed with the second,
selects its slot. The n input keys map to slots 0 to n - 1; unknown keys also map to a slot in that range.
"""

import numpy as np

from wardworks.llm.arrays import sizes_to_offsets, splitmix64

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2
_MAX_ATTEMPTS = 1 << 20


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `n_keys` keys."""
    return n_keys // _KEYS_PER_BUCKET + 1


def bucket_indices(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index, which is also the index of its pilot."""
    return (hashes[:, 0] % bucket_count(n_keys)).astype(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A negative pilot directly encodes a singleton bucket's slot."""
    displaced = (
        splitmix64(hashes[..., 1] ^ splitmix64(pilots.astype(np.uint64))) % n_keys
    )
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys to distinct slots. Large buckets are placed first, while most slots are free."""
    n_keys = len(hashes)
    buckets = bucket_indices(hashes, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    sorted_hashes = hashes[np.argsort(buckets)]
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            if pilots[pending[0]] == _MAX_ATTEMPTS:
                raise ValueError("Two keys have the same hashes")
            slots = slot_indices(
                sorted_hashes[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                ~occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
