"""One-permutation MinHash with optimal densification.

Every shingle is hashed once. The top of the hash picks a bin and the rest is its
value, so one pass fills all bins with minima. Each empty bin then walks a fixed
random order of the bins of its own and copies the first full one, which keeps
bins independent of each other. Two texts agree in a bin with a probability equal
to the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import numpy as np

#: Bins of a fingerprint and low-order bits kept of each.
BINS, BITS = 512, 4

#: With so few full bins, looking up when each is met beats walking.
FEW = 48

_WALKS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _walks(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """``[k, i]``: the k-th bin that the walk of bin ``i`` visits; ``[b, i]``: when it meets bin ``b``."""
    if bins not in _WALKS:
        random = np.random.Generator(np.random.PCG64(bins))
        visits = np.argsort(random.random((bins, bins)), axis=0)
        _WALKS[bins] = np.ascontiguousarray(visits), np.ascontiguousarray(np.argsort(visits, axis=0))
    return _WALKS[bins]


def minima(shingles: np.ndarray, bins: int = BINS) -> np.ndarray | None:
    """The bins' minima (uint64) after densification; None for a text without words. ``bins`` is a power of two."""
    if not len(shingles):
        return None
    shift = np.uint64(64 - bins.bit_length() + 1)
    ordered = np.sort(shingles)
    at = (ordered >> shift).astype(np.intp)
    first = np.flatnonzero(at[1:] != at[:-1]) + 1
    full = np.zeros(bins, bool)
    out = np.zeros(bins, np.uint64)
    out[at[first]] = ordered[first]
    out[at[0]] = ordered[0]
    full[at] = True
    (walks, meets), empty, k = _walks(bins), np.flatnonzero(~full), 0
    if len(first) < FEW:
        known = np.flatnonzero(full)
        out[empty] = out[known[meets[np.ix_(known, empty)].argmin(axis=0)]]
        return out
    while len(empty):
        met = walks[k, empty]
        hit = full[met]
        out[empty[hit]] = out[met[hit]]
        empty, k = empty[~hit], k + 1
    return out


def pack(values: np.ndarray | None, bits: int = BITS) -> bytes:
    """The low-order ``bits`` of every bin; empty for a text without words."""
    if values is None:
        return b""
    low = (values & np.uint64((1 << bits) - 1)).astype(np.uint8)
    planes = np.unpackbits(low[:, None], axis=1)[:, 8 - bits:]
    return np.packbits(planes).tobytes()


def likeness(one: bytes, other: bytes, bits: int = BITS) -> float:
    """Estimated Jaccard similarity of two packed fingerprints.

    Unequal bins still agree in their low bits once in ``2 ** bits``, which the
    estimate takes off. Two texts without words are alike, one alone is not.
    """
    if not one or not other:
        return float(one == other)
    differ = np.unpackbits(np.frombuffer(one, np.uint8) ^ np.frombuffer(other, np.uint8)).reshape(-1, bits)
    agree, chance = 1.0 - differ.any(axis=1).mean(), 0.5 ** bits
    return float(max(0.0, (agree - chance) / (1.0 - chance)))
