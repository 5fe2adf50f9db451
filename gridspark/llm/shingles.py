"""Hashed word shingles and SimHash fingerprints of texts."""

from __future__ import annotations

import numpy as np
import xxhash

HASH_SEED = 42
_CHUNK = 1 << 16


def shingle_hashes(text: str | None, words_each: int) -> np.ndarray:
    """XXH64 of each run of ``words_each`` words, in order and with repeats.

    Words are separated by ASCII white space, with A-Z lower-cased, and joined by one space.
    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(len(words) - words_each + 1, 1)
    starts = np.concatenate(([0], ends[:count - 1] + 1)).tolist()
    ends = ends[len(words) - count:].tolist()
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, count)


def simhash(hashes: np.ndarray) -> int:
    """The 64-bit fingerprint whose bits are set in over half of ``hashes``; 0 for none."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        chunk = np.ascontiguousarray(hashes[at:at + _CHUNK]).view(np.uint8)
        ones += np.unpackbits(chunk, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])
