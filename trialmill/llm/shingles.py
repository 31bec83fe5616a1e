"""Sets of word shingles, their fingerprints and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from trialmill.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    mix64,
    pack,
    concat_ranges,
    prefix_sums,
)
from trialmill.llm.texts import Phrases

# Together these two longs identify a set. Candidate search uses only the first.
FINGERPRINT_COLUMNS = ["key", "check"]
SETS_SCHEMA = "key long, check long, shingles binary"


class ShingleSets:
    """The distinct `width`-word shingles of each word range `[first, end)`.

    Shingles are stored as 64-bit hashes. A range shorter than `width` words produces a single
    shingle, and an empty range produces none.
    """

    def __init__(self, hasher: Phrases, first: np.ndarray, end: np.ndarray, width: int):
        counts = np.where(end > first, np.maximum(end - first - width + 1, 1), 0)
        starts = concat_ranges(first, counts)
        hashes = hasher.hashes(
            starts, np.minimum(starts + width, np.repeat(end, counts))
        )
        bounds = prefix_sums(counts)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = is_run_start(hashes)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        self.values = hashes[is_first_occurrence]
        self.bounds = prefix_sums(is_first_occurrence)[bounds]
        self.sizes = np.diff(self.bounds)

    def fingerprints(self) -> dict[str, np.ndarray]:
        """Compute the `FINGERPRINT_COLUMNS` values for each set."""
        hash_arrays = self.values, mix64(self.values)
        sums = (
            np.diff(prefix_sums(hashes)[self.bounds]).view(np.int64)
            for hashes in hash_arrays
        )
        return dict(zip(FINGERPRINT_COLUMNS, sums))

    def as_batch(self) -> pa.RecordBatch:
        """Return the full sets as a record batch matching `SETS_SCHEMA`."""
        return pa.record_batch(
            {**self.fingerprints(), "shingles": pack(self.values, self.bounds)}
        )

    def minhashes(self, n_perm: int) -> np.ndarray:
        """Return a signature of `n_perm` 32-bit MinHash values per set; zeros for an empty set."""
        is_nonempty = self.sizes > 0
        starts = self.bounds[:-1][is_nonempty]
        odd_hashes = (self.values >> 32).astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, n_perm + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(odd_hashes)
        minima = np.empty((n_perm, len(starts)), np.uint32)
        for row, multiplier in zip(minima, multipliers):
            np.minimum.reduceat(
                np.multiply(odd_hashes, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(is_nonempty), n_perm), np.uint32)
        signatures[is_nonempty] = minima.T
        return signatures
