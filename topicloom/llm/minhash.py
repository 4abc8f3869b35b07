"""Word shingles and their one-permutation MinHash sketches.

See Li, Owen and Zhang, "One permutation hashing" (2012), and Shrivastava, "Optimal densification
for fast and accurate minwise hashing" (2017).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from topicloom.llm.arrays import GOLDEN_GAMMA, mix, run_starts
from topicloom.settings import SEED


@dataclass(frozen=True)
class MinHasher:
    """Convert texts to shingle sets, MinHash signatures and LSH bucket keys.

    Two sets with Jaccard similarity ``s`` share no bucket with a probability of about
    ``(1 - s**rows) ** bands``: by default 4 in a million at 0.75, and 4 in a billion at 0.8.
    """

    shingle_words: int = 5
    bands: int = 64
    rows: int = 6
    seed: int = SEED

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word shingles, ignoring ASCII case.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct, permuted 64-bit shingle hashes in ascending order."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_hashes = word_hashes + np.uint64(self.seed)
        for offset in range(1, min(self.shingle_words, len(words))):
            shingle_hashes = shingle_hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
        sorted_hashes = np.sort(mix(shingle_hashes))
        return sorted_hashes[run_starts(sorted_hashes)]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each of ``bands * rows`` equal-width bins of a non-empty set.

        Empty bins are densified: each copies the first non-empty bin in its own random probe
        sequence.
        """
        bins = ((hashes >> 32) * (self.bands * self.rows) >> 32).astype(np.intp)
        bin_starts = run_starts(bins)
        source_bins = self._probes[bins[bin_starts]].min(axis=0) % (
            self.bands * self.rows
        )
        min_hashes = np.zeros(self.bands * self.rows, np.uint64)
        min_hashes[bins[bin_starts]] = hashes[bin_starts]
        return min_hashes[source_bins]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(hashes):
            return np.empty(0, np.int64)
        bin_hashes = mix(
            self.signature(hashes) + np.arange(self.bands * self.rows, dtype=np.uint64)
        )
        return bin_hashes.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)

    @cached_property
    def _probes(self) -> np.ndarray:
        """Probe order table for densification.

        Entry ``[j, i]`` is ``rank * n_bins + j``, where ``rank`` is the position of bin ``j`` in
        the probe sequence of bin ``i``. The minimum over non-empty bins ``j`` therefore identifies
        the bin to copy from. Every bin probes itself first.
        """
        n_bins = self.bands * self.rows
        draws = mix(
            np.arange(n_bins * n_bins, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed)
        )
        ranks = 1 + draws.reshape(n_bins, n_bins).argsort(axis=0)
        np.fill_diagonal(ranks, 0)
        return (ranks * n_bins + np.arange(n_bins)[:, None]).astype(np.int32)
