"""Small NumPy and Arrow helpers for work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multiplier nearest 2**64 over the golden ratio, and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers, as unsigned ones."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    return np.flatnonzero(change_mask(*columns))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut an array without nulls into runs of whole texts with about ``size`` bytes each."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(lengths) - lengths) // size).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
