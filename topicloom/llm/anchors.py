"""Content-defined chunking, so that identical passages are split at the same boundaries.

A window's anchor is the minimum hash among its substrings of about half its length (Schleimer et
al., "Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually share
one.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.arrays import GOLDEN_GAMMA, change_mask, ranges, slice_by_bytes
from topicloom.llm.prefix_doubling import WORD, words_at

# Small enough for the hashes to fit in the CPU cache.
_BATCH_BYTES = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with row index, start offset and count."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> "Runs":
        return Runs(*(column[selection] for column in self))


def find_anchored_runs(texts: pa.Array, length: int) -> Runs:
    """Group each text's sliding windows of ``length`` bytes into runs, in text order."""
    batch_runs = [
        Runs(
            *(np.empty(0, dtype) for dtype in (np.int32, np.int32, np.int32, np.int64))
        )
    ]
    batch_runs += [
        _find_batch_runs(texts[batch], batch.start, length)
        for batch in slice_by_bytes(texts, _BATCH_BYTES)
    ]
    return Runs(*map(np.concatenate, zip(*batch_runs)))


def _find_batch_runs(texts: pa.Array, first_row: int, length: int) -> Runs:
    sizes = pc.binary_length(texts).to_numpy()
    text_starts = np.cumsum(sizes) - sizes
    window_stops = text_starts + np.maximum(sizes - length + 1, 0)
    data = b"".join([*texts.to_pylist(), bytes(length)])
    step = 4 * _BATCH_BYTES
    anchors = np.concatenate(
        [
            _find_anchors(data[offset : offset + step + length - 1], length)
            for offset in range(0, len(data) - length + 1, step)
        ]
    )
    is_boundary = change_mask(anchors)
    is_boundary[text_starts] = is_boundary[window_stops] = True
    # The anchor never changes in periodic text, so add boundaries to cap the run length.
    bounds = np.flatnonzero(is_boundary)
    n_splits = (np.diff(bounds) - 1) // length
    is_boundary[
        np.repeat(bounds[:-1], n_splits)
        + length * ranges(np.ones_like(n_splits), n_splits)
    ] = True
    bounds = np.flatnonzero(is_boundary)
    row = np.searchsorted(text_starts, bounds[:-1], "right") - 1
    run_columns = (first_row + row, bounds[:-1] - text_starts[row], np.diff(bounds))
    runs = Runs(
        *(column.astype(np.int32) for column in run_columns),
        anchors[bounds[:-1]].view(np.int64)
    )
    return runs.take(bounds[:-1] < window_stops[row])


def _find_anchors(data: bytes, length: int) -> np.ndarray:
    """Return the anchor of the window at each offset."""
    words = words_at(data).view(np.uint64) * GOLDEN_GAMMA
    words ^= words >> 32
    hashes = words * GOLDEN_GAMMA
    for offset in range(WORD, length // 2 - WORD + 1, WORD):
        hashes = (hashes[:-WORD] + words[offset:]) * GOLDEN_GAMMA
    n_windows, span = len(data) - length + 1, 1
    while len(hashes) > n_windows:
        shift = min(span, len(hashes) - n_windows)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        span = span + shift
    return hashes
