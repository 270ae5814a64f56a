"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): select an anchor for each sliding window.

A window's anchor is its n-gram with the minimum hash. It depends only on the window's content, so
identical windows have the same anchor at the same offset, and adjacent windows usually share an
anchor. Matching on anchors therefore finds every window that two texts have in common.
"""

from dataclasses import dataclass

import numpy as np

from tierwise.llm import arrays

# Process long sequences this many windows at a time so the working set fits in the CPU cache.
_CHUNK_SIZE = 1 << 16
_POSITION_BITS = 24


@dataclass(frozen=True)
class Anchors:
    """Runs of ``count`` windows that start at ``first`` and share the anchor at index ``place``."""

    first: np.ndarray
    count: np.ndarray
    place: np.ndarray
    fingerprint: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Anchors":
        return Anchors(*(column[index] for column in vars(self).values()))


def winnow(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, gram: int, window: int
) -> Anchors:
    """Select an anchor for each window of ``window`` symbols contained in a single sequence."""
    is_window_start = np.zeros(len(symbols) + 1, np.int8)
    long_enough = lengths >= window
    is_window_start[starts[long_enough]] += 1
    is_window_start[(starts + lengths - window + 1)[long_enough]] -= 1
    is_window_start = np.cumsum(is_window_start, dtype=np.int8).view(bool)

    runs = []
    for base in range(0, len(symbols) + 1, _CHUNK_SIZE):
        chunk = arrays.mix64(symbols[base : base + _CHUNK_SIZE + window - 1])
        hashes = arrays.hash_ngrams(chunk, gram)
        windows = np.flatnonzero(is_window_start[base : base + _CHUNK_SIZE])
        argmins = _sliding_argmin(hashes, window - gram + 1)[windows]
        run_starts, counts = arrays.run_bounds(arrays.mark_run_starts(argmins))
        # Minimum hashes are skewed toward zero, so rehash them for a uniform distribution.
        fingerprints = arrays.mix64(hashes[argmins[run_starts]])
        runs.append(
            (
                windows[run_starts] + base,
                counts,
                argmins[run_starts] + base,
                fingerprints,
            )
        )
    return Anchors(*map(np.concatenate, zip(*runs)))


def validate_lengths(gram: int, window: int) -> None:
    """Raise ``ValueError`` unless the n-gram length is between 1 and the window length."""
    if not 1 <= gram <= window:
        raise ValueError(
            f"an anchor of length {gram} does not fit a window of length {window}"
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & ((1 << _POSITION_BITS) - 1)).view(np.int64)
