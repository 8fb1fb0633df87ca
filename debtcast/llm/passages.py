"""Finding places of texts that may hold long repeated passages, by window minimizers."""

from __future__ import annotations

import numpy as np

#: Bytes of the pieces whose hashes serve as anchors.
PIECE = 200
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Texts are hashed in stretches of this many bytes.
STRETCH = 1 << 20


def powers(n: int) -> np.ndarray:
    out = np.full(n, BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = powers(STRETCH + 1)


def piece_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``PIECE`` consecutive bytes, mixed so that its order is random."""
    n = len(text) - PIECE + 1
    if n > STRETCH - PIECE:
        half = n // 2
        return np.concatenate([piece_hashes(text[: half + PIECE - 1]), piece_hashes(text[half:])])
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * POWERS[: len(text)], out=sums[1:])
    x = (sums[PIECE:] - sums[:-PIECE]) * POWERS[STRETCH + 1 - n :][::-1]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def first_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each run of ``width`` values."""
    n = len(values) - width + 1
    at = np.arange(len(values))
    span = 1
    best = at
    # Doubling: the best of 2 * span values is the better of two neighbouring bests.
    while span * 2 <= width:
        left, right = best[:-span], best[span:]
        best = np.where(values[right] < values[left], right, left)
        span *= 2
    left, right = best[:n], best[width - span : width - span + n]
    return np.where(values[right] < values[left], right, left)


def anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of positions whose ``length``-byte strings share their anchor.

    Returns for each run: anchor hash, first position, number of positions, and the
    anchor's distance from the first position. Equal strings have equal anchors at
    equal distances, wherever they stand.
    """
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none
    hashes = piece_hashes(raw)
    anchor = first_minima(hashes, length - PIECE + 1)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(start, append=len(anchor))
    return hashes[anchor[start]].view(np.int64), start, count, anchor[start] - start
