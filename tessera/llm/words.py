"""Words of a text as hashes, computed for the whole text at once with numpy.

A word is a run of bytes other than the space and the control characters 9 to 13.  Hashes are the
same in every process, 64 bits wide, and depend on the word's bytes only.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Bytes that are hashed at a time.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that any of their bits can be used."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(29))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash's base, kept for later calls."""
    global _powers
    if len(_powers) < n:
        with np.errstate(over="ignore"):
            _powers = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, _BASE, np.uint64)])
    return _powers[:n]


def runs(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(kept.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes; spans are in order and don't overlap.

    Works through BLOCK bytes at a time, so that a very long text takes little more memory than its hashes.
    """
    sums, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        lengths = ends[at:to] - starts[at:to]
        if lengths[0] > BLOCK:
            shift = np.ones(1, np.uint64)
            for begin in range(int(starts[at]), int(ends[at]), BLOCK):
                letters = _LETTER[data[begin:min(begin + BLOCK, int(ends[at]))]]
                sums[at:to] += (letters * powers(len(letters))).sum(keepdims=True) * shift
                shift = powers(BLOCK)[-1:] * np.uint64(_BASE) * shift
        else:
            first = np.cumsum(lengths) - lengths
            within = np.arange(lengths.sum()) - np.repeat(first, lengths)
            letters = _LETTER[data[within + np.repeat(starts[at:to], lengths)]]
            sums[at:to] = np.add.reduceat(letters * powers(int(lengths.max()))[within], first)
        at = to
    return mix(sums)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of a text's words in order; ``data`` holds its UTF-8 bytes."""
    return span_hashes(data, *runs(~SPACE[data]))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of so many words; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total + hashes[i:i + n]) * np.uint64(_BASE)
    return mix(total)


def as_bytes(value: object) -> np.ndarray:
    """The bytes of an Arrow string or binary value; none for null."""
    buffer = value.as_buffer() if value.is_valid else None
    return np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
