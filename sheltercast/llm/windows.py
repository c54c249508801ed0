"""Byte-window digits for the repeated-passage sort, computed over whole Arrow buffers.

A suffix is only ever compared through its first ``length`` bytes, its window.
The first digit of a window is the smallest hash among its ``GRAM``-byte grams
(its anchor): equal windows have equal anchors at equal offsets, and runs of
consecutive windows share one anchor, so one row per run stands for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAM = 32
_CHUNK = 1 << 19
_POSITION_BITS = 20
_TABLE = np.random.default_rng(20240229).integers(0, 2**64, (2, 256), dtype=np.uint64)
_FACTORS = np.random.default_rng(7).integers(0, 2**63, (2, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _gram_hashes(data: np.ndarray, lane: int, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes (a power of two) starting at every position."""
    h, step, level = _TABLE[lane][data], 1, 0
    while step < size:
        h = h[:-step] * _FACTORS[lane][level] + h[step:]
        step, level = step * 2, level + 1
    return h


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two."""
    x = (a ^ (b << np.uint64(31)) ^ (b >> np.uint64(33))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) + b * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """Least key among ``width`` consecutive ones from every position."""
    least, step = keys, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = width - step
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def window_digests(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """128-bit digest of the ``length``-byte window at each of ``starts``."""
    half = 1 << (length.bit_length() - 1)
    out = []
    for lane in (0, 1):
        h = _gram_hashes(data, lane, half)
        out.append(mix(h[starts], h[starts + (length - half)]))
    return out[0], out[1]


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of consecutive windows that share an anchor.

    ``data`` holds the texts' bytes back to back, text i from ``offsets[i]`` to
    ``offsets[i + 1]``.  Yields arrays (text, first start in the text, windows in
    the run, anchor's distance from the first start, anchor digit, run digit).
    """
    width = length - GRAM + 1
    half = 1 << (length.bit_length() - 1)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    for begin in range(int(offsets[0]), int(offsets[-1]), _CHUNK):
        end = min(begin + _CHUNK, int(offsets[-1]))
        part = data[begin : min(end + length - 1, int(offsets[-1]))]
        n = min(end - begin, len(part) - length + 1)
        if n <= 0:
            continue
        first, last = np.searchsorted(offsets, [begin, begin + n - 1], side="right") - 1
        ends = offsets[first + 1 : last + 2]
        text = np.repeat(np.arange(first, last + 1), np.diff(np.clip(np.concatenate(([begin], ends)), begin, begin + n)))
        inside = np.arange(begin + length, begin + length + n) <= offsets[text + 1]
        grams = _gram_hashes(part, 0, GRAM)
        keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_least(keys, width)[:n] & low).astype(np.int64)
        change = np.empty(n, bool)
        change[0] = True
        change[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])
        start = np.flatnonzero(change)
        count = np.diff(np.append(start, n))
        good = inside[start]
        start, count = start[good], count[good]
        if not len(start):
            continue
        wide = _gram_hashes(part, 1, half)
        stop = start + count - 1
        digit = mix(mix(wide[start], wide[start + length - half]), mix(wide[stop], wide[stop + length - half]))
        at = anchor[start] - start
        digit = mix(digit, (count * 1024 + at).astype(np.uint64))
        yield text[start], begin + start - offsets[text[start]], count, at, grams[anchor[start]], digit
