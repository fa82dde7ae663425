"""Hashes of words and word shingles of many texts at once, with numpy.

Words are separated by ASCII white space, and A to Z count as a to z.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_RANDOM = np.random.default_rng(20_240_501)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_RADIX = 0x9E3779B97F4A7C15 | 1
_RADIX_INVERSE = pow(_RADIX, -1, 2**64)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_WEIGHTS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | _U(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16) * 5 // 4, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and how many words each text has."""
    encoded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_RADIX, len(data)))])
    hashes = (total[ends] - total[starts]) * _powers(_RADIX_INVERSE, len(data))[starts]
    offsets = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    return mixed(hashes), np.diff(np.searchsorted(starts, offsets))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_RADIX, len(data)))])
    sums = total[size:] - total[:-size] if len(data) >= size else total[:0]
    return mixed(sums * _powers(_RADIX_INVERSE, len(data))[: len(sums)])


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run of bytes from a start to its end."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_RADIX, len(data)))])
    return mixed((total[ends] - total[starts]) * _powers(_RADIX_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of each text, as ascending hashes.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    flat = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        flat += hashes[k : k + len(flat)] * _WEIGHTS[k]
    flat = mixed(flat)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= size:
            found = np.sort(flat[start : start + n - size + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            sets.append(mixed((hashes[start : start + n] * _WEIGHTS[:n]).sum(keepdims=True) + _U(n)) if n else np.zeros(0, np.uint64))
        start += n
    return sets
