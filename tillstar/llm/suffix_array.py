"""Suffix arrays with numpy: of bytes by two-stage sorting, of words by doubling.

Only suffixes smaller than their successor are sorted directly. Every other suffix
follows from its successor's place: a scan over the buckets of first bytes, in
order, appends the suffix in front of each one it meets to that suffix's own bucket.
"""

from __future__ import annotations

import numpy as np

from tillstar.llm.shingles import window_hashes


def _smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """True where a suffix sorts before the one that starts a byte later."""
    step = np.sign(np.diff(text.astype(np.int16), append=0))
    step[-1] = 1  # the last suffix is sorted directly
    decided = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _differ(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each element, whether its group (from one of ``starts`` on) has several values."""
    change = np.concatenate([[False], values[1:] != values[:-1]])
    change[starts] = False
    return np.repeat(np.logical_or.reduceat(change, starts), np.diff(starts, append=len(values)))


def _sort_directly(places: np.ndarray, words: np.ndarray, hashes: dict[int, np.ndarray], depth: int) -> np.ndarray:
    """Order suffixes by their first ``depth`` bytes, eight at a time.

    ``words`` has eight bytes at each place as a number, ``hashes`` the hashes of longer
    runs. Groups that agree on a longer run skip it, and those that agree to the end
    need no further comparison.
    """
    order = places[np.argsort(words[places], kind="stable")]
    if not len(order):
        return order
    key = words[order]
    at, first, done = np.arange(len(order)), np.concatenate([[True], key[1:] != key[:-1]]), np.full(len(order), 8)
    while True:
        unsettled = _differ(hashes[depth][order[at]], np.flatnonzero(first)) & (done < depth)
        at, first, done = at[unsettled], first[unsettled], done[unsettled]
        if not len(at):
            return order
        held, starts = order[at], np.flatnonzero(first)
        skipped = np.zeros(len(at), bool)
        for width in sorted(hashes.keys() - {depth}, reverse=True):
            run = hashes[width]
            same = ~_differ(run[np.minimum(held + done, len(run) - 1)], starts) & ~skipped
            done[same] += width
            skipped |= same
        rest = np.flatnonzero(~skipped)
        if len(rest):
            group, key = np.cumsum(first)[rest], words[np.minimum(held[rest] + done[rest], len(words) - 1)]
            resorted = np.argsort(key, kind="stable")
            resorted = resorted[np.argsort(group[resorted], kind="stable")]
            order[at[rest]] = held[rest][resorted]
            key, group = key[resorted], group[resorted]
            first[rest] = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
            done[rest] += 8


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array in the order of their first ``depth`` bytes."""
    length = len(text)
    text = np.append(text, np.uint8(0))  # the smallest suffix, sorted directly
    padded = np.concatenate([text, np.zeros(max(8, depth), np.uint8)])
    words = padded.astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    rising = _smaller_than_successor(text)
    direct = _sort_directly(np.flatnonzero(rising), words, {w: window_hashes(padded, w) for w in {depth, 32, 128} if w <= depth}, depth)
    direct = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets = []
    for first in range(256):
        # Runs of one byte: each wave is one byte longer than the one before.
        wave = np.concatenate(induced[first]) if induced[first] else np.zeros(0, np.int64)
        waves = []
        while len(wave):
            waves.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == first) & ~rising[before]]
        bucket = np.concatenate([*waves, direct[first]])
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~rising[before] & (text[before] > first)]
        if len(before):
            heads = text[before]
            order = np.argsort(heads, kind="stable")
            before, heads = before[order], heads[order]
            cuts = np.flatnonzero(np.diff(heads)) + 1
            for part in np.split(before, cuts):
                induced[text[part[0]]].append(part)
    order = np.concatenate(buckets)
    return order[order < length]


def repeated_starts(text: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """Marks the usable starts whose next ``length`` bytes also follow another one.

    Equal strings are neighbours in the suffix array, so it is enough to compare
    each suffix's prefix with the next one's.
    """
    marked = np.zeros(len(text), bool)
    order = suffix_array(text, length)
    order = order[usable[order]]
    whole = window_hashes(text, length)
    a, b = order[:-1], order[1:]
    likely = np.flatnonzero(whole[a] == whole[b])
    windows = np.lib.stride_tricks.sliding_window_view(text, length) if len(text) >= length else None
    for at in range(0, len(likely), 8192):
        pair = likely[at : at + 8192]
        same = pair[(windows[a[pair]] == windows[b[pair]]).all(axis=1)]
        marked[a[same]] = marked[b[same]] = True
    return marked


def repeated_word_starts(codes: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """:func:`repeated_starts` for words, each given as a number.

    Suffixes are sorted by ever longer beginnings: the ranks of two neighbouring runs
    of words order the run that both make up.
    """
    rank, sorted_by = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while sorted_by < length:
        step = min(sorted_by, length - sorted_by)
        following = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1].astype(np.int64)
        sorted_by += step
    order = np.argsort(rank, kind="stable")
    order = order[usable[order]]
    same = np.flatnonzero(rank[order[:-1]] == rank[order[1:]])
    marked = np.zeros(len(codes), bool)
    marked[order[same]] = marked[order[same + 1]] = True
    return marked
