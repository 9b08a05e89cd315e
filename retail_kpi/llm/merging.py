"""Sorted runs of byte strings: front coding, and merging by a loser tree that knows common prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_code(strings: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Code sorted rows of bytes: the prefix that each shares with the row before, and the rest of all rows."""
    width = strings.shape[1]
    differs = np.ones((len(strings), width + 1), bool)
    if len(strings):
        differs[0, 0] = True
        differs[1:, :width] = strings[1:] != strings[:-1]
    shared = differs.argmax(axis=1).astype(np.uint8)
    if len(strings):
        shared[0] = 0
    return shared, strings[np.arange(width) >= shared[:, None]].tobytes()


def decode(shared: bytes, rest: bytes, width: int) -> Iterator[bytes]:
    """The strings of a front-coded run, in order."""
    last, at = b"", 0
    for n in shared:
        end = at + width - n
        last = last[:n] + rest[at:end]
        at = end
        yield last


def common_prefix(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two strings of one length, which is known to be ``start`` at least."""
    while start < len(a):
        one, other = a[start:start + 8], b[start:start + 8]
        if one != other:
            differing = int.from_bytes(one) ^ int.from_bytes(other)
            return start + len(one) - (differing.bit_length() + 7) // 8
        start += 8
    return len(a)


def merge_runs(runs: list[tuple[bytes, bytes]], width: int) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded sorted runs of strings of ``width`` bytes.

    Yields the run of each string, the prefix that it shares with the string before, and
    the string. Each entry of the loser tree remembers the prefix that it shares with the
    last winner. Of two entries, the one with the longer prefix is smaller; only
    for equal prefixes are bytes compared, and only those after the prefix.
    """
    streams = [zip(shared, decode(shared, rest, width)) for shared, rest in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()
    end = (-1, b"", -1)  # an exhausted run loses against all others
    entries = [(0, next(stream)[1], i) for i, stream in enumerate(streams)] + [end] * (size - len(runs))

    def play(one, other):
        """The winner, and the loser with the prefix that it shares with the winner."""
        if one[0] != other[0]:
            return (one, other) if one[0] > other[0] else (other, one)
        if one[0] < 0:
            return one, other
        known = common_prefix(one[1], other[1], one[0])
        if known == width:
            return (one, (known, other[1], other[2])) if one[2] < other[2] else (other, (known, one[1], one[2]))
        if one[1][known] < other[1][known]:
            return one, (known, other[1], other[2])
        return other, (known, one[1], one[2])

    losers = [end] * size
    level = entries
    while len(level) > 1:  # the first round fills the tree
        half = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner = level[0]
    while winner[0] >= 0:
        shared, string, run = winner
        yield run, shared, string
        following = next(streams[run], None)
        winner = end if following is None else (following[0], following[1], run)
        node = (size + run) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
