"""Merging of sorted suffix runs that never compares again what is known to be equal.

A run is a sorted list of byte strings, front-coded: each string is stored as the number of bytes it
shares with the one before and the rest. The merge is a tournament tree of losers. Each loser keeps
the number of bytes it shares with the string that beat it, so two strings are compared only from
the first byte that may differ, and often not at all: the one that shares more with the last output
comes first.
"""

from collections.abc import Iterator, Sequence
from typing import Any


def shared_bytes(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of `a` and `b`, of which the first `known` bytes are equal."""
    n = min(len(a), len(b))
    x, y = a[known:n], b[known:n]
    if x == y:
        return n
    return n - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8


def front_coded(suffixes: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared lengths and rests of sorted strings."""
    shared, rests, last = [], [], b""
    for suffix in suffixes:
        n = shared_bytes(last, suffix)
        shared.append(n)
        rests.append(suffix[n:])
        last = suffix
    return shared, rests


def _decoded(shared: Sequence[int], rests: Sequence[bytes], items: Sequence[Any]) -> Iterator[tuple[int, bytes, Any]]:
    last = b""
    for n, rest, item in zip(shared, rests, items, strict=True):
        last = last[:n] + rest
        yield n, last, item


def merge_runs(runs: Sequence[tuple[Sequence[int], Sequence[bytes], Sequence[Any]]]) -> Iterator[tuple[int, bytes, Any]]:
    """Merge front-coded runs: yields, in order, the bytes shared with the string before, the string, its item."""
    over = (-1, b"", None)
    size = 1 << max(0, len(runs) - 1).bit_length()
    readers = [_decoded(*run) for run in runs] + [iter(())] * (size - len(runs))

    def play(one: tuple, two: tuple) -> tuple[tuple, tuple]:
        """Winner and loser. Both know what they share with the same earlier string."""
        (n, a, _), i = one
        (m, b, _), j = two
        if n != m:
            return (one, two) if n > m else (two, one)
        if n < 0:
            return one, two
        common = shared_bytes(a, b, n)
        if a[common:] <= b[common:]:
            return one, ((common, b, two[0][2]), j)
        return two, ((common, a, one[0][2]), i)

    losers: list[Any] = [None] * size
    players = [(next(reader, over), i) for i, reader in enumerate(readers)]
    level = size
    while level > 1:
        level //= 2
        games = [play(players[2 * i], players[2 * i + 1]) for i in range(level)]
        players = [winner for winner, _ in games]
        losers[level : 2 * level] = [loser for _, loser in games]
    best = players[0]
    while best[0][0] >= 0:
        yield best[0]
        i = best[1]
        best = (next(readers[i], over), i)
        node = (size + i) // 2
        while node:
            best, losers[node] = play(losers[node], best)
            node //= 2
