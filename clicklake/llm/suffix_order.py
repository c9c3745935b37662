"""The suffix array of a sequence by linear grouping.

A suffix's Lyndon prefix reaches up to the next smaller suffix. Suffixes are first grouped by these
prefixes, from the greatest group to the least: each suffix of a finished group belongs to the nearest
smaller suffix before it, whose own prefix thereby grows, so that it moves to a group right above its
old one. The final order then follows group by group from the suffixes already placed. No group is
ever renamed or sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> list[int]:
    """Where the suffixes of ``symbols`` start, in ascending order. The last symbol must be the least, once."""
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    ranked = symbols[by_symbol]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    # A group is a stretch of ``members``, named by its first slot; ``last`` has its last one.
    group, slot, last = np.empty(n, np.int64), np.empty(n, np.int64), np.zeros(n, np.int64)
    group[by_symbol] = np.repeat(starts, np.diff(np.append(starts, n)))
    slot[by_symbol] = np.arange(n)
    last[starts] = np.append(starts[1:], n) - 1
    members, group, slot, last = by_symbol.tolist(), group.tolist(), slot.tolist(), last.tolist()
    smaller = _finish_groups(members, group, slot, last)

    order, free, placed = [0] * n, list(range(n)), [False] * n
    order[0], placed[n - 1] = n - 1, True
    for rank in range(n):
        i = order[rank] - 1
        while i >= 0 and not placed[i]:
            order[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = smaller[i]
    return order


def _finish_groups(members: list[int], group: list[int], slot: list[int], last: list[int]) -> list[int]:
    """Refine the groups in place; returns the nearest smaller suffix before each one, or -1."""
    smaller = [0] * len(members)

    def to_end(i: int) -> int:
        """Swap a suffix with the last one of its group and cut it off; returns the group."""
        g = group[i]
        z = last[g]
        other, at = members[z], slot[i]
        members[at], slot[other] = other, at
        members[z], slot[i] = i, z
        last[g] = z - 1
        return g

    end = len(members) - 1
    while end > 0:
        i = members[end]
        start = group[i]
        if start == end:  # most groups have one suffix
            p = i - 1
            while group[p] > start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                new = last[to_end(p)] + 1
                group[p] = last[new] = new
            end -= 1
            continue
        owners: dict[int, int] = {}  # smaller suffix -> how many of this group follow it
        for i in sorted(members[start : end + 1]):
            p = i - 1
            while group[p] > start:
                p = smaller[p]
            if group[p] == start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                owners[p] = owners.get(p, 0) + 1
        for times in sorted(set(owners.values()), reverse=True):
            moved: dict[int, list[int]] = {}
            for p, n in owners.items():
                if n == times:
                    moved.setdefault(to_end(p), []).append(p)
            for g, some in moved.items():
                new = last[g] + 1
                last[new] = new + len(some) - 1
                for p in some:
                    group[p] = new
        end = start - 1
    return smaller
