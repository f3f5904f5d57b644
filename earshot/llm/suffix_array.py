"""Linear suffix sorting by grouping Lyndon prefixes."""

from __future__ import annotations

from collections import Counter, defaultdict


def _nearest_open(left: list[int], at: int) -> int:
    """The nearest position at or before ``at`` whose group is still to come, or -1."""
    root = at
    while root >= 0 and left[root] != root:
        root = left[root]
    while at != root and at >= 0:
        left[at], at = root, left[at]
    return root


def group_suffixes(symbols: list[int]) -> tuple[list[list[int]], list[int]]:
    """Suffixes in groups of equal Lyndon prefixes, smallest group first, and their previous smaller suffixes.

    Groups start as first symbols and are handled from the largest down. Each member extends the
    prefix of the nearest suffix before it that is still to come, its previous smaller one. So
    the extended suffixes of a group rise above the others of it, and the higher the more
    members have extended them.
    """
    members = defaultdict(list)
    for at, symbol in enumerate(symbols):
        members[symbol].append(at)
    ranked = sorted(members)
    groups = [members[symbol] for symbol in ranked]
    below = list(range(-1, len(groups) - 1))
    above = [*range(1, len(groups)), -1]
    place = {symbol: n for n, symbol in enumerate(ranked)}
    group_of = [place[symbol] for symbol in symbols]

    previous, left, done = [-1] * len(symbols), list(range(len(symbols))), []
    current = len(groups) - 1
    while current >= 0:
        own = [at for at in groups[current] if group_of[at] == current]
        for at in own:
            left[at] = at - 1
        for at in own:
            previous[at] = _nearest_open(left, at - 1)
        extended = Counter(previous[at] for at in own)
        extended.pop(-1, None)
        moved = defaultdict(list)
        for at, times in extended.items():
            moved[times, group_of[at]].append(at)
        for times, lower in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, upper = len(groups), above[lower]
            groups.append(moved[times, lower])
            for at in groups[new]:
                group_of[at] = new
            below.append(lower)
            above.append(upper)
            above[lower] = new
            below[upper] = new
        if own:
            done.append(own)
        current = below[current]
    return done[::-1], previous


def suffix_array(symbols: list[int]) -> list[int]:
    """Start of every suffix in sorted order.

    ``symbols`` must end with one that is smaller than all others. Within a group, order is that of
    what follows the common prefix, which is smaller and so already in place: going through
    the result from its start, the suffix before each one and its previous smaller ones
    take the next free places of their groups.
    """
    groups, previous = group_suffixes(symbols)
    free, group_of = [], [0] * len(symbols)
    total = 0
    for number, group in enumerate(groups):
        free.append(total)
        total += len(group)
        for at in group:
            group_of[at] = number
    order, placed = [-1] * len(symbols), [False] * len(symbols)
    if symbols:
        order[0], placed[-1] = len(symbols) - 1, True
    for rank in range(len(symbols)):
        at = order[rank] - 1
        while at >= 0 and not placed[at]:
            group = group_of[at]
            order[free[group]], placed[at] = at, True
            free[group] += 1
            at = previous[at]
    return order
