"""Sorted suffixes of many small collections of texts, without comparing or renaming suffixes.

A suffix's Lyndon prefix ends where the next smaller suffix starts.  Suffixes
are grouped by it, in two passes over the groups of a collection:

1. From the highest group down.  Each member of a group extends the nearest
   earlier suffix of a lower group, to which its pointer leads, by the group's
   word.  Suffixes extended alike leave their group for one just above it.
   When a group's turn comes, its word is the whole Lyndon prefix.
2. From the lowest group up.  The members of a group follow the order of the
   suffixes behind their words, which are smaller and so have their places.

Collections do not depend on each other: each step takes one group of each.
"""

from __future__ import annotations

import numpy as np

#: Positions and groups; the collections of one call stay far below its range.
PLACE = np.int32


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of several ranges."""
    return np.arange(size.sum(), dtype=PLACE) + np.repeat((start - np.cumsum(size) + size).astype(PLACE), size)


def lyndon_groups(codes: np.ndarray, collection: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Groups of suffixes with the same Lyndon prefix.

    ``codes`` holds texts of codes above 0 with a 0 before and after each;
    texts of a collection lie together, and ``collection`` numbers it at each
    position.  Returns the group of each position, the members of the groups by
    step (highest groups first) and the lengths of the Lyndon prefixes.
    """
    n = len(codes)
    first_groups, group = np.unique(collection.astype(np.int64) << 16 | codes, return_inverse=True)
    group = group.astype(PLACE)
    made = len(first_groups)
    lowest = first_groups & 0xFFFF == 0
    alive, below, above, start = (np.zeros(made + n + 1, PLACE) for _ in range(4))
    alive[:made] = np.bincount(group, minlength=made)
    size = alive.copy()
    start[:made] = np.cumsum(size[:made]) - size[:made]
    below[:made], above[:made] = np.arange(made) - 1, np.arange(made) + 1
    top = np.flatnonzero(np.append(lowest[1:], made > 0))
    above[top] = made + n  # no group
    members = np.concatenate([np.argsort(group, kind="stable").astype(PLACE), np.empty(n, PLACE)])
    used = n
    before, length, done = np.arange(n, dtype=PLACE) - 1, np.ones(n, PLACE), np.zeros(n, bool)
    steps = []
    ends = np.zeros(made + n + 1, bool)
    ends[:made] = lowest
    now = top[~lowest[top]]
    while len(now):
        own = members[_ranges(start[now], size[now])]
        own = own[group[own] == np.repeat(now, size[now])]  # others were extended and left
        steps.append(own)
        done[own] = True
        parent = before[own]
        while (passed := done[parent]).any():
            parent[passed] = before[parent[passed]]
            before[own] = parent
        inner = codes[parent] > 0
        extended, at, copies = np.unique(parent[inner], return_index=True, return_counts=True)
        if len(extended):
            length[extended] += copies * length[own[inner][at]]
            order = np.lexsort((copies, group[extended]))
            extended, copies = extended[order], copies[order]
            old = group[extended]
            new_old = np.append(True, old[1:] != old[:-1])
            first = np.flatnonzero(new_old | np.append(True, copies[1:] != copies[:-1]))
            sizes = np.diff(first, append=len(old))
            source, opens = old[first], new_old[first]
            np.subtract.at(alive, source, sizes)
            fresh = ~(opens & (alive[source] == 0))  # a group that all have left goes on as its lowest successor
            name = source.copy()
            name[fresh] = np.arange(made, made + fresh.sum())
            made += int(fresh.sum())
            alive[name], size[name], start[name] = sizes, sizes, used + first
            members[used:used + len(old)] = extended
            used += len(old)
            group[extended] = np.repeat(name, sizes)
            # Put the new groups between their source and the group above it.
            added, origin = name[fresh], source[fresh]
            if len(added):
                lowest_added = np.append(True, origin[1:] != origin[:-1])
                highest_added = np.append(lowest_added[1:], True)
                upper = above[origin[highest_added]]
                below[added] = np.where(lowest_added, origin, np.append(0, added[:-1]))
                above[added] = np.append(added[1:], 0)
                above[added[highest_added]] = upper
                below[upper] = added[highest_added]
                above[origin[lowest_added]] = added[lowest_added]
        now = below[now]
        now = now[~ends[now]]
    return group, steps, length


def suffix_ranks(codes: np.ndarray, collection: np.ndarray) -> np.ndarray:
    """A number for each position; in a collection they ascend with the suffixes, as far as the next 0."""
    group, steps, length = lyndon_groups(codes, collection)
    rank, ranked = np.zeros(len(codes), PLACE), 1
    behind = np.arange(len(codes), dtype=PLACE) + length
    for own in reversed(steps):
        # A word may repeat: the suffix behind it is then in the same group, and smaller.
        end = behind[own]
        while (same := group[end] == group[own]).any():
            end[same] = behind[end[same]]
            behind[own] = end
        order = np.lexsort((rank[end], (end - own) // length[own], group[own]))
        rank[own[order]] = np.arange(ranked, ranked + len(own))
        ranked += len(own)
    return rank
