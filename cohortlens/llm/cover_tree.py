"""All pairs of vectors with a cosine above a limit, by a dual walk over cover trees.

A cover tree keeps nested levels of centres.  On each level every vector lies
within an angle of its centre, and the angle halves from level to level.  Two
nodes whose centres are further apart than their radii allow hold no similar
pair; two that are close enough hold only similar pairs, which are counted at
once instead of listed.  What remains is decided one level below, at the end by
the vectors themselves.

A tree is stored as its vectors in depth-first order, each with the first level
on which it is a centre.  A node then is a stretch of vectors behind its centre.
"""

from __future__ import annotations

import numpy as np

#: Slack, in cosine or radians, for the rounding of 32-bit products; closer cases go down to the vectors.
SLACK = 1e-4
#: Levels whose angles halve; below them every vector is a node of its own.
LEVELS = 6
#: Vectors compared in one product of matrices.
BLOCK = 2048


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cover(vectors: np.ndarray, angle: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres, the first vector among them, such that every vector is within ``angle`` of one.

    Returns the rows of the centres and for each vector the number of its nearest centre.
    """
    small, least = vectors.astype(np.float32), np.float32(np.cos(angle))
    centres, kept = np.empty_like(small), 0
    rows, nearest = [], np.zeros(len(small), np.int64)
    for start in range(0, len(small), BLOCK):
        block = small[start:start + BLOCK]
        best, own = np.full(len(block), -2, np.float32), np.zeros(len(block), np.int64)
        for low in range(0, kept, BLOCK):
            cosines = block @ centres[low:min(low + BLOCK, kept)].T
            at = cosines.argmax(axis=1)
            top = cosines[np.arange(len(block)), at]
            own, best = np.where(top > best, at + low, own), np.maximum(best, top)
        open_rows = np.flatnonzero(best < least)
        cosines = block[open_rows] @ block[open_rows].T
        best = best[open_rows]
        for at, row in enumerate(open_rows):
            if best[at] < least:  # nothing covers it yet: a new centre
                closer = cosines[at] > best
                closer[at] = True
                own[open_rows[closer]], best[closer] = kept, cosines[at][closer]
                best[at] = 2
                centres[kept], kept = block[row], kept + 1
                rows.append(start + row)
        nearest[start:start + BLOCK] = own
    return np.array(rows, np.int64), nearest


def build(vectors: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The depth-first order of unit vectors and, in that order, their first levels as a centre."""
    limit = np.arccos(least_cosine)
    widest = min(limit, (np.pi - limit) / 2 - SLACK)  # beyond that the bounds of two nodes would exceed half a circle
    order, first_level = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

    def place(rows: np.ndarray, level: int, first: int) -> None:
        """Adds the vectors below a centre, ``rows[0]``, that is one from level ``first`` on."""
        if level == LEVELS or level and len(rows) <= 2:
            order.append(rows)
            first_level.append(np.append(first, np.full(len(rows) - 1, LEVELS)))
            return
        centres, nearest = cover(vectors[rows], widest / 2 ** level)
        by_centre = np.split(np.argsort(nearest, kind="stable"), np.cumsum(np.bincount(nearest))[:-1])
        for number, (centre, members) in enumerate(zip(centres, by_centre)):
            place(rows[np.append(centre, members[members != centre])], level + 1, level if number else first)

    if len(vectors):
        place(np.arange(len(vectors)), 0, 0)
    return np.concatenate(order), np.concatenate(first_level)


class CoverTree:
    """Unit vectors in depth-first order with the bounds of their nodes on every level."""

    def __init__(self, vectors: np.ndarray, first_level: np.ndarray):
        self.vectors, self.small = vectors, vectors.astype(np.float32)
        self.starts, self.ends, self.radii, self.below = [], [], [], []
        for level in range(LEVELS + 1):
            starts = np.flatnonzero(first_level <= level)
            ends = np.append(starts[1:], len(vectors))
            if level < LEVELS:
                centre = np.repeat(starts, ends - starts)
                cosines = np.einsum("ij,ij->i", vectors, vectors[centre])
                radii = np.arccos(np.clip(np.minimum.reduceat(cosines, starts), -1, 1))
                radii[ends - starts == 1] = 0
            else:
                radii = np.zeros(len(starts))
            self.starts.append(starts)
            self.ends.append(ends)
            self.radii.append(radii)
        for level in range(LEVELS):
            self.below.append(np.append(np.searchsorted(self.starts[level + 1], self.starts[level]),
                                        len(self.starts[level + 1])))

    def children(self, level: int, node: int) -> np.ndarray:
        return np.arange(self.below[level][node], self.below[level][node + 1])


class Links:
    """Counts of similar vectors, and which are connected, while two trees are walked."""

    def __init__(self, size: int):
        self.change = np.zeros(size + 1, np.int64)
        self.single = np.zeros(size, np.int64)
        self.root = np.arange(size)

    def stretch(self, start: int, end: int, more: int) -> None:
        self.change[start] += more
        self.change[end] -= more

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Joins the groups of ``a[i]`` and ``b[i]`` under their smallest member."""
        while len(a):
            a, b = self.find(a), self.find(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))

    def find(self, rows: np.ndarray) -> np.ndarray:
        above = self.root[rows]
        while not np.array_equal(above, next_above := self.root[above]):
            above = next_above
        self.root[rows] = above
        return above

    def counts(self) -> np.ndarray:
        return self.single + np.cumsum(self.change[:-1])


def similar_pairs(one: CoverTree, other: CoverTree | None, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of one or both trees how many similar ones it has, and the smallest row it is connected with.

    With one tree all pairs inside it count, with two only those between them;
    rows of the second tree are numbered after those of the first.
    """
    angle, inside = np.arccos(least_cosine), other is None
    right, shift = (one, 0) if inside else (other, len(one.vectors))
    links = Links(len(one.vectors) + (0 if inside else len(other.vectors)))
    exact = lambda a, b: np.einsum("ij,ij->i", one.vectors[a], right.vectors[b])

    def connect_stretch(start: int, end: int) -> None:
        links.connect(np.full(end - start - 1, start), np.arange(start + 1, end))

    def walk(level: int, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        """Compares nodes ``a`` with nodes ``b``; ``same``: these are the same nodes, so each pair counts once."""
        starts, ends, radii = one.starts[level], one.ends[level], one.radii[level]
        starts_b, ends_b, radii_b = right.starts[level], right.ends[level], right.radii[level]
        for low in range(0, len(a), BLOCK):
            rows = a[low:low + BLOCK]
            reach = radii[rows] + angle + SLACK
            left = np.column_stack([one.small[starts[rows]], -np.cos(reach), np.sin(reach)]).astype(np.float32)
            for low_b in range(low if same else 0, len(b), BLOCK):
                columns = b[low_b:low_b + BLOCK]
                # The two added columns subtract the cosine of the largest angle at which the nodes can hold a pair.
                near = (left @ np.column_stack([right.small[starts_b[columns]], np.cos(radii_b[columns]),
                                                np.sin(radii_b[columns])]).astype(np.float32).T) > -SLACK
                i, j = np.nonzero(near)
                i, j = rows[i], columns[j]
                if same and low == low_b:
                    i, j = i[i < j], j[i < j]
                decide(level, i, j)
        if same:
            for node in a[ends[a] - starts[a] > 1]:
                start, end = int(starts[node]), int(ends[node])
                if 2 * radii[node] <= angle - SLACK:
                    links.stretch(start, end, end - start - 1)
                    connect_stretch(start, end)
                else:
                    below = one.children(level, node)
                    walk(level + 1, below, below, True)

    def decide(level: int, a: np.ndarray, b: np.ndarray) -> None:
        starts, ends = one.starts[level][a], one.ends[level][a]
        starts_b, ends_b = right.starts[level][b], right.ends[level][b]
        cosines = exact(starts, starts_b)
        alone = (ends - starts == 1) & (ends_b - starts_b == 1)
        linked = alone & (cosines >= least_cosine)
        np.add.at(links.single, starts[linked], 1)
        np.add.at(links.single, starts_b[linked] + shift, 1)
        links.connect(starts[linked], starts_b[linked] + shift)
        apart = np.arccos(np.clip(cosines, -1, 1))
        radii = one.radii[level][a] + right.radii[level][b]
        for at in np.flatnonzero(~alone & (apart - radii <= angle + SLACK)):
            start, end, start_b, end_b = int(starts[at]), int(ends[at]), int(starts_b[at]), int(ends_b[at])
            if apart[at] + radii[at] <= angle - SLACK:
                links.stretch(start, end, end_b - start_b)
                links.stretch(start_b + shift, end_b + shift, end - start)
                links.connect(np.full(end_b - start_b, start), np.arange(start_b, end_b) + shift)
                links.connect(np.arange(start, end), np.full(end - start, start_b + shift))
            else:
                walk(level + 1, one.children(level, a[at]), right.children(level, b[at]), False)

    if len(one.vectors) and len(right.vectors):
        top, top_b = np.arange(len(one.starts[0])), np.arange(len(right.starts[0]))
        walk(0, top, top_b, inside)
    return links.counts(), links.find(np.arange(len(links.root)))
