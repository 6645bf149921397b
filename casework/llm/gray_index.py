"""A hierarchical index over fingerprints in Gray-code order, searched by Hamming distance.

Neighbours in Gray order differ in few bits, so a run of them shares many. Each
node of the index keeps the bits that all fingerprints below it share and that no
node above it keeps already. A search adds up the differences on its way down and
leaves a whole subtree as soon as the sum passes the limit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Children of a node.
FANOUT = 8
#: Pairs of a fingerprint and a node that a search holds at a time, about.
_WIDTH = 1 << 21


class _Level(NamedTuple):
    shared: np.ndarray  # bits that the fingerprints below a node share
    pattern: np.ndarray  # their values
    first: np.ndarray  # a node's first child on the level below; one more entry closes the last node
    last_leaf: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _build(cells: np.ndarray, codes: np.ndarray) -> list[_Level]:
    """The levels from the leaves up to one root for each cell. Rows are in the order of cell and Gray rank."""
    n = len(codes)
    full = np.full(n, ~np.uint64(0))
    levels = [_Level(full, codes, np.arange(n + 1), np.arange(n))]
    ones, zeros, cell = codes, ~codes, cells
    while True:
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        if len(starts) == len(cell) and len(levels) > 1:
            return levels
        place = np.arange(len(cell)) - np.repeat(starts, np.diff(np.append(starts, len(cell))))
        first = np.flatnonzero(place % FANOUT == 0)
        ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)
        bounds = np.append(first, len(cell))
        levels.append(_Level(ones | zeros, ones, bounds, levels[-1].last_leaf[bounds[1:] - 1]))
        cell = cell[first]


def close_pairs(cells: np.ndarray, codes: np.ndarray, distance: int):
    """Yield arrays of row pairs of the same cell whose codes differ in at most ``distance`` bits, each pair once.

    Rows must be in the order of cell and Gray rank.
    """
    levels = _build(cells, codes)
    sizes = np.diff(np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells)))
    root_of = np.repeat(np.arange(len(sizes)), sizes)
    slices = np.cumsum(np.repeat(sizes, sizes)) // _WIDTH
    for rows in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(slices)) + 1):
        query, node = rows, root_of[rows]
        differing = np.zeros(len(rows), dtype=np.int64)
        known = np.zeros(len(rows), dtype=np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            level = levels[depth]
            new = level.shared[node] & ~known
            differing = differing + np.bitwise_count((codes[query] ^ level.pattern[node]) & new)
            keep = (differing <= distance) & (level.last_leaf[node] > query)
            query, node, differing, known = query[keep], node[keep], differing[keep], (known | new)[keep]
            if depth:
                begin, width = level.first[node], level.first[node + 1] - level.first[node]
                offset = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                query, differing, known = (np.repeat(x, width) for x in (query, differing, known))
                node = np.repeat(begin, width) + offset
        yield query, node


def smallest_linked(n: int, pairs) -> np.ndarray:
    """For each of ``n`` rows the smallest row that the pairs connect it to."""
    root = np.arange(n)
    for a, b in pairs:
        while not np.array_equal(root[a], root[b]):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root
