"""A hierarchical index over 64-bit fingerprints sorted by Gray rank.

Neighbours in Gray order differ in few bits, so a run of them shares most of
its bits. Each node holds the bits that all fingerprints below it share (a
mask and their pattern). A child shares at least its parent's bits, so a search
adds up the differences in the newly shared bits only, level by level, and
drops a whole group once the sum passes the radius.
"""

from __future__ import annotations

import numpy as np

ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected binary Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Built from leaves in Gray order.

    A leaf is one fingerprint, or a group given by the AND and the OR of its
    fingerprints; the bits in which these two agree are the bits it shares.
    """

    def __init__(self, all_and: np.ndarray, any_or: np.ndarray | None = None, fanout: int = 16):
        low = np.asarray(all_and, np.uint64)
        high = low if any_or is None else np.asarray(any_or, np.uint64)
        self.fanout = fanout
        masks = [(low, ~(low ^ high))]
        while len(low) > fanout:
            starts = np.arange(0, len(low), fanout)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            masks.append((low, ~(low ^ high)))
        #: From the top down: (pattern, bits not yet compared further up).
        self.levels = []
        above = None
        for pattern, shared in reversed(masks):
            fresh = shared if above is None else shared & ~np.repeat(above, fanout)[:len(shared)]
            self.levels.append((pattern, fresh))
            above = shared

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, leaf position) whose shared bits differ in at most ``radius`` places."""
        pattern, fresh = self.levels[0]
        query = np.repeat(np.arange(len(queries)), len(pattern))
        node = np.tile(np.arange(len(pattern)), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for depth, (pattern, fresh) in enumerate(self.levels):
            if depth:
                query, apart = np.repeat(query, self.fanout), np.repeat(apart, self.fanout)
                node = (node[:, None] * self.fanout + np.arange(self.fanout)).ravel()
                real = node < len(pattern)
                query, node, apart = query[real], node[real], apart[real]
            apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & fresh[node])
            near = apart <= radius
            query, node, apart = query[near], node[near], apart[near]
        return query, node


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links a-b to one per node, to the smallest node it is connected to through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        after = label.copy()
        for side in (left, right):
            np.minimum.at(after, side, low)
            np.minimum.at(after, label[side], low)
        after = after[after]
        if np.array_equal(after, label):
            break
        label = after
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]
