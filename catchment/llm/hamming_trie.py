"""Linking 64-bit values that differ in few bits, by walking binary tries against themselves. Runs inside a task.

Every node knows the bits on which all its leaves agree. The differing bits of two nodes only accumulate on the way
down, so a pair is pruned as soon as it exceeds the budget. A pair is also pruned once all its leaves are known to
be connected, so a crowd of near copies does not cost a visit per pair.
"""

import numpy as np

_PAIRS_PER_STEP = 1 << 16
# A group is reported as a tree of this fan-out: shallow, yet without a hub that a later join would trip over.
_BRANCHING_FACTOR = 16


def find_spanning_edges(
    tries: np.ndarray, values: np.ndarray, budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of values that connect exactly what the links within each trie connect; fewer than there are values.

    `tries` names the trie of each value, and two values are linked if they differ in at most `budget` bits.
    """
    order = np.lexsort((values, tries))
    forest = _TrieForest(tries[order], values[order])
    leader = forest.leaders(budget)
    members = np.argsort(leader, kind="stable")
    first = np.searchsorted(leader[members], leader[members])
    place = np.arange(len(members)) - first
    parents = members[first + (place - 1) // _BRANCHING_FACTOR]
    return forest.values[members[place > 0]], forest.values[parents[place > 0]]


class _TrieForest:
    """Path-compressed tries over sorted values. Node i is leaf i; node n + i forks between leaves i and i + 1."""

    def __init__(self, tries: np.ndarray, values: np.ndarray):
        count = len(values)
        self.values = values
        self.first, self.last, self.left, self.right = (
            np.arange(2 * count) % count for _ in range(4)
        )
        self.agreed = np.full(2 * count, ~np.uint64(0))
        gaps = np.flatnonzero(tries[:-1] == tries[1:])
        self.forks = count + gaps

        heights = _bit_lengths(values[gaps] ^ values[gaps + 1])
        starting_at = np.arange(count)
        ending_at = np.arange(count)
        for height in np.unique(heights):
            gap = gaps[heights == height]
            fork = count + gap
            left = ending_at[gap]
            right = starting_at[gap + 1]
            self.left[fork], self.right[fork] = left, right
            self.first[fork], self.last[fork] = self.first[left], self.last[right]
            self.agreed[fork] = (
                self.agreed[left]
                & self.agreed[right]
                & ~(values[gap] ^ values[gap + 1])
            )
            starting_at[self.first[left]] = ending_at[self.last[right]] = fork

    def leaders(self, budget: int) -> np.ndarray:
        """For every leaf, the first leaf that it is connected to."""
        leader = np.arange(len(self.values))
        stretch = leader.copy()
        bits = self.values[self.first]
        width = self.last - self.first
        pending = [(self.left[self.forks], self.right[self.forks])]
        while pending:
            a, b = pending.pop()
            if len(a) > _PAIRS_PER_STEP:
                pending += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            near = (
                np.bitwise_count((bits[a] ^ bits[b]) & self.agreed[a] & self.agreed[b])
                <= budget
            )
            a, b = a[near], b[near]
            settled = leader[self.first[a]] == leader[self.first[b]]
            for node in (a, b):
                settled &= stretch[self.first[node]] == stretch[self.last[node]]
            a, b = a[~settled], b[~settled]

            leaves = width[a] + width[b] == 0
            if leaves.any():
                leader = _union_sets(leader, a[leaves], b[leaves])
                # Neighbouring leaves with one leader form a stretch; a node within a stretch is connected.
                stretch = np.cumsum(np.diff(leader, prepend=0) != 0)
            if not leaves.all():
                a, b = a[~leaves], b[~leaves]
                wider = np.where(width[a] >= width[b], a, b)
                pending.append(
                    (
                        np.concatenate([self.left[wider], self.right[wider]]),
                        np.tile(a + b - wider, 2),
                    )
                )
        return leader


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return np.bitwise_count(values)


def _union_sets(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (apart := leader[a] != leader[b]).any():
        a, b = leader[a[apart]], leader[b[apart]]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(leader, jumped := leader[leader]):
            leader = jumped
    return leader
