"""A BK-tree over 64-bit fingerprints under Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class BkTree:
    """Children hang on edges that carry their integer distance to the parent.

    Fingerprints within ``radius`` of a query can only lie behind edges within
    ``radius`` of the query's distance to the parent. Queries go down the tree
    together: a node sees those that its edge lets through.
    """

    def __init__(self, fingerprints: np.ndarray):
        """``fingerprints``: distinct unsigned 64-bit numbers."""
        self.fingerprints = fingerprints
        self.children: list[list[tuple[int, int]]] = [[] for _ in range(len(fingerprints))]
        waiting = [np.arange(len(fingerprints))] if len(fingerprints) else []
        while waiting:
            members = waiting.pop()
            node, rest = int(members[0]), members[1:]
            if not len(rest):
                continue
            distance = np.bitwise_count(fingerprints[rest] ^ fingerprints[node])
            order = np.argsort(distance, kind="stable")
            rest, distance = rest[order], distance[order]
            for group in np.split(rest, np.flatnonzero(np.diff(distance)) + 1):
                child = int(group[0])
                edge = int(np.bitwise_count(fingerprints[child] ^ fingerprints[node]))
                self.children[node].append((edge, child))
                waiting.append(group)

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each node with the positions of all queries within ``radius`` of it, where there are any."""
        waiting = [(0, np.arange(len(queries)))] if len(self.fingerprints) else []
        while waiting:
            node, asked = waiting.pop()
            distance = np.bitwise_count(queries[asked] ^ self.fingerprints[node]).astype(np.int64)
            near = asked[distance <= radius]
            if len(near):
                yield node, near
            for edge, child in self.children[node]:
                passed = asked[np.abs(distance - edge) <= radius]
                if len(passed):
                    waiting.append((child, passed))
