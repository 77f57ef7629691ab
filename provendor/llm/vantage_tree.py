"""Vantage-point trees over distinct 64-bit fingerprints under Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class VantagePointTree:
    """A tree whose nodes split points into those within a radius of a vantage point (inner) and the rest (outer).

    Every fingerprint maps to exactly one home leaf, whether or not it was used to build the tree.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.members: dict[int, np.ndarray] = {}
        self._splits: dict[int, tuple[np.uint64, int, int]] = {}
        rng = np.random.default_rng(0)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) <= leaf_size:
                self.members[node] = indices
                continue
            vantage = points[indices[rng.integers(len(indices))]]
            distances = np.bitwise_count(points[indices] ^ vantage)
            # Choose the radius that gives the most balanced split. It is always below the maximum distance.
            radius = int(
                np.abs(
                    np.cumsum(np.bincount(distances))[:-1] - len(indices) / 2
                ).argmin()
            )
            inner_child = 2 * len(self._splits) + 1
            self._splits[node] = vantage, radius, inner_child
            stack += [
                (inner_child, indices[distances <= radius]),
                (inner_child + 1, indices[distances > radius]),
            ]

    def route(
        self, points: np.ndarray, reach: int, at_home: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf with the indices of the ``points`` assigned to it and of those that only probe it.

        By the triangle inequality, a point has neighbours within ``reach`` across a boundary only if its distance to
        the vantage point is within ``reach`` of the radius. All other branches are pruned. With ``at_home``, points are
        assigned to their home leaves and only those on the outer side of a boundary probe across it, so each pair of
        neighbours is compared exactly once. Otherwise, all points are probes.
        """
        all_indices = np.arange(len(points))
        empty = np.arange(0)
        stack = [(0, all_indices, empty) if at_home else (0, empty, all_indices)]
        while stack:
            node, assigned, probes = stack.pop()
            if not len(assigned) + len(probes):
                continue
            if node in self.members:
                yield node, assigned, probes
                continue
            vantage, radius, inner_child = self._splits[node]
            assigned_dist, probe_dist = (
                np.bitwise_count(points[indices] ^ vantage)
                for indices in (assigned, probes)
            )
            new_probes = assigned[
                (assigned_dist > radius) & (assigned_dist <= radius + reach)
            ]
            inner_probes = np.concatenate(
                [new_probes, probes[probe_dist <= radius + reach]]
            )
            stack.append((inner_child, assigned[assigned_dist <= radius], inner_probes))
            stack.append(
                (
                    inner_child + 1,
                    assigned[assigned_dist > radius],
                    probes[probe_dist + reach > radius],
                )
            )
