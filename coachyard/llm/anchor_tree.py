"""Metric trees over integer points, built middle-out from an anchors hierarchy.

A set of n points gets about sqrt(n) anchors. Each new anchor is the point farthest from its current
anchor, and points closer to the new anchor are reassigned to it. The anchors' balls are merged
bottom-up, always choosing the pair with the smallest enclosing ball, and each anchor's points are
split recursively in the same way. Every ball caches the count and sum of its points.

To find the nearest codebook entry for every point, the search passes a candidate list down the
tree. Each ball prunes the candidates that cannot be nearest to any of its points. Once a single
candidate remains, the whole ball is assigned to it and the cached sums are used instead of the
individual points. (Moore, "The anchors hierarchy", 2000.)
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from coachyard.llm.arrays import lengths_to_offsets, offsets_to_run_ids, run_offsets

LEAF_SIZE = 16
# Relative tolerance for pruning candidates, since bounds are computed in floating point.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Forest:
    """One ball tree per part (subvector position) of a set of vectors.

    Nodes 0 to n_parts - 1 are the roots. ``points`` and ``leaves`` (each point's leaf node) have
    one row per part. ``children`` holds each node's two children, both -1 for a leaf. Each ball is
    centred on the mean of its points.
    """

    points: np.ndarray
    leaves: np.ndarray
    children: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf_size: int = LEAF_SIZE) -> Forest:
        """Build a forest from a (parts, vectors, components) array with at least one vector."""
        n_parts, n_vectors, width = points.shape
        flat_points = points.reshape(-1, width).astype(np.int64)
        nodes = _ForestNodes(2 * len(flat_points), width)
        leaves = np.arange(n_parts).repeat(n_vectors)
        nodes.add_balls(flat_points, leaves)
        while len(to_split := np.flatnonzero(nodes.is_divisible(leaves, leaf_size))):
            to_split = to_split[np.argsort(leaves[to_split], kind="stable")]
            offsets = run_offsets(leaves[to_split])
            parents = leaves[to_split[offsets[:-1]]]
            anchors = _assign_anchors(flat_points[to_split].astype(float), offsets)
            anchor_counts = np.maximum.reduceat(anchors, offsets[:-1]) + 1
            first_node_ids = nodes.size + lengths_to_offsets(anchor_counts)[:-1]
            leaves[to_split] = first_node_ids[offsets_to_run_ids(offsets)] + anchors
            nodes.add_balls(flat_points[to_split], leaves[to_split])
            for count in np.unique(anchor_counts):
                mask = anchor_counts == count
                nodes.merge_upwards(
                    first_node_ids[mask, None] + np.arange(count), parents[mask]
                )
        node_arrays = (
            a[: nodes.size]
            for a in (nodes.children, nodes.counts, nodes.sums, nodes.radii)
        )
        return cls(
            points, leaves.reshape(n_parts, n_vectors).astype(np.int32), *node_arrays
        )

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points nearest to each entry of each part's codebook."""
        n_parts, n_entries, width = entries.shape
        nodes, part_ids, candidates = self.descend(entries)
        resolved = candidates.sum(axis=1) == 1
        point_ids, nearest = self._measure(
            entries, nodes[~resolved], candidates[~resolved]
        )
        entry_ids = np.concatenate(
            [
                part_ids[resolved] * n_entries + candidates[resolved].argmax(axis=1),
                point_ids // self.points.shape[1] * n_entries + nearest,
            ]
        )
        counts = np.zeros(n_parts * n_entries, np.int64)
        sums = np.zeros((n_parts * n_entries, width), np.int64)
        np.add.at(
            counts,
            entry_ids,
            np.concatenate([self.counts[nodes[resolved]], np.ones_like(point_ids)]),
        )
        leaf_points = self.points.reshape(-1, width)[point_ids]
        np.add.at(
            sums, entry_ids, np.concatenate([self.sums[nodes[resolved]], leaf_points])
        )
        return counts.reshape(n_parts, n_entries), sums.reshape(entries.shape)

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """Return the nearest entry by squared distance for each part and vector.

        Ties go to the lowest entry index.
        """
        nodes, _, candidates = self.descend(entries)
        resolved = candidates.sum(axis=1) == 1
        point_ids, point_entries = self._measure(
            entries, nodes[~resolved], candidates[~resolved]
        )
        node_entries = np.zeros(len(self.counts), np.int64)
        nodes = nodes[resolved]
        node_entries[nodes] = candidates[resolved].argmax(axis=1)
        while len(nodes := nodes[self.children[nodes, 0] >= 0]):
            node_entries[self.children[nodes]] = node_entries[nodes, None]
            nodes = self.children[nodes].ravel()
        nearest = node_entries[self.leaves]
        nearest.flat[point_ids] = point_entries
        return nearest

    def descend(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune candidates top-down, stopping at leaves and at nodes with a single candidate.

        Returns those nodes, their part indices and their candidate masks.
        """
        nodes = part_ids = np.arange(len(entries))
        candidates = np.ones(entries.shape[:2], bool)
        results = []
        while len(nodes):
            centres = self.sums[nodes] / self.counts[nodes, None]
            ball, entry = np.nonzero(candidates)
            distances = np.full(candidates.shape, np.inf)
            distances[ball, entry] = np.sqrt(
                _squared_norms(centres[ball] - entries[part_ids[ball], entry])
            )
            upper_bound = distances.min(axis=1) + 2 * self.radii[nodes]
            upper_bound += _TOLERANCE * (upper_bound + np.abs(centres).sum(axis=1))
            candidates = distances <= upper_bound[:, None]
            done = (candidates.sum(axis=1) == 1) | (self.children[nodes, 0] < 0)
            results.append((nodes[done], part_ids[done], candidates[done]))
            nodes = self.children[nodes[~done]].ravel()
            part_ids = part_ids[~done].repeat(2)
            candidates = candidates[~done].repeat(2, axis=0)
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))

    def _measure(
        self, entries: np.ndarray, leaves: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the point ids in these leaves and their nearest candidates by exact distance."""
        leaf_positions = np.full(len(self.counts), -1)
        leaf_positions[leaves] = np.arange(len(leaves))
        leaf_positions = leaf_positions[self.leaves.ravel()]
        point_ids = np.flatnonzero(leaf_positions >= 0)
        points = self.points.reshape(len(leaf_positions), -1)[point_ids]
        part_ids = point_ids // self.points.shape[1]
        nearest = np.zeros_like(point_ids)
        min_distances = np.full(len(point_ids), np.iinfo(np.int64).max)
        for entry, is_candidate in enumerate(candidates.T):
            to_check = np.flatnonzero(is_candidate[leaf_positions[point_ids]])
            distances = _squared_norms(
                points.take(to_check, axis=0)
                - entries[:, entry].take(part_ids[to_check], axis=0)
            )
            is_closer = distances < min_distances[to_check]
            nearest[to_check[is_closer]], min_distances[to_check[is_closer]] = (
                entry,
                distances[is_closer],
            )
        return point_ids, nearest


class _ForestNodes:
    """Mutable node storage used while building a forest."""

    def __init__(self, capacity: int, width: int):
        self.size = 0
        self.children = np.full((capacity, 2), -1, np.int32)
        self.counts = np.zeros(capacity, np.int64)
        self.sums = np.zeros((capacity, width), np.int64)
        self.radii = np.zeros(capacity)

    def is_divisible(self, nodes: np.ndarray, leaf_size: int) -> np.ndarray:
        return (self.counts[nodes] > leaf_size) & (self.radii[nodes] > 0)

    def add_balls(self, points: np.ndarray, nodes: np.ndarray) -> None:
        """Create the nodes these points belong to. Their ids must follow the last existing id."""
        order = np.argsort(nodes, kind="stable")
        points, nodes = points[order], nodes[order]
        offsets = run_offsets(nodes)
        new_ids = self._take(len(offsets) - 1)
        self.counts[new_ids], self.sums[new_ids] = np.diff(offsets), np.add.reduceat(
            points, offsets[:-1]
        )
        squared_distances = _squared_norms(
            points - self._centres(new_ids).repeat(np.diff(offsets), axis=0)
        )
        self.radii[new_ids] = np.sqrt(
            np.maximum.reduceat(squared_distances, offsets[:-1])
        )

    def merge_upwards(self, balls: np.ndarray, parents: np.ndarray) -> None:
        """Merge each row of balls into its parent's two children, smallest enclosing ball first."""
        rows = np.arange(len(parents))
        diameters = np.stack(
            [self._enclosing(balls[:, [n]], balls) for n in range(balls.shape[1])],
            axis=1,
        )
        diameters[:, *np.diag_indices(balls.shape[1])] = np.inf
        for n_remaining in range(balls.shape[1], 1, -1):
            left, right = np.divmod(
                diameters.reshape(len(rows), -1).argmin(axis=1), balls.shape[1]
            )
            pairs = np.stack([balls[rows, left], balls[rows, right]], axis=1)
            if n_remaining == 2:
                self.children[parents] = pairs
                return
            balls[rows, left] = self._add_parents(pairs)
            excluded = np.isinf(diameters[rows, left])
            new_diameters = np.where(
                excluded, np.inf, self._enclosing(balls[rows, left, None], balls)
            )
            diameters[rows, left] = diameters[rows, :, left] = new_diameters
            diameters[rows, right] = diameters[rows, :, right] = np.inf

    def _add_parents(self, pairs: np.ndarray) -> np.ndarray:
        new_ids = self._take(len(pairs))
        self.children[new_ids] = pairs
        self.counts[new_ids], self.sums[new_ids] = self.counts[pairs].sum(1), self.sums[
            pairs
        ].sum(1)
        self.radii[new_ids] = (
            self._apart(new_ids[:, None], pairs) + self.radii[pairs]
        ).max(axis=1)
        return new_ids

    def _enclosing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the diameter of the smallest ball enclosing each pair of balls."""
        radii = self.radii[left], self.radii[right]
        return np.maximum(
            self._apart(left, right) + np.add(*radii), 2 * np.maximum(*radii)
        )

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sqrt(_squared_norms(self._centres(left) - self._centres(right)))

    def _centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.sums[nodes] / self.counts[nodes][..., None]

    def _take(self, count: int) -> np.ndarray:
        self.size += count
        return np.arange(self.size - count, self.size)


def _assign_anchors(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each point's 0-based anchor index within its run.

    Every run must contain at least two distinct points.
    """
    run_ids = offsets_to_run_ids(offsets)
    starts = offsets[:-1]
    n_anchors = np.maximum(2, np.sqrt(np.diff(offsets)).astype(int))
    pivots = np.zeros((len(starts), n_anchors.max(), points.shape[1]))
    pivots[:, 0] = points[starts]
    anchors = np.zeros(len(points), np.int64)
    anchor_distances = _squared_norms(points - pivots[run_ids, 0])
    for new_anchor in range(1, n_anchors.max()):
        max_distances = np.maximum.reduceat(anchor_distances, starts)
        farthest = np.flatnonzero(anchor_distances == max_distances[run_ids])
        pivots[run_ids[farthest], new_anchor] = points[farthest]
        # By the triangle inequality, a point keeps its anchor if it lies within half the distance
        # from that anchor to the new one.
        thresholds = (
            _squared_norms(pivots[:, :new_anchor] - pivots[:, [new_anchor]]) / 4
        )
        thresholds[new_anchor >= n_anchors] = np.inf
        to_check = np.flatnonzero(
            anchor_distances > thresholds.take(run_ids * new_anchor + anchors)
        )
        distances = _squared_norms(
            points.take(to_check, axis=0)
            - pivots[:, new_anchor].take(run_ids[to_check], axis=0)
        )
        is_closer = distances < anchor_distances[to_check]
        anchors[to_check[is_closer]], anchor_distances[to_check[is_closer]] = (
            new_anchor,
            distances[is_closer],
        )
    return anchors


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
