"""Histogram-based split finding for regression trees."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from wakeline.models.trees import MAX_BINS, split_gain

ROOT = 1
# Sentinel thresholds: no bin exceeds them, so traversal stops at these nodes.
LEAF, UNDECIDED = MAX_BINS, MAX_BINS + 1
# Minimum rows per node at which evaluating every split column-wise is faster than row-wise traversal.
ROWS_PER_COMPARED_NODE = 64
# Each 64-bit accumulator packs the row count into this many low bits and the sum of 32-bit residuals into the rest.
COUNT_BITS = 16
MAX_COUNT = 2**COUNT_BITS - 1


class Nodes(NamedTuple):
    """Tree nodes sorted by ID, with the residual sum (`total`) and count (`size`) of their training rows.

    At node n, a row goes to child 2n + 1 if its bin for `feature` exceeds the threshold `cut`, and to 2n otherwise.
    """

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    total: np.ndarray
    size: np.ndarray

    @classmethod
    def merged(cls, parts: Iterable[Self]) -> Self:
        """Merge partial trees and deduplicate by node ID, preferring decided nodes over `UNDECIDED` ones."""
        nodes = cls(*map(np.concatenate, zip(*parts)))
        order = np.lexsort((nodes.cut, nodes.node))
        unique_idx = order[np.diff(nodes.node[order], prepend=0) > 0]
        return cls(*(values[unique_idx] for values in nodes))

    @property
    def left(self) -> np.ndarray:
        """The array index of each node's left child, or its own index if it has no children."""
        return np.searchsorted(self.node, self.node << (self.cut < LEAF))

    @property
    def depth(self) -> int:
        return int(self.node[-1]).bit_length() - 1

    def gains(self, num_features: int) -> np.ndarray:
        """Return the total split gain (reduction in squared error) per feature."""
        split_idx = np.flatnonzero(self.cut < LEAF)
        left_idx = self.left[split_idx]
        gains = split_gain(
            self.total[left_idx],
            self.size[left_idx],
            self.total[split_idx],
            self.size[split_idx],
        )
        return np.bincount(self.feature[split_idx], gains, num_features)

    def places(self, bins: np.ndarray) -> np.ndarray:
        """Return the array index of each row's terminal node. `bins` has shape (features, rows)."""
        return self.labels(bins, np.arange(len(self.node))).astype(int, copy=False)

    def labels(self, bins: np.ndarray, node_labels: np.ndarray) -> np.ndarray:
        """Return the label of each row's terminal node, possibly as `uint8`. Labels are zero-based."""
        if (
            1
            < len(self.node)
            <= min(np.iinfo(np.uint8).max, bins.shape[1] // ROWS_PER_COMPARED_NODE)
        ):
            return self._labels_by_columns(bins, node_labels.astype(np.uint8))
        row_idx = np.arange(bins.shape[1])
        left = self.left
        offsets = self.feature * len(row_idx)
        node_idx = np.zeros_like(row_idx)
        for _ in range(self.depth):
            node_idx = left.take(node_idx) + (
                bins.take(offsets.take(node_idx) + row_idx) > self.cut.take(node_idx)
            )
        return node_labels.take(node_idx)

    def _labels_by_columns(
        self, bins: np.ndarray, node_labels: np.ndarray
    ) -> np.ndarray:
        """Evaluate each subtree on all rows, bottom-up. The `uint8` label differences may wrap around."""
        labels = list(node_labels)
        splits = np.flatnonzero(self.cut < LEAF)[::-1]
        features, thresholds, left_children = (
            values[splits].tolist() for values in (self.feature, self.cut, self.left)
        )
        for node_idx, feature, threshold, left in zip(
            splits.tolist(), features, thresholds, left_children
        ):
            subtree_labels = (bins[feature] > threshold).view(np.uint8)
            subtree_labels *= np.subtract(labels[left + 1], labels[left])
            subtree_labels += labels[left]
            labels[node_idx], labels[left], labels[left + 1] = (
                subtree_labels,
                None,
                None,
            )
        return labels[0]


class SplitRule(NamedTuple):
    """Split criteria: candidate `features`, `bins` per feature, and limits on depth, leaf size and gain.

    Each node excludes `skipped` randomly chosen features, seeded by `draw` and the node ID.
    """

    features: np.ndarray
    bins: int
    max_depth: int
    leaf_size: int
    min_gain: float
    min_gain_per_row: float = 0.0
    skipped: int = 0
    draw: int = 0

    def is_open(self, nodes: Nodes) -> np.ndarray:
        return (
            (nodes.cut == UNDECIDED)
            & (nodes.node < 2**self.max_depth)
            & (nodes.size >= 2 * self.leaf_size)
        )

    def histograms(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        node_idx: np.ndarray,
        num_nodes: int,
    ) -> np.ndarray:
        """Compute each node's residual sums and row counts by feature and bin. `bins` must hold only `features`."""
        histograms = np.zeros((num_nodes, 2, len(bins), self.bins), np.int64)
        for batch in (
            slice(start, start + MAX_COUNT)
            for start in range(0, len(residuals), MAX_COUNT)
        ):
            offsets = node_idx[batch].astype(int) * self.bins
            packed = (residuals[batch].astype(np.int64) << COUNT_BITS) + 1
            sums = np.zeros((len(bins), num_nodes, self.bins), np.int64)
            num_paired = (
                len(bins) // 2 * 2
                if num_nodes == 1 and len(packed) >= self.bins**2
                else 0
            )
            # Accumulate two features per pass in a joint histogram, whose marginals are the per-feature histograms.
            for i in range(0, num_paired, 2):
                joint = np.zeros((self.bins, self.bins), np.int64)
                pairs = bins[i : i + 2, batch].astype(np.uint16)
                np.add.at(
                    joint.ravel(), (pairs[0] * self.bins + pairs[1]).astype(int), packed
                )
                sums[i], sums[i + 1] = joint.sum(axis=1), joint.sum(axis=0)
            for cells, values in zip(sums[num_paired:], bins[num_paired:]):
                np.add.at(
                    cells.ravel(),
                    (
                        offsets + values[batch]
                        if num_nodes > 1
                        else values[batch].astype(int)
                    ),
                    packed,
                )
            histograms[:, 0] += sums.swapaxes(0, 1) >> COUNT_BITS
            histograms[:, 1] += sums.swapaxes(0, 1) & MAX_COUNT
        return histograms

    def split(
        self, node_ids: np.ndarray, histograms: np.ndarray
    ) -> tuple[Nodes, Nodes]:
        """Choose splits and return the decided nodes and their children. Ties go to the first feature and threshold."""
        left_sums = (
            histograms.cumsum(axis=3)
            .reshape(len(node_ids), 2, -1)
            .swapaxes(0, 1)
            .astype(float)
        )
        totals = left_sums[:, :, -1:]
        node_idx = np.arange(len(node_ids))
        with np.errstate(invalid="ignore", divide="ignore"):
            is_allowed = (
                np.minimum(left_sums[1], totals[1] - left_sums[1]) >= self.leaf_size
            )
            gains = np.where(is_allowed, split_gain(*left_sums, *totals), -np.inf)
        if self.skipped:
            gains[self._is_skipped(node_ids).repeat(self.bins, axis=1)] = -np.inf
        best = gains.argmax(axis=1)
        best_gain = gains[node_idx, best]
        required_gain = self.min_gain_per_row * totals[1, :, 0]
        is_split = (
            (best_gain > self.min_gain)
            & (best_gain >= required_gain)
            & (node_ids < 2**self.max_depth)
        )
        thresholds = np.where(is_split, best % self.bins, LEAF)
        decided = Nodes(
            node_ids, self.features[best // self.bins], thresholds, *totals[:, :, 0]
        )

        child_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
        left = left_sums[:, node_idx, best][:, is_split]
        child_stats = np.stack([left, totals[:, is_split, 0] - left], axis=2).reshape(
            2, -1
        )
        return decided, Nodes(
            child_ids,
            np.zeros_like(child_ids),
            np.full_like(child_ids, UNDECIDED),
            *child_stats
        )

    def _is_skipped(self, node_ids: np.ndarray) -> np.ndarray:
        rngs = (
            np.random.default_rng([self.draw, node_id]) for node_id in node_ids.tolist()
        )
        return np.array(
            [rng.permutation(len(self.features)) < self.skipped for rng in rngs]
        )

    def subtree(self, root_id: int, bins: np.ndarray, residuals: np.ndarray) -> Nodes:
        """Grow the subtree rooted at `root_id`, given all of that node's training rows."""
        node_ids = np.array([root_id])
        parts = []
        local_rule = self._replace(features=np.arange(len(self.features)))
        histograms = self.histograms(bins, residuals, np.zeros(len(residuals), int), 1)
        while True:
            decided, children = local_rule.split(node_ids, histograms)
            parts += [decided, children]
            tree = Nodes.merged(parts)
            node_ids = children.node
            if not len(node_ids) or node_ids[0] >= 2**self.max_depth:
                return tree._replace(feature=self.features[tree.feature])
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            smaller = np.arange(0, len(node_ids), 2) + (
                children.size[1::2] < children.size[::2]
            )
            pair_by_node = np.full(len(tree.node), -1)
            pair_by_node[smaller - len(node_ids)] = np.arange(len(smaller))
            pairs = pair_by_node.take(tree.places(bins))
            rows = np.flatnonzero(pairs >= 0)
            smaller_hists = self.histograms(
                bins.take(rows, axis=1),
                residuals.take(rows),
                pairs.take(rows),
                len(smaller),
            )
            histograms = (histograms[decided.cut < LEAF] - smaller_hists).repeat(
                2, axis=0
            )
            histograms[smaller] = smaller_hists
