"""Histogram-based regression trees: the NumPy routines that each task runs on its local block.

Splits follow the same rule as Spark's tree regressors: maximize variance reduction, breaking ties by the first
feature and the lowest threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of bins each feature is discretized into for split finding.
NUM_BINS = 32

# A larger sample than expected can produce one or two extra bins.
_SLOTS = NUM_BINS + 2

# Histograms take about 120 kB per node, so they are built in batches of this many nodes.
NODE_BATCH_SIZE = 64

# Number of values a task processes at a time, sized to fit in the CPU cache.
_CACHED_VALUES = 16_384

# Nodes with at least this many rows retain their histograms, so only the smaller child's need to be computed.
_KEPT_NODE_ROWS = 256

# Splits this close to the best score, relative to the sum of squares, may differ from it only by rounding error.
_ROUNDING_TOLERANCE = 1e-9

LEAF = -1

# A tree is an array of nodes with the root first. Rows above ``bin`` go to the right child, at ``left + 1``.
# ``moments`` are the count, sum and sum of squares of the node's residuals.
NODE_DTYPE = np.dtype(
    [
        ("left", "i4"),
        ("feature", "i4"),
        ("bin", "u1"),
        ("level", "u1"),
        ("gain", "f8"),
        ("moments", "3f8"),
    ]
)


class Block(NamedTuple):
    """One task's rows: bin indices in feature-major order, labels and current ensemble predictions."""

    bins: np.ndarray
    labels: np.ndarray
    predictions: np.ndarray

    @property
    def nbytes(self) -> int:
        """Total size of the block's arrays in bytes."""
        return sum(values.nbytes for values in self)

    def take(self, rows: np.ndarray) -> "Block":
        """Select the rows at the given indices."""
        return Block(*(values.take(rows, axis=-1) for values in self))

    @classmethod
    def joined(cls, blocks: list["Block"]) -> "Block":
        """Concatenate the rows of several blocks."""
        return cls(*(np.concatenate(values, axis=-1) for values in zip(*blocks)))


def find_thresholds(
    sample: np.ndarray, expected_size: float, threshold_count: int
) -> np.ndarray:
    """Find about ``threshold_count`` quantile thresholds for a feature. Any sample shortfall counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    if zero_count > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) <= threshold_count:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    selected_indices = []
    target_count = stride = expected_size / (threshold_count + 1)
    for index in range(len(midpoints)):
        if abs(cumulative_counts[index] - target_count) < abs(
            cumulative_counts[index + 1] - target_count
        ):
            selected_indices.append(index)
            target_count += stride
    return midpoints[selected_indices[: _SLOTS - 1]]


def to_bins(vectors: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    """Return the bin index for each feature and row: the number of thresholds below the value."""
    bins = np.empty(vectors.T.shape, np.uint8)
    for feature, feature_thresholds in enumerate(thresholds):
        # With so few thresholds, vectorized comparisons are cheaper than a search per value.
        is_at_or_below = (
            np.ascontiguousarray(vectors[:, feature]) <= feature_thresholds[:, None]
        )
        bins[feature] = len(feature_thresholds) - is_at_or_below.view(np.uint8).sum(
            axis=0, dtype=np.uint8
        )
    return bins


def create_empty_nodes(count: int) -> np.ndarray:
    """Create ``count`` empty leaf nodes."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["left"] = LEAF
    return nodes


def route_to_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row."""
    if len(tree) <= np.iinfo(np.uint8).max:
        # Comparing a whole column of bytes per split is cheaper than looking up each row's split.
        node_ids = np.zeros(bins.shape[1], np.uint8)
        for node, (left, feature, split_bin) in enumerate(
            tree[["left", "feature", "bin"]].tolist()
        ):
            if left != LEAF:
                node_ids += (node_ids == node).view(np.uint8) * (
                    (bins[feature] > split_bin).view(np.uint8) + (left - node)
                )
        return node_ids.astype(np.intp)
    node_ids = np.zeros(bins.shape[1], np.intp)
    rows = np.arange(bins.shape[1])
    while len(rows := rows[tree["left"][node_ids[rows]] != LEAF]):
        current = node_ids[rows]
        node_ids[rows] = tree["left"][current] + (
            bins[tree["feature"][current], rows] > tree["bin"][current]
        )
    return node_ids


def get_node_sizes(tree: np.ndarray) -> np.ndarray:
    """Return the number of rows in each node."""
    return tree["moments"][:, 0]


def means(tree: np.ndarray) -> np.ndarray:
    """Return each node's prediction, the mean of its residuals."""
    return tree["moments"][:, 1] / get_node_sizes(tree)


def compute_histograms(
    bins: np.ndarray,
    residuals: np.ndarray,
    leaf_ids: np.ndarray,
    nodes: np.ndarray,
    initial_histograms: np.ndarray | None = None,
    with_counts: bool = True,
) -> np.ndarray:
    """Compute the three moments per bin, feature and node. ``nodes`` must be sorted in ascending order.

    Accumulation continues from ``initial_histograms``, giving exactly the same result as a single pass over all
    rows. If ``with_counts`` is false, the counts are left unchanged.
    """
    rows = np.flatnonzero(np.isin(leaf_ids, nodes))
    shape = (len(bins), len(nodes), _SLOTS)
    cell_count = _SLOTS * len(nodes)
    counts = np.zeros(shape)
    sums = np.zeros(shape, complex)
    if initial_histograms is not None:
        counts[:], sums.real, sums.imag = initial_histograms.transpose(0, 2, 3, 1)
    node_offsets = (_SLOTS * np.searchsorted(nodes, leaf_ids[rows])).astype(
        np.min_scalar_type(cell_count)
    )
    values = _pack_with_squares(residuals[rows])
    cells = np.empty_like(rows)
    for column, feature_counts, feature_sums in zip(
        bins, counts.reshape(-1, cell_count), sums.reshape(-1, cell_count)
    ):
        cells[:] = node_offsets + (
            column if len(rows) == len(column) else column.take(rows)
        )
        np.add.at(feature_sums, cells, values)
        if with_counts:
            feature_counts += np.bincount(cells, minlength=cell_count)
    return np.array([counts, sums.real, sums.imag]).transpose(0, 3, 1, 2)


def find_best_splits(
    parents: np.ndarray, histograms: np.ndarray, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes updated with their best splits, and the two children of each split with positive gain."""
    cumulative = _cumulative_sums(histograms)
    totals = cumulative[:, -1]
    parents = parents.copy()
    is_root = parents["level"] == 0
    parents["moments"][is_root] = totals[:, 0].T[is_root]

    cells = np.flatnonzero(
        _candidate_split_mask(cumulative[0], cumulative[1], totals[2, 0], min_rows)
        & (histograms[0] > 0)
    )
    left = cumulative.reshape(3, -1).take(cells, axis=1)
    right = totals.reshape(3, -1).take(cells % totals[0].size, axis=1) - left
    count = left[0] + right[0]
    parent_variance = _variance(parents["moments"].T)[cells % len(parents)]
    gains = np.zeros(histograms.shape[1:])
    gains.ravel()[cells] = (
        parent_variance
        - left[0] / count * _variance(left)
        - right[0] / count * _variance(right)
    )

    node_indices = np.arange(len(parents))
    parents["feature"] = features = gains.max(axis=0).argmax(axis=0)
    parents["bin"] = split_bins = gains[:, features, node_indices].argmax(axis=0)
    parents["gain"] = gains[split_bins, features, node_indices]
    left = cumulative[:, split_bins, features, node_indices]
    children = create_empty_nodes(2 * len(parents))
    children["moments"][::2], children["moments"][1::2] = (
        left.T,
        (totals[:, features, node_indices] - left).T,
    )
    children["level"] = (parents["level"] + 1).repeat(2)
    return parents, children[(parents["gain"] > 0).repeat(2)]


def add_level(
    tree: np.ndarray,
    nodes: np.ndarray,
    parents: np.ndarray,
    children: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the output of ``find_best_splits``. Return the tree and the new leaves that can be split further."""
    grown_tree = np.concatenate([tree, children])
    grown_tree[nodes] = parents
    grown_tree["left"][nodes[parents["gain"] > 0]] = np.arange(
        len(tree), len(grown_tree), 2
    )
    is_impure = np.abs(_variance(children["moments"].T)) >= np.finfo(float).eps
    return grown_tree, len(tree) + np.flatnonzero(
        is_impure & (get_node_sizes(children) > 1) & (children["level"] < max_depth)
    )


def grow_branches(
    tree: np.ndarray,
    nodes: np.ndarray,
    bins: np.ndarray,
    residuals: np.ndarray,
    max_depth: int,
    min_rows: int,
) -> np.ndarray:
    """Grow the subtrees below ``nodes`` to full depth. The input must include all rows of those nodes."""
    return grow_large_branches(tree, nodes, bins, residuals, max_depth, min_rows, 0)[0]


def grow_large_branches(
    tree: np.ndarray,
    nodes: np.ndarray,
    bins: np.ndarray,
    residuals: np.ndarray,
    max_depth: int,
    min_rows: int,
    small_node_threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow subtrees, deferring new nodes of at most ``small_node_threshold`` rows. Return the tree and those nodes."""
    leaf_ids = route_to_leaves(tree, bins)
    bins_by_row = np.ascontiguousarray(bins.T)
    deferred_nodes = nodes[:0]
    branches = [
        _Branch(np.flatnonzero(leaf_ids == node)).with_sums(bins_by_row, residuals)
        for node in nodes
    ]
    while len(nodes):
        parents = tree[nodes]
        children = create_empty_nodes(2 * len(nodes)).reshape(-1, 2)
        for batch, (split, child_pairs) in _split_nodes(
            tree[nodes], branches, bins_by_row, residuals, min_rows
        ):
            parents[batch], children[batch[split["gain"] > 0]] = (
                split,
                child_pairs.reshape(-1, 2),
            )
        is_split, first_child = parents["gain"] > 0, len(tree)
        tree, nodes = add_level(
            tree, nodes, parents, children[is_split].ravel(), max_depth
        )
        child_branches = []
        for index, feature, split_bin in zip(
            np.flatnonzero(is_split),
            parents["feature"][is_split],
            parents["bin"][is_split],
        ):
            child_branches += branches[index].halves(
                bins[feature].take(branches[index].rows) > split_bin,
                bins_by_row,
                residuals,
            )
        is_large = get_node_sizes(tree)[nodes] > small_node_threshold
        nodes, deferred_nodes = nodes[is_large], np.append(
            deferred_nodes, nodes[~is_large]
        )
        branches = [child_branches[node - first_child] for node in nodes]
    return tree, deferred_nodes


def merge_subtrees(trunk: np.ndarray, grown_trees: list[np.ndarray]) -> np.ndarray:
    """Merge copies of ``trunk``, each grown below different leaves, into one tree."""
    parts, offset = [trunk.copy()], 0
    for tree in map(np.copy, grown_trees):
        tree["left"][tree["left"] >= len(trunk)] += offset
        trunk_nodes = tree[: len(trunk)]
        subtree_nodes = tree[len(trunk) :]
        parts[0][trunk_nodes != trunk] = trunk_nodes[trunk_nodes != trunk]
        parts.append(subtree_nodes)
        offset += len(subtree_nodes)
    return np.concatenate(parts)


class _Branch(NamedTuple):
    """Row indices of a splittable node and, for large nodes, the count and residual sum per bin and feature.

    The sums may come from histogram subtraction, so they are only used to shortlist features for exact computation.
    ``squares`` is the sum of squares of the ancestor they derive from, which bounds their rounding error.
    """

    rows: np.ndarray
    sums: np.ndarray | None = None
    squares: float = 0.0

    def with_sums(self, bins_by_row: np.ndarray, residuals: np.ndarray) -> "_Branch":
        """Return the branch with sums computed directly from its rows."""
        values = residuals[self.rows]
        feature_count = bins_by_row.shape[1]
        sums = np.zeros((_SLOTS, feature_count, 1), complex)
        batch_size = max(1, _CACHED_VALUES // feature_count)
        offsets = np.arange(feature_count, dtype=np.min_scalar_type(sums.size))
        for start in range(0, len(values), batch_size):
            cells = (
                bins_by_row.take(self.rows[start : start + batch_size], axis=0).astype(
                    offsets.dtype
                )
                * feature_count
                + offsets
            )
            weights = 1 + 1j * values[start : start + batch_size]
            np.add.at(
                sums.ravel(),
                cells.ravel().astype(np.intp),
                weights.repeat(feature_count),
            )
        return _Branch(self.rows, sums, np.square(values).sum())

    def best_features(self, min_rows: int) -> np.ndarray:
        """Return the candidate features for the best split, plus feature 0, which supplies a root's moments."""
        cumulative = self.sums.cumsum(axis=0)
        is_candidate = _candidate_split_mask(
            cumulative.real, cumulative.imag, self.squares, min_rows
        ).any(axis=(0, 2))
        is_candidate[0] = True
        return np.flatnonzero(is_candidate)

    def halves(
        self, is_right: np.ndarray, bins_by_row: np.ndarray, residuals: np.ndarray
    ) -> list["_Branch"]:
        """Split into left and right children, deriving the larger child's sums by histogram subtraction."""
        children = [_Branch(self.rows[~is_right]), _Branch(self.rows[is_right])]
        smaller, larger = (
            (0, 1) if len(children[0].rows) < len(children[1].rows) else (1, 0)
        )
        if len(children[larger].rows) >= _KEPT_NODE_ROWS:
            smaller_child = children[smaller].with_sums(bins_by_row, residuals)
            children[larger] = _Branch(
                children[larger].rows, self.sums - smaller_child.sums, self.squares
            )
            if len(smaller_child.rows) >= _KEPT_NODE_ROWS:
                children[smaller] = smaller_child
        return children


def _split_nodes(
    parents: np.ndarray,
    branches: list[_Branch],
    bins_by_row: np.ndarray,
    residuals: np.ndarray,
    min_rows: int,
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """Yield the indices and best splits for each large node and each batch of similarly sized small nodes."""
    counts = np.array([len(branch.rows) for branch in branches])
    for batch in np.argwhere(counts >= _KEPT_NODE_ROWS):
        rows = branches[batch[0]].rows
        features = branches[batch[0]].best_features(min_rows)
        histograms = _moment_histograms(
            bins_by_row[rows, features[:, None]].T,
            residuals[rows],
            np.zeros_like(rows),
            _SLOTS,
        )
        split, children = find_best_splits(parents[batch], histograms, min_rows)
        split["feature"] = features[split["feature"]]
        yield batch, (split, children)

    small_nodes = np.flatnonzero(counts < _KEPT_NODE_ROWS)
    required_slots = np.minimum(counts[small_nodes], _SLOTS)
    for slot_count in np.unique(required_slots).tolist():
        matching_nodes, batch_size = small_nodes[required_slots == slot_count], max(
            1, _CACHED_VALUES // (slot_count * bins_by_row.shape[1])
        )
        for batch in (
            matching_nodes[start : start + batch_size]
            for start in range(0, len(matching_nodes), batch_size)
        ):
            rows = np.concatenate([branches[index].rows for index in batch])
            node_indices = np.arange(len(batch))
            batch_bins = bins_by_row.take(rows, axis=0)
            # If a node has fewer rows than bins, index by each bin's rank within the node to use fewer slots.
            ranks = (
                _ranks(batch_bins.reshape(len(batch), slot_count, -1)).reshape(
                    batch_bins.shape
                )
                if slot_count < _SLOTS
                else batch_bins
            )
            row_nodes = node_indices.repeat(counts[batch])
            histograms = _moment_histograms(
                ranks, residuals[rows], row_nodes, slot_count
            )
            split, children = find_best_splits(parents[batch], histograms, min_rows)
            split_feature_cells = np.arange(len(rows)), split["feature"][row_nodes]
            is_split_bin = (ranks[split_feature_cells] == split["bin"][row_nodes]) & (
                split["gain"][row_nodes] > 0
            )
            split["bin"][row_nodes[is_split_bin]] = batch_bins[split_feature_cells][
                is_split_bin
            ]
            yield batch, (split, children)


def _ranks(bins: np.ndarray) -> np.ndarray:
    """For each node, row and feature, count the node's rows that have a lower bin."""
    return (bins[:, :, None] < bins[:, None]).view(np.uint8).sum(axis=1, dtype=np.uint8)


def _moment_histograms(
    bins_by_row: np.ndarray, values: np.ndarray, row_nodes: np.ndarray, slot_count: int
) -> np.ndarray:
    """Compute all features' histograms at once for small inputs. ``row_nodes`` are node indices ascending from 0."""
    feature_count = bins_by_row.shape[1]
    node_count = row_nodes[-1] + 1
    cells = np.multiply(
        bins_by_row, feature_count * node_count, dtype=np.intp, order="C"
    )
    cells += node_count * np.arange(feature_count)
    cells += row_nodes[:, None]
    sums = np.zeros(slot_count * feature_count * node_count, complex)
    np.add.at(sums, cells.ravel(), _pack_with_squares(values).repeat(feature_count))
    counts = np.bincount(cells.ravel(), minlength=len(sums))
    return np.array([counts, sums.real, sums.imag]).reshape(
        3, slot_count, feature_count, node_count
    )


def _pack_with_squares(values: np.ndarray) -> np.ndarray:
    """Pack each value and its square into a complex number so that both can be summed in one pass."""
    return values + 1j * (values * values)


def _cumulative_sums(histograms: np.ndarray) -> np.ndarray:
    if histograms[:, 0].size <= _SLOTS:
        return histograms.cumsum(axis=1)
    cumulative = (
        histograms.copy()
    )  # For wide histograms this loop is faster than ``cumsum``.
    for index in range(1, histograms.shape[1]):
        cumulative[:, index] += cumulative[:, index - 1]
    return cumulative


def _candidate_split_mask(
    counts: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray | float, min_rows: int
) -> np.ndarray:
    """Flag valid splits within rounding tolerance of their node's best, given cumulative counts and sums per bin."""
    node_sizes = counts[-1, 0]
    size_products = counts * (node_sizes - counts)
    is_valid = size_products >= np.where(
        node_sizes < 2 * min_rows, np.inf, min_rows * (node_sizes - min_rows)
    )
    scores = sums - counts * (sums[-1, 0] / node_sizes)
    scores *= scores
    scores /= np.maximum(size_products, 1, out=size_products)
    scores *= is_valid
    return is_valid & (
        scores
        >= scores.max(axis=0).max(axis=0)
        - _ROUNDING_TOLERANCE * sum_squares / node_sizes
    )


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count
