"""Spark jobs that train gradient-boosted trees on blocks of binned rows.

Training runs thousands of short tasks, and a Python worker runs garbage collection after each one. GC time grows
with the number of imported modules, so this module avoids importing pandas, Arrow and ``pyspark.ml``.
"""

import gc
from collections.abc import Iterable, Iterator
from functools import cache, partial
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from shelfcast.models import trees
from shelfcast.models.trees import NODE_BATCH_SIZE, Block

# Maximum number of histograms per job (about 32 MB) to reduce without an intermediate aggregation stage.
MAX_COLLECTED_HISTOGRAMS = 256

# At this depth or more, the bottom levels dominate training time, so they are sharded when there are few blocks.
SHARDED_TREE_LEVELS = 10
MAX_SHARDS = 12
MIN_SHARD_ROWS = 4_000
_NODES_PER_SHARD = 8

# Tasks read chunks of this size sequentially to reuse memory. Allocating memory for a whole block takes longer
# than computing its histograms.
CHUNK_BYTES = 2_000_000

# Every level of every tree reads the blocks, so they are cached without compression.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_FITTED_NODE_DTYPE = np.dtype(
    [("left", "i4"), ("feature", "i4"), ("bin", "u1"), ("value", "f8")]
)


class BoostingConfig(NamedTuple):
    """Boosting hyperparameters and the interval, in trees, at which updated blocks are persisted."""

    tree_count: int
    step_size: float
    depth: int
    min_rows: int
    interval: int


class _BoostingStep(NamedTuple):
    """Parameters for one boosting iteration, plus the earlier trees not yet applied to the blocks' predictions."""

    is_first: bool
    weight: float
    depth: int
    min_rows: int
    pending: list[np.ndarray]

    def caught_up(self, block: Block) -> Block:
        """Return the block with the pending trees applied to its predictions."""
        predictions = block.predictions.copy()
        for tree in self.pending:
            predictions += tree["value"].take(trees.route_to_leaves(tree, block.bins))
        return block._replace(predictions=predictions)

    def residuals(self, block: Block) -> np.ndarray:
        """Return the labels for the first tree, or the negative gradient of the squared error for later trees."""
        return (
            block.labels
            if self.is_first
            else 2 * (block.labels - self.caught_up(block).predictions)
        )


def build_balanced_blocks(packed: RDD, count: int) -> RDD:
    """Build ``count`` equally sized blocks, one per partition, from serialized batches of bins and labels."""
    return _shuffle_into_blocks(
        packed.mapPartitionsWithIndex(partial(_distribute_evenly, count)), count
    )


def boost(
    blocks: RDD, row_count: int, feature_count: int, config: BoostingConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Train the ensemble and return the fitted trees and each feature's total split gain.

    Reapplying a shallow tree is much cheaper than caching all rows with updated predictions, so tasks reapply trees
    until ``config.interval`` of them have accumulated. A tree whose subtrees are grown in tasks is applied only once.
    """
    ensemble, gains = [], np.zeros(feature_count)
    cached_rdds = []
    applied_count = 0
    needs_refresh = True
    root_counts = None
    shard_count = (
        min(MAX_SHARDS, row_count // MIN_SHARD_ROWS) // blocks.getNumPartitions()
    )
    if _is_shallow(config.depth) and blocks.getNumPartitions() > 1:
        blocks = blocks.flatMap(
            _strips
        )  # Only tasks that grow subtrees need all their rows at once.

    def persist_rdd(rdd: RDD, checkpoint: bool = False) -> RDD:
        cached_rdds.append(rdd.persist(_STORAGE_LEVEL))
        if checkpoint:
            rdd.checkpoint()
        return rdd

    try:
        for iteration in range(config.tree_count):
            step = _BoostingStep(
                iteration == 0,
                config.step_size if iteration else 1.0,
                config.depth,
                config.min_rows,
                ensemble[applied_count:],
            )
            starts_interval = iteration > 0 and iteration % config.interval == 0
            if needs_refresh or starts_interval:
                # Only deep trees leave shuffles and large closures in the lineage.
                blocks = persist_rdd(
                    blocks.map(step.caught_up),
                    starts_interval and len(step.pending) < config.interval,
                )
                step, applied_count, needs_refresh = (
                    step._replace(pending=[]),
                    iteration,
                    False,
                )
            tree, small_nodes, root_counts = _grow_top_levels(
                blocks, row_count, step, root_counts
            )
            is_sharded = (
                len(small_nodes) > 0
                and shard_count > 1
                and config.depth >= SHARDED_TREE_LEVELS
            )
            if len(small_nodes) and blocks.getNumPartitions() > 1:
                repartitioned = _repartition_by_node(blocks, tree, small_nodes)
                blocks = persist_rdd(repartitioned) if is_sharded else repartitioned
            if is_sharded:
                tree, needs_refresh = (
                    _grow_tree_sharded(blocks, shard_count, step, tree, small_nodes),
                    True,
                )
            elif len(small_nodes):
                tree_block_pairs = persist_rdd(
                    blocks.map(partial(_finish_tree, step, tree, small_nodes))
                )
                tree = trees.merge_subtrees(tree, tree_block_pairs.keys().collect())
                blocks, applied_count = tree_block_pairs.values(), iteration + 1
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            ensemble.append(_to_fitted_tree(tree, step.weight))
            gains += np.bincount(
                tree["feature"],
                tree["gain"] * trees.get_node_sizes(tree),
                feature_count,
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return ensemble, gains


def _distribute_evenly(
    count: int, source: int, packed: Iterable[tuple[bytes, bytes]]
) -> Iterator[tuple]:
    for batch_index, (bins, label_bytes) in enumerate(packed):
        labels = np.frombuffer(label_bytes)
        block = Block(
            np.frombuffer(bins, np.uint8).reshape(-1, len(labels)),
            labels,
            np.zeros(len(labels)),
        )
        yield from _deal(block, np.arange(len(labels)) % count, (source, batch_index))


def _deal(block: Block, partition_ids: np.ndarray, source: object) -> Iterator[tuple]:
    for partition_id in np.unique(partition_ids).tolist():
        yield partition_id, (
            source,
            block.take(np.flatnonzero(partition_ids == partition_id)),
        )


def _shuffle_into_blocks(keyed_blocks: RDD, count: int) -> RDD:
    """Shuffle into one block per partition, with rows ordered by source regardless of arrival order."""

    def concat_blocks(fragments: Iterable[tuple]) -> Iterator[Block]:
        if blocks := [block for _, block in sorted(fragments, key=itemgetter(0))]:
            yield Block.joined(blocks)

    return keyed_blocks.partitionBy(count, int).values().mapPartitions(concat_blocks)


def _strips(block: Block) -> Iterator[Block]:
    rows_per_chunk = max(1, CHUNK_BYTES * len(block.labels) // block.nbytes)
    for start in range(0, len(block.labels), rows_per_chunk):
        yield Block(
            *(values[..., start : start + rows_per_chunk].copy() for values in block)
        )


def _is_shallow(depth: int) -> bool:
    return 2 ** (depth - 1) <= NODE_BATCH_SIZE


def _grow_top_levels(
    blocks: RDD, row_count: int, step: _BoostingStep, root_counts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Split the nodes that are larger than a block, one level per Spark job.

    Shallow trees are grown entirely this way, which avoids shuffling rows. Returns the tree, the small nodes still
    to be split, and the root's row counts per bin and feature, which later trees reuse.
    """
    tree, nodes, small_nodes = trees.create_empty_nodes(1), np.zeros(1, np.intp), []
    if blocks.getNumPartitions() == 1:
        return tree, nodes, None
    small_node_threshold = (
        0 if _is_shallow(step.depth) else row_count / blocks.getNumPartitions()
    )
    histograms: dict[int, np.ndarray] = {}
    while len(nodes):
        # Histogram subtraction: compute only the smaller child and derive the larger one from the parent.
        parent_and_sibling = {}
        for parent in histograms:
            if (left := tree["left"][parent]) != trees.LEAF:
                smaller, larger = left + np.argsort(
                    trees.get_node_sizes(tree)[left : left + 2]
                )
                parent_and_sibling[larger] = parent, smaller
        nodes_to_compute = np.unique(
            [
                parent_and_sibling[node][1] if node in parent_and_sibling else node
                for node in nodes
            ]
        )
        is_root = len(tree) == 1
        histograms |= _aggregate_histograms(
            blocks,
            step,
            tree,
            nodes_to_compute,
            with_counts=step.is_first or not is_root,
        )
        if is_root and step.is_first:
            root_counts = histograms[0][0]
        elif is_root:
            histograms[0][0] = root_counts
        histograms |= {
            node: np.subtract(*map(histograms.get, parent_and_sibling[node]))
            for node in nodes
            if node in parent_and_sibling
        }
        histograms = {node: histograms[node] for node in nodes}
        splits = trees.find_best_splits(
            tree[nodes], np.stack(list(histograms.values()), axis=-1), step.min_rows
        )
        tree, nodes = trees.add_level(tree, nodes, *splits, step.depth)
        is_small = trees.get_node_sizes(tree)[nodes] <= small_node_threshold
        small_nodes.append(nodes[is_small])
        nodes = nodes[~is_small]
    return tree, np.concatenate(small_nodes), root_counts


def _aggregate_histograms(
    blocks: RDD,
    step: _BoostingStep,
    tree: np.ndarray,
    nodes: np.ndarray,
    with_counts: bool,
) -> dict[int, np.ndarray]:
    histograms = {}
    for start in range(0, len(nodes), NODE_BATCH_SIZE):
        node_batch = nodes[start : start + NODE_BATCH_SIZE]
        partials = blocks.mapPartitions(
            partial(_count, step, tree, node_batch, with_counts)
        )
        fits_on_driver = (
            len(node_batch) * blocks.getNumPartitions() <= MAX_COLLECTED_HISTOGRAMS
        )
        histograms.update(
            zip(
                node_batch,
                np.moveaxis(
                    (
                        partials.reduce(add)
                        if fits_on_driver
                        else partials.treeReduce(add)
                    ),
                    -1,
                    0,
                ),
            )
        )
    return histograms


def _count(
    step: _BoostingStep,
    tree: np.ndarray,
    nodes: np.ndarray,
    with_counts: bool,
    strips: Iterable[Block],
) -> list[np.ndarray]:
    """Compute the histograms of a partition's block, whole or chunked. An empty partition returns an empty list."""
    _freeze_gc_once()
    histograms = None
    for chunk in (
        strips if len(tree) == 1 else _filter_rows_by_nodes(tree, nodes, strips)
    ):
        leaf_ids = trees.route_to_leaves(tree, chunk.bins)
        histograms = trees.compute_histograms(
            chunk.bins, step.residuals(chunk), leaf_ids, nodes, histograms, with_counts
        )
    return [] if histograms is None else [histograms]


def _filter_rows_by_nodes(
    tree: np.ndarray, nodes: np.ndarray, strips: Iterable[Block]
) -> Iterator[Block]:
    """Filter to the rows in ``nodes`` and rebatch them into full chunks, preserving row order."""
    is_selected, buffer = np.isin(np.arange(len(tree)), nodes), []
    for chunk in strips:
        buffer.append(
            chunk.take(
                np.flatnonzero(
                    is_selected.take(trees.route_to_leaves(tree, chunk.bins))
                )
            )
        )
        if sum(fragment.nbytes for fragment in buffer) >= CHUNK_BYTES:
            yield Block.joined(buffer)
            buffer = []
    if buffer:
        yield Block.joined(buffer)


@cache
def _freeze_gc_once() -> None:
    """Exclude already loaded objects from the garbage collection that follows each task. Runs once per worker."""
    gc.freeze()


def _repartition_by_node(blocks: RDD, trunk: np.ndarray, nodes: np.ndarray) -> RDD:
    """Repartition so that each node's rows are co-located in one block."""
    count = blocks.getNumPartitions()
    node_partitions = _assign_node_partitions(nodes, trees.get_node_sizes(trunk), count)

    def key_by_partition(
        source: int, partition_blocks: Iterable[Block]
    ) -> Iterator[tuple]:
        for block in partition_blocks:
            row_partitions = node_partitions[trees.route_to_leaves(trunk, block.bins)]
            # A finished leaf may hold most of the rows, so distribute its rows round-robin to avoid skew.
            yield from _deal(
                block,
                np.where(
                    row_partitions < 0,
                    np.arange(len(row_partitions)) % count,
                    row_partitions,
                ),
                source,
            )

    return _shuffle_into_blocks(blocks.mapPartitionsWithIndex(key_by_partition), count)


def _assign_node_partitions(
    nodes: np.ndarray, costs: np.ndarray, count: int
) -> np.ndarray:
    """Greedily assign ``nodes`` to the least loaded partition, highest cost first. All other nodes get -1."""
    node_partitions = np.full(len(costs), -1)
    loads = np.zeros(count)
    for node in nodes[np.argsort(-costs[nodes], kind="stable")]:
        node_partitions[node] = loads.argmin()
        loads[node_partitions[node]] += costs[node]
    return node_partitions


def _grow_tree_sharded(
    blocks: RDD,
    shard_count: int,
    step: _BoostingStep,
    trunk: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Grow the full tree. Each block grows its subtrees' top levels and sends the rest to ``shard_count`` tasks.

    Row order is preserved, so the splits match those found without sharding.
    """

    def split_into_shards(
        source: int, partition_blocks: Iterable[Block]
    ) -> Iterator[tuple]:
        for block in partition_blocks:
            residuals = step.residuals(block)
            local_nodes = nodes[
                np.isin(nodes, trees.route_to_leaves(trunk, block.bins))
            ]
            small_node_threshold = len(residuals) // (shard_count * _NODES_PER_SHARD)
            partial_tree, deferred_nodes = trees.grow_large_branches(
                trunk,
                local_nodes,
                block.bins,
                residuals,
                step.depth,
                step.min_rows,
                small_node_threshold,
            )
            node_shards = _assign_node_partitions(
                deferred_nodes,
                trees.get_node_sizes(partial_tree)
                * (step.depth - partial_tree["level"]),
                shard_count,
            )
            row_shards = node_shards[trees.route_to_leaves(partial_tree, block.bins)]
            for shard_id in range(shard_count):
                rows = np.flatnonzero(row_shards == shard_id)
                shard = (
                    partial_tree,
                    np.flatnonzero(node_shards == shard_id),
                    block.bins.take(rows, axis=1),
                    residuals[rows],
                )
                yield source * shard_count + shard_id, shard

    def grow_shard(shard: tuple) -> tuple[np.ndarray, np.ndarray]:
        return shard[0], trees.grow_branches(*shard, step.depth, step.min_rows)

    shards = blocks.mapPartitionsWithIndex(split_into_shards).partitionBy(
        shard_count * blocks.getNumPartitions(), int
    )
    partial_trees, grown_trees = zip(*shards.values().map(grow_shard).collect())
    starts = range(0, len(grown_trees), shard_count)
    return trees.merge_subtrees(
        trunk,
        [
            trees.merge_subtrees(
                partial_trees[start], list(grown_trees[start : start + shard_count])
            )
            for start in starts
        ],
    )


def _finish_tree(
    step: _BoostingStep, trunk: np.ndarray, nodes: np.ndarray, block: Block
) -> tuple[np.ndarray, Block]:
    """Grow the subtrees of this block's nodes. Return the extended tree and the block with updated predictions."""
    local_nodes = nodes[np.isin(nodes, trees.route_to_leaves(trunk, block.bins))]
    tree = trees.grow_branches(
        trunk, local_nodes, block.bins, step.residuals(block), step.depth, step.min_rows
    )
    prediction_delta = (
        step.weight * trees.means(tree)[trees.route_to_leaves(tree, block.bins)]
    )
    return tree, block._replace(
        predictions=step.caught_up(block).predictions + prediction_delta
    )


def _to_fitted_tree(tree: np.ndarray, weight: float) -> np.ndarray:
    fitted = np.empty(len(tree), _FITTED_NODE_DTYPE)
    for name in ("left", "feature", "bin"):
        fitted[name] = tree[name]
    fitted["value"] = weight * trees.means(tree)
    return fitted
