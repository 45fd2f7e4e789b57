"""Squared-error boosted regression trees, fitted by the whole cluster over blocks of binned rows.

Boosting passes over all rows once for every level of every tree, close to a thousand times for 300 trees. So a
row is kept as small as it can be: a byte for each feature, the number of its bin, and the residual that is left
to explain. Blocks of such rows stay cached where they are, as plain bytes that a pass needn't unpack. Each pass
sends back sums of residuals by node, feature and bin, a few kilobytes from each partition however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

BLOCK_ROWS = 1 << 16
# Residuals are carried from tree to tree, and computed anew from the labels after so many trees, as a
# lost partition is made again from all steps since.
CARRIED_TREES = 50
# Python's RDDs would else be compressed when they are cached and decompressed in every pass.
STORED = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass
class Tree:
    """A full binary tree; node i has the children 2 i + 1 (value at most ``cut``) and 2 i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    leaves: np.ndarray

    def places(self, columns: Sequence[np.ndarray], levels: int) -> np.ndarray:
        """Each row's node among those ``levels`` below the root, from 0 on."""
        place = np.zeros(len(columns[0]), np.uint8)
        for level in range(levels):
            right = np.zeros(len(place), bool)
            for k in range(1 << level):
                node = (1 << level) - 1 + k
                right |= (place == k) & (columns[self.feature[node]] > self.cut[node])
            place = 2 * place + right
        return place

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return self.leaves[self.places(columns, len(self.leaves).bit_length() - 1)]


def number_columns(batch: pa.RecordBatch, names: Sequence[str]) -> list[np.ndarray]:
    columns = [batch[name].to_numpy(zero_copy_only=False).astype(float) for name in names]
    if any(np.isnan(column).any() for column in columns):
        raise ValueError("features and labels must not be missing")
    return columns


def _binned(rows: DataFrame, features: Sequence[str], label: str, cuts: Sequence[np.ndarray]) -> RDD:
    """Blocks (bins by feature, labels) of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def block() -> pa.RecordBatch:
            bins, labels = (np.concatenate(parts, axis=-1) for parts in zip(*held))
            return pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})

        for batch in batches:
            *columns, labels = number_columns(batch, [*features, label])
            # A value's bin is the number of cuts below it.
            held.append((np.stack([np.searchsorted(cut, column).astype(np.uint8) for cut, column in zip(cuts, columns)]), labels))
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield block()
                held, n = [], 0
        if n:
            yield block()

    blocks = rows.select(*features, label).mapInArrow(run, "bins binary, labels binary").rdd
    return blocks.map(lambda row: (np.frombuffer(row.bins, np.uint8).reshape(len(features), -1), np.frombuffer(row.labels)))


def _sums(blocks: RDD, tree: Tree, level: int, features: int) -> np.ndarray:
    """Rows and residuals by (node of the level, feature, bin)."""
    size = 256 << level

    def run(part: Iterator) -> Iterator[np.ndarray]:
        total = np.zeros((2, features, size))
        for bins, residuals in part:
            node = tree.places(bins, level).astype(np.int64) << 8
            for i in range(features):
                cell = node + bins[i]
                total[0, i] += np.bincount(cell, minlength=size)
                total[1, i] += np.bincount(cell, residuals, size)
        yield total

    return blocks.mapPartitions(run).reduce(np.add).reshape(2, features, -1, 256).swapaxes(1, 2)


def _grow(blocks: RDD, features: int, depth: int) -> Tree:
    """The tree that splits each node where that lowers the squared error most."""
    # Until it is split, a node sends all its rows to the left.
    tree = Tree(np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, 255, np.uint8), np.zeros(2 ** depth))
    for level in range(depth):
        rows, total = _sums(blocks, tree, level, features)
        for k in range(1 << level):
            n, left_n, left = rows[k, 0].sum(), rows[k].cumsum(axis=1), total[k].cumsum(axis=1)
            all_of = left[:, -1:]
            gain = left ** 2 / np.maximum(left_n, 1) + (all_of - left) ** 2 / np.maximum(n - left_n, 1) - all_of ** 2 / max(n, 1)
            gain[(left_n == 0) | (left_n == n)] = 0
            feature, cut = np.unravel_index(gain.argmax(), gain.shape)
            node = (1 << level) - 1 + k
            if gain[feature, cut] > 0:
                tree.feature[node], tree.cut[node] = feature, cut
            else:
                feature, cut = 0, 255
            if level == depth - 1:
                below, summed = left_n[feature, cut], left[feature, cut]
                tree.leaves[2 * k:2 * k + 2] = (summed / max(below, 1), (all_of[feature, 0] - summed) / max(n - below, 1))
    return tree


def _explained(blocks: RDD, trees: Sequence[Tree]) -> RDD:
    """The blocks with what ``trees`` predict taken off their residuals."""
    return blocks.map(lambda block: (block[0], block[1] - sum(tree.predict(block[0]) for tree in trees)))


def fit_trees(rows: DataFrame, features: Sequence[str], label: str, trees: int, learning_rate: float, depth: int,
              bins: int) -> list[Tree]:
    """Boosted trees whose predictions add up to the forecast of ``label``.

    The first tree counts in full, each later one fits what is left and counts by ``learning_rate``. Splits lie at up
    to ``bins - 1`` quantiles of each feature over all rows.
    """
    if not 1 <= depth <= 8 or not 2 <= bins <= 256:
        raise ValueError("depth must be 1 to 8 and bins 2 to 256")
    shares = [i / bins for i in range(1, bins)]
    cuts = [np.unique(found) for found in rows.approxQuantile(list(features), shares, 0.1 / bins)]
    if not all(len(cut) for cut in cuts):
        raise ValueError("there are no rows to learn from")
    labelled = _binned(rows, features, label, cuts).persist(STORED)
    before = left = labelled
    grown = []
    try:
        while len(grown) < trees:
            tree = _grow(left, len(features), depth)
            tree.leaves *= learning_rate if grown else 1.0
            grown.append(tree)
            if before is not labelled:
                before.unpersist()  # growing the tree has stored what follows from it
            before = left
            anew = len(grown) % CARRIED_TREES == 0
            left = _explained(labelled if anew else left, grown[:] if anew else [tree]).persist(STORED)
    finally:
        for blocks in (left, before, labelled):
            blocks.unpersist()
    # From numbers of bins to values; a node that isn't split keeps all rows on the left.
    ends = [np.append(cut, np.full(256 - len(cut), np.inf)) for cut in cuts]
    return [Tree(tree.feature, np.array([ends[f][c] for f, c in zip(tree.feature, tree.cut)]), tree.leaves) for tree in grown]
