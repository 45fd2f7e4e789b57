"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree maps a vector to a long bit string, one bit for each of its random
directions, and keeps the strings sorted. A query descends in every tree to the
strings that share its longest prefix. Then all trees ascend together, one bit at a
time, until the strings under the shared prefixes are enough. The vectors that share
the longest prefixes in the most trees are candidates, and exact distances rank them.

Vectors are dealt to blocks by a hash, each with its own forest; queries visit every
block, and a ranking per query merges what the blocks found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.embedding_dedup import usable
from lendwise.llm.tiles import items, matrix, tile_pairs

TREES = 96
BITS = 16
BLOCK_ROWS = 8192
#: Vectors compared exactly, as a part of the block.
CANDIDATE_SHARE = 0.2
#: Strings found, in all trees together, that end the ascent, as a multiple of the block.
STRINGS_FOUND = 16
#: Depths from there down at which sharing a prefix counts once more.
COUNTED_DEPTHS = 3


class PrefixForest:
    """Sorted bit strings of one block of vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 11):
        self.trees, self.bits = trees, bits
        self._directions = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], bits))
        self._middle = np.empty((trees, bits))
        self._order = np.empty((trees, len(vectors)), np.int64)
        self._sorted = np.empty((trees, len(vectors)), np.uint64)
        for tree in range(trees):  # one by one, so that the projections of all trees needn't fit in memory
            self._middle[tree] = np.median(vectors @ self._directions[tree], axis=0)  # each bit halves the block
            strings = self._strings(vectors, tree)
            self._order[tree] = np.argsort(strings, kind="stable")
            self._sorted[tree] = strings[self._order[tree]]

    def _strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        """Bit strings as numbers; the first direction is the highest bit."""
        ones = vectors @ self._directions[tree] > self._middle[tree]
        return (ones.astype(np.uint64) << np.arange(self.bits - 1, -1, -1, dtype=np.uint64)).sum(1)

    def candidates(self, queries: np.ndarray, number: int) -> Iterator[np.ndarray]:
        """For each query the positions of ``number`` vectors, or of all if there are fewer."""
        rows = self._order.shape[1]
        low = np.empty((self.bits + 1, self.trees, len(queries)), np.int64)
        high = np.empty_like(low)
        for tree in range(self.trees):
            strings = self._strings(queries, tree)
            for depth in range(self.bits + 1):
                free = np.uint64((1 << (self.bits - depth)) - 1)
                first = strings & ~free
                low[depth, tree] = np.searchsorted(self._sorted[tree], first)
                high[depth, tree] = np.searchsorted(self._sorted[tree], first | free, side="right")
        under = (high - low).sum(1)
        for q in range(len(queries)):
            if number >= rows:
                yield np.arange(rows)
                continue
            end = int(np.flatnonzero(under[:, q] >= min(STRINGS_FOUND, self.trees) * rows)[-1])
            shared = np.zeros(rows, np.int64)
            for depth in range(end, min(end + COUNTED_DEPTHS, self.bits + 1)):
                found = [order[a:b] for order, a, b in zip(self._order, low[depth, :, q], high[depth, :, q])]
                shared += np.bincount(np.concatenate(found), minlength=rows)
            yield np.argpartition(-shared, number)[:number]


def _search(k: int, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                queries, block = (items(batch.column(c), row) for c in ("probing", "listed"))
                query_ids, ids = queries.field("id").to_numpy(), block.field("id").to_numpy()
                wanted, vectors = matrix(queries.field("vector")), matrix(block.field("vector"))
                forest, found = PrefixForest(vectors), []
                number = max(10 * (k + 1), int(np.ceil(share * len(ids))))
                for i, at in enumerate(forest.candidates(wanted, number)):
                    at = at[ids[at] != query_ids[i]]
                    score = np.sqrt(((vectors[at] - wanted[i]) ** 2).sum(1))
                    best = np.lexsort((ids[at], score))[:k]
                    found.append((np.full(len(best), query_ids[i]), ids[at[best]], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    return run


def nearest_vectors(queries: DataFrame, df: DataFrame, k: int, key: str = "vec_id",
                    vector: str = "embedding", candidate_share: float = CANDIDATE_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``df`` found for each query.

    ``score`` is the Euclidean distance, ranks start at 1 and ties go to the smaller
    key. A query never finds rows with its own key; a row without a key and vectors that are null, zero,
    not finite or of another length than most take no part. Repeated rows count
    as separate neighbours.
    """
    def rows(of: DataFrame) -> DataFrame:
        return (of.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & usable("vector")))

    length = rows(df).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sized = F.size("vector") == F.lit(length.n if length else 0)
    blocks, asked = (rows(of).where(sized).select(F.lit(0).alias("cell"), F.struct("id", "vector").alias("item"))
                     for of in (df, queries))
    found = (tile_pairs(asked, blocks, ["cell"], BLOCK_ROWS).select("probing", "listed")
             .mapInArrow(_search(k, candidate_share), "query_id bigint, vec_id bigint, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
