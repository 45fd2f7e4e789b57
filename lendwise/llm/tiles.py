"""Pair up blocks of rows that meet in a cell, for comparison with array operations.

Rows of a cell are dealt to tiles of bounded size by a hash, so a cell that holds a
large part of all rows becomes many tiles and many tasks. A probing tile is copied
once for each tile of listed rows in its cell; the pair of tiles is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 4096


def _tiles(rows: DataFrame, cell: Sequence[str], item: str, size: int) -> tuple[DataFrame, DataFrame]:
    counts = rows.groupBy(*cell).agg(F.ceil(F.count("*") / F.lit(size)).alias("tiles"))
    tiles = (rows.join(counts, list(cell))
             .withColumn("tile", F.expr(f"pmod(xxhash64({item}), tiles)"))
             .groupBy(*cell, "tile").agg(F.collect_list(item).alias("items")))
    return tiles, counts


def tile_pairs(probing: DataFrame, listed: DataFrame, cell: Sequence[str],
               size: int = TILE_ROWS) -> DataFrame:
    """Rows (probing, listed): arrays of the ``item`` columns of two tiles in one cell.

    Every probing item meets every listed item of its cell exactly once.
    """
    left, _ = _tiles(probing, cell, "item", size)
    right, counts = _tiles(listed, cell, "item", size)
    copies = (left.join(counts, list(cell))
              .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
              .select(*cell, "other", F.col("items").alias("probing")))
    right = right.select(*cell, F.col("tile").alias("other"), F.col("items").alias("listed"))
    return copies.join(right, [*cell, "other"]).drop("other")


def items(column: pa.ListArray, row: int) -> pa.Array:
    """The items of one tile in a batch."""
    start, end = column.offsets[row].as_py(), column.offsets[row + 1].as_py()
    return column.values.slice(start, end - start)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as a float64 matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
