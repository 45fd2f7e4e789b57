"""Hard negatives from blocks of vectors along a Hilbert curve.

All rows are sorted by label and place on a Hilbert curve and stored as Parquet, one block
of vectors a row, beside each block's zone map: the least and greatest value of every dimension. Interval
arithmetic on a zone map bounds the scores that an anchor can reach in the block. So only blocks are read in
which one of an anchor's windows of wanted scores, and a label it may take, can occur.

Anchors are searched in tiles, with one matrix product for each tile and block that it needs. A task keeps
the best rows found so far, and a ranking merges the tasks' findings.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root
from lendwise.llm.batches import bound_batches
from lendwise.llm.tiles import items

BLOCK_ROWS = 2048
TILE_ANCHORS = 1024
#: Zone maps that meet a tile of anchors at a time.
ZONES = 1024
#: Tiles whose best rows a task keeps before it hands them on.
HELD_TILES = 64
CURVE_BITS = 128

_NONE, _ANY = -(2 ** 63), 2 ** 63 - 1
_LONGS = pa.list_(pa.int64())
_BLOCK = {"number": pa.int64(), "ids": _LONGS, "labels": _LONGS, "vectors": _LONGS, "low": _LONGS, "high": _LONGS,
          "first_label": pa.int64(), "last_label": pa.int64(), "others": pa.int64()}
#: ``positives`` lists place, window and score of the tile's positives, one after another.
_TILE = {"tile": pa.int64(), "ids": _LONGS, "labels": _LONGS, "vectors": _LONGS, "positives": _LONGS}
_FOUND = {"tile": pa.int64(), "place": pa.int64(), "window": pa.int64(), "anchor_id": pa.int64(), "id": pa.int64(),
          "score": pa.int64()}


def _ddl(fields: dict[str, pa.DataType]) -> str:
    return ", ".join(f"`{name}` {'array<bigint>' if kind == _LONGS else 'bigint'}" for name, kind in fields.items())


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places on the Hilbert curve of the rows of ``cells``, whose values have ``bits`` bits, as sortable bytes.

    Follows Skilling's transform (2004), for all rows at once.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    planes = [axes >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows: as doubles where they can't round, else as Python integers."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return (a.astype(object) @ b.T.astype(object)).astype(np.int64)


def _with_curve(low: int, high: int, length: int):
    """Adds the place on the curve through a grid over the values from ``low`` to ``high``."""
    bits = min(max(CURVE_BITS // length, 1), 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            cells = ((vectors - float(low)) / (float(high) - low + 1) * (1 << bits)).astype(np.int64)
            keys = hilbert_keys(np.clip(cells, 0, (1 << bits) - 1), bits) if len(vectors) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())],
                                             names=[*batch.schema.names, "curve"])

    return run


def _pack(size: int, length: int):
    """Consecutive rows as blocks of ``size`` rows with their zone maps."""
    def block(number: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")  # equal scores are then found in the order of their ids
        row = (number, ids[order], labels[order], vectors[order].ravel(), vectors.min(0), vectors.max(0),
               labels.min(), labels.max(), len(np.unique(ids)) - 1)
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, _BLOCK.values())], names=list(_BLOCK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, length), np.int64)]
        for batch in batches:
            new = [batch.column("id").to_numpy(), batch.column("label").to_numpy(),
                   batch.column("vector").flatten().to_numpy().reshape(-1, length)]
            held = [np.concatenate(both) for both in zip(held, new)]
            while len(held[0]) >= size:
                yield block(number, *[part[:size] for part in held])
                held, number = [part[size:] for part in held], number + 1
        if len(held[0]):
            yield block(number, *held)

    return run


def _windows(positives: np.ndarray, anchors: int, percent: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest wanted score of each anchor's windows; a single open one without ``percent``."""
    if percent is None:
        return np.full((anchors, 1), _NONE + 2), np.full((anchors, 1), _ANY)
    place, window, score = positives.reshape(-1, 3).T
    score = score.astype(object)  # a percentage of a large score needs more than 64 bits on the way
    least = np.full((anchors, window.max(initial=0) + 1), _ANY)
    most = np.full_like(least, _NONE + 2)
    least[place, window], most[place, window] = -(-score * percent[0] // 100), score * percent[1] // 100
    return least, most


def _choose(percent: tuple[int, int] | None, k: int):
    """(tile, block) for every block that an anchor's windows must read, with the tile for the search."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                zones, ids, labels = (items(batch.column(c), row) for c in ("zones", "ids", "labels"))
                vectors = items(batch.column("vectors"), row).to_numpy().reshape(len(ids), -1)
                least, most = _windows(items(batch.column("positives"), row).to_numpy(), len(ids), percent)
                low, high = (zones.field(c).flatten().to_numpy().reshape(len(zones), -1) for c in ("low", "high"))
                first, last, others = (zones.field(c).to_numpy() for c in ("first_label", "last_label", "others"))
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                reach, floor = products(up, high) + products(down, low), products(up, low) + products(down, high)
                label = labels.to_numpy()[:, None]
                pure = first == last
                if percent is None:
                    # Blocks of the anchor's label alone hold so many rows of at least their floor.
                    sure = np.where(pure & (first == label), others, 0)
                    order = np.argsort(-floor, axis=1, kind="stable")
                    enough = np.take_along_axis(sure, order, 1).cumsum(1) >= k
                    at = np.take_along_axis(np.take_along_axis(floor, order, 1), enough.argmax(1)[:, None], 1)
                    least = np.maximum(least, np.where(enough[:, -1:], at, _NONE))
                    fits = (first <= label) & (label <= last)
                else:
                    fits = ~(pure & (first == label))
                wanted = np.zeros_like(fits)
                for window in range(least.shape[1]):
                    wanted |= (reach >= least[:, window, None]) & (floor <= most[:, window, None])
                chosen = np.flatnonzero((wanted & fits).any(0))
                if len(chosen):
                    tile = batch.slice(row, 1).select([*_TILE]).take(pa.array(np.zeros(len(chosen), np.int64)))
                    yield pa.RecordBatch.from_arrays([zones.field("number").take(pa.array(chosen)), *tile.columns],
                                                     names=["number", *_TILE])

    return run


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores along the last axis, ties by id, and their ids."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :k]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _search(percent: tuple[int, int] | None, k: int):
    """The first ``k`` rows of each window of each anchor, among the blocks that a task reads."""
    def best(anchors: np.ndarray, labels: np.ndarray, vectors: np.ndarray, least: np.ndarray, most: np.ndarray,
             ids: np.ndarray, block_labels: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = products(vectors, block)
        fits = (labels[:, None] == block_labels) == (percent is None)
        falling = -np.where(fits & (anchors[:, None] != ids), scores, _NONE + 1)
        order = np.argsort(falling, axis=1, kind="stable")
        falling = np.take_along_axis(falling, order, 1)
        starts = np.stack([np.searchsorted(row, -top) for row, top in zip(falling, most)])
        at = starts[..., None] + np.arange(k)
        inside = np.minimum(at, len(ids) - 1).reshape(len(anchors), -1)
        found = -np.take_along_axis(falling, inside, 1).reshape(at.shape)
        number = ids[np.take_along_axis(order, inside, 1)].reshape(at.shape)
        fine = (at < len(ids)) & (found >= least[..., None]) & (found > _NONE + 1)
        return np.where(fine, found, _NONE + 1), np.where(fine, number, _ANY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

        def hand_on(tile: int) -> pa.RecordBatch:
            anchors, scores, ids = held.pop(tile)
            place, window, rank = np.nonzero(ids != _ANY)
            columns = (np.full(len(place), tile), place, window, anchors[place], ids[place, window, rank],
                       scores[place, window, rank])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(_FOUND))

        for batch in batches:
            for row in range(batch.num_rows):
                names = ("ids", "labels", "vectors", "positives", "block_ids", "block_labels", "block_vectors")
                anchors, labels, vectors, positives, ids, block_labels, block = (
                    items(batch.column(c), row).to_numpy() for c in names)
                scores, found = best(anchors, labels, vectors.reshape(len(anchors), -1),
                                     *_windows(positives, len(anchors), percent), ids, block_labels,
                                     block.reshape(len(ids), -1))
                tile = batch.column("tile")[row].as_py()
                if tile in held:
                    _, old_scores, old_found = held.pop(tile)
                    scores, found = _first(np.concatenate([old_scores, scores], -1), np.concatenate([old_found, found], -1), k)
                held[tile] = anchors, scores, found
                if len(held) > HELD_TILES:
                    yield hand_on(next(iter(held)))
        for tile in list(held):
            yield hand_on(tile)

    return run


def _ranked(tiles: DataFrame, blocks: DataFrame, groups: int, percent: tuple[int, int] | None, k: int) -> DataFrame:
    """The first ``k`` rows, ``rank`` from 1, of every window of the anchors in ``tiles``.

    Without ``percent`` these are the first rows of the anchor's label, else rows of other labels in the windows that
    the percentages of the positives' scores open.
    """
    zones = (blocks.select(F.struct("number", "low", "high", "first_label", "last_label", "others").alias("zone"))
             .groupBy(F.expr(f"pmod(xxhash64(zone.number), {groups})").alias("group")).agg(F.collect_list("zone").alias("zones")))
    chosen = (tiles.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
              .join(zones, "group").mapInArrow(_choose(percent, k), f"number bigint, {_ddl(_TILE)}"))
    read = blocks.select("number", *[F.col(c).alias(f"block_{c}") for c in ("ids", "labels", "vectors")])
    found = chosen.join(read, "number").drop("number").mapInArrow(_search(percent, k), _ddl(_FOUND))
    order = Window.partitionBy("tile", "place", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, df: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training with contrasts.

    ``vector`` holds whole numbers; the score of two rows is their inner product, and of equal scores the smaller key
    comes first. An anchor's positives are its first ``positives`` other rows in ``df`` of its label. For each, the
    result has the first ``negatives`` rows of other labels that score from ``least_percent`` to ``most_percent`` per
    cent of the positive; fewer, or none, if there are no more. A row without key, label or vector, with a null
    component, or of another length than most takes no part. An anchor never finds rows with its own
    key. Repeated rows count as separate rows, and repeated anchors give repeated results. Scores must
    fit 64 bits. Other columns are not read.
    """
    spark = df.sparkSession
    bound_batches(spark)

    def rows(of: DataFrame) -> DataFrame:
        return (of.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                          F.col(vector).cast("array<bigint>").alias("vector"))
                .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                       & F.forall("vector", lambda x: x.isNotNull())))

    common = (rows(df).groupBy(F.size("vector").alias("length"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high"))
              .orderBy(F.desc("n"), "length").first())
    length, low, high = (common.length, common.low, common.high) if common else (1, 0, 0)

    def stored(of: DataFrame, size: int) -> DataFrame:
        """The rows in blocks, as a table in the shared checkpoint folder."""
        path = f"{checkpoint_root(spark)}/vector-blocks-{uuid4().hex}"
        sized = rows(of).where(F.size("vector") == length)
        placed = sized.mapInArrow(_with_curve(low, high, length), "id bigint, label bigint, vector array<bigint>, curve binary")
        place = ("label", "curve", "id")
        (placed.repartitionByRange(*place).sortWithinPartitions(*place).select("id", "label", "vector")
         .mapInArrow(_pack(size, length), _ddl(_BLOCK)).write.parquet(path))
        return spark.read.parquet(path)

    blocks = stored(df, BLOCK_ROWS)
    tiles = stored(anchors, TILE_ANCHORS).select(F.col("number").alias("tile"), "ids", "labels", "vectors")
    groups = max(1, -(-blocks.count() // ZONES))

    nearest = _ranked(tiles.withColumn("positives", F.array().cast("array<bigint>")), blocks, groups, None, positives).checkpoint()
    scores = nearest.groupBy("tile").agg(F.flatten(F.collect_list(
        F.array("place", F.col("rank").cast("bigint") - 1, "score"))).alias("positives"))
    found = _ranked(tiles.join(scores, "tile"), blocks, groups, (least_percent, most_percent), negatives)
    chosen = nearest.select("tile", "place", (F.col("rank") - 1).cast("bigint").alias("window"),
                            F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(chosen, ["tile", "place", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
