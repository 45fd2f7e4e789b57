"""Near-duplicate vectors through product quantisation, confirmed by exact cosine.

A coarse quantiser deals unit vectors to inverted lists and a product quantiser codes
what remains of them in subspaces. A vector probes every list that a neighbour
may well lie in, judged by its distance to the border between the lists. There,
table lookups give its distance to each coded vector. A vector's own coding error is
stored with it, so the lookup never excludes a vector that could be near enough;
the cosine of those left is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root
from lendwise.llm.components import connected_components, unite
from lendwise.llm.tiles import items, matrix, tile_pairs

#: Vectors that the quantisers are fitted to, at most.
FIT_ROWS = 20_000
LISTS = 64
SUBSPACE_DIMENSIONS = 4
CODES = 256
#: How far beyond a border lists are probed, in standard deviations of a
#: neighbour's offset towards a random direction.
PROBE_DEVIATIONS = 4.0


def usable(vector: str) -> F.Column:
    """Whether a vector column is not null, has finite components only and isn't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)


def _centres(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm; with fewer vectors than ``count``, these are the centres."""
    centres = x[rng.permutation(len(x))[:count]]
    for _ in range(rounds if len(x) > count else 0):
        own = _nearest(x, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class ProductQuantiser:
    """Coarse lists and residual subspace codes, fitted to unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int = LISTS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.lists = _centres(sample, lists, rng)
        residual = sample - self.lists[_nearest(sample, self.lists)]
        width = sample.shape[1]
        self.cuts = [*range(0, width, SUBSPACE_DIMENSIONS), width]
        self.books = [_centres(residual[:, a:b], CODES, rng) for a, b in zip(self.cuts, self.cuts[1:])]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        own = _nearest(x, self.lists)
        residual, codes, error = x - self.lists[own], [], 0.0
        for book, a, b in zip(self.books, self.cuts, self.cuts[1:]):
            codes.append(_nearest(residual[:, a:b], book))
            error = error + ((residual[:, a:b] - book[codes[-1]]) ** 2).sum(1)
        return own, np.stack(codes, 1).astype(np.uint8), np.sqrt(error)

    def probes(self, x: np.ndarray, own: np.ndarray, distance: float) -> np.ndarray:
        """Which lists each vector probes: borders within reach of a neighbour at ``distance``."""
        reach = distance * min(1.0, PROBE_DEVIATIONS / np.sqrt(x.shape[1]))
        away = ((x[:, None] - self.lists) ** 2).sum(2)
        between = np.sqrt(((self.lists[own][:, None] - self.lists) ** 2).sum(2))
        return away - away[np.arange(len(x)), own][:, None] <= 2 * between * reach + 1e-12

    def distances(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector to each coded vector of list ``at``, by table lookup."""
        residual, total = x - self.lists[at], 0.0
        for k, (book, a, b) in enumerate(zip(self.books, self.cuts, self.cuts[1:])):
            table = ((residual[:, None, a:b] - book) ** 2).sum(2)
            total = total + table[:, codes[:, k]]
        return np.sqrt(total)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # first, so that squares neither vanish nor overflow
    return x / np.sqrt((x ** 2).sum(1, keepdims=True))


def _index(model: ProductQuantiser, distance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                x = _unit(matrix(part.column("vector")))
                own, codes, error = model.encode(x)
                probes = model.probes(x, own, distance)
                row, lists = np.nonzero(probes)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(own, pa.int32()),
                     pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32),
                                              pa.array(lists, pa.int32())),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    names=[*part.schema.names, "list", "probes", "codes", "error"])

    return run


def _compare(model: ProductQuantiser, cosine: float, distance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = batch.column("list")[row].as_py()
                left, right = (items(batch.column(c), row) for c in ("probing", "listed"))
                ids = np.concatenate([left.field("id").to_numpy(), right.field("id").to_numpy()])
                copies = np.concatenate([left.field("copies").to_numpy(), right.field("copies").to_numpy()])
                nodes, place = np.unique(ids, return_inverse=True)
                n, labels, links = len(left), np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
                x, y = _unit(matrix(left.field("vector"))), _unit(matrix(right.field("vector")))
                own = left.field("list").to_numpy()
                codes = np.frombuffer(b"".join(right.field("codes").to_pylist()), np.uint8).reshape(len(y), -1)
                error = right.field("error").to_numpy()
                probes = right.field("probes")
                back = np.zeros((len(y), len(model.lists)), bool)
                back[np.repeat(np.arange(len(y)), np.diff(probes.offsets.to_numpy())),
                     probes.flatten().to_numpy()] = True
                for start in range(0, n, 256):
                    part = slice(start, min(start + 256, n))
                    i, j = np.nonzero(model.distances(x[part], at, codes) <= distance + error + 1e-6)
                    i += start
                    # Pairs that both sides find count from the smaller id's side.
                    once = (ids[i] < ids[n + j]) | (ids[i] > ids[n + j]) & ~back[j, own[i]]
                    i, j = i[once], j[once]
                    near = np.concatenate(
                        [np.einsum("ij,ij->i", x[i[k:k + 65536]], y[j[k:k + 65536]]) >= cosine
                         for k in range(0, len(i), 65536)] or [np.empty(0, bool)])
                    a, b = i[near], n + j[near]
                    np.add.at(links, place[a], copies[b])
                    np.add.at(links, place[b], copies[a])
                    unite(labels, place[a], place[b])
                if (found := links > 0).any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[found]), pa.array(links[found]), pa.array(nodes[labels[found]])],
                        names=["id", "links", "root"])

    return run


def near_duplicate_vectors(df: DataFrame, cosine: float, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label", fit_rows: int = FIT_ROWS, lists: int = LISTS) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors with equal, non-null labels are linked when their cosine is at least
    ``cosine``. Equal vectors are compared as one and counted as many. A vector
    that is null, zero, not finite or of another length than most, or that has no
    label, links with nothing and is kept; so does a row without a key, which
    has neither component nor verdict. The quantisers are fitted to at most ``fit_rows``
    vectors; every vector is indexed and probes.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"),
                     F.col(vector).cast("array<double>").alias("vector"))
    fit = rows.where(usable("vector"))
    length = fit.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    if length is not None:
        fit = fit.where(F.size("vector") == length.n)
        sample = fit.orderBy(F.xxhash64("vector"), "id").limit(fit_rows).select("vector").toPandas()
        model = ProductQuantiser(_unit(np.stack(sample["vector"].to_numpy())), lists)
        alone = _linked(rows, fit, model, cosine)
    return alone.select(F.col("id").alias(key), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def _linked(rows: DataFrame, fit: DataFrame, model: ProductQuantiser, cosine: float) -> DataFrame:
    distance = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    classes = (fit.where("label IS NOT NULL AND id IS NOT NULL").groupBy("label", "vector")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    kind = classes.schema["label"].dataType.simpleString()
    indexed = classes.select("label", "id", "copies", "vector").mapInArrow(
        _index(model, distance), f"label {kind}, id bigint, copies bigint, vector array<double>, list int, "
                                 "probes array<int>, codes binary, error double").checkpoint()
    probing = indexed.select("label", F.explode("probes").alias("cell"),
                             F.struct("id", "copies", "vector", "list").alias("item"))
    listed = indexed.select("label", F.col("list").alias("cell"),
                            F.struct("id", "copies", "vector", "codes", "error", "probes").alias("item"))
    found = (tile_pairs(probing, listed, ["label", "cell"], 2048)
             .select(F.col("cell").alias("list"), "probing", "listed")
             .mapInArrow(_compare(model, cosine, distance), "id bigint, links bigint, root bigint")
             .checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    members = (indexed.select("label", "vector", "id", "copies").join(links, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    # Every row finds its class by label and vector; rows that took no part find none.
    return (rows.alias("r").join(members.alias("m"), F.expr(
                "r.label = m.label AND r.vector = m.vector AND r.id IS NOT NULL"), "left")
            .select("r.id", F.coalesce("m.n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("m.component_id", "r.id").alias("component_id")))
