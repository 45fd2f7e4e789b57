"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

Fingerprints are dealt to cells by the set bits in each 16-bit quarter. Two
fingerprints differ in at least as many bits as those four counts do together, so
only cells whose counts lie within the radius can hold a match; all others are
skipped. What remains is compared with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root
from lendwise.llm.batches import bound_batches
from lendwise.llm.columns import quoted_columns
from lendwise.llm.components import connected_components, unite
from lendwise.llm.tiles import items, tile_pairs

HASH_SEED = 42
#: Hashes whose bits are counted at a time.
CHUNK = 65_536


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the text's fingerprint as a signed 64-bit number; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.array(values, "<u8").view("<i8"))],
                names=["key", "fingerprint"])

    bound_batches(df.sparkSession)
    return (df.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, "key bigint, fingerprint bigint").withColumnRenamed("key", key))


def _links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (items(batch.column(c), row).to_numpy() for c in ("probing", "listed"))
                nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
                labels = np.arange(len(nodes))
                for start in range(0, len(a), 512):
                    differing = np.bitwise_count((a[start:start + 512, None] ^ b).view(np.uint64))
                    i, j = np.nonzero(differing <= radius)
                    unite(labels, place[start + i], place[len(a) + j])
                # A link to the component's smallest member says as much as all links.
                linked = labels != np.arange(len(nodes))
                if linked.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[linked]), pa.array(nodes[labels[linked]])], names=["a", "b"])

    return run


def near_duplicate_groups(df: DataFrame, shingle_words: int, radius: int, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` for every row.

    Texts are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key that links reach. Texts without words
    have fingerprint 0 and link like any others. Repeated rows each give their row; a
    row without a key takes its group's component. Only the two named columns
    are read.
    """
    return _rooted(df, shingle_words, radius, key, text).drop("root")


def _rooted(df: DataFrame, shingle_words: int, radius: int, key: str, text: str) -> DataFrame:
    """The rows of ``near_duplicate_groups`` with ``root``, a fingerprint that names the group even without keys."""
    checkpoint_root(df.sparkSession)
    marked = fingerprints(df, shingle_words, key, text).checkpoint()  # hashed once, used three times
    classes = marked.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    cell = F.lit(0)
    for quarter in range(4):
        bits = F.bit_count(F.shiftrightunsigned("fingerprint", 16 * quarter).bitwiseAND(F.lit(0xFFFF)))
        cell = cell + bits * F.lit(32 ** quarter)
    # Half of the cells around each cell: the others find it from their side. Counts
    # are at most 16 of 32 steps, so a step past the edge meets no other cell.
    steps = sorted({sum(d * 32 ** q for q, d in enumerate(step))
                    for step in product(range(-radius, radius + 1), repeat=4)
                    if sum(map(abs, step)) <= radius})
    listed = classes.select(cell.alias("cell"), F.col("fingerprint").alias("item"))
    probing = listed.select(F.explode(F.array(*[F.col("cell") + F.lit(s) for s in steps if s >= 0]))
                            .alias("cell"), "item")
    links = tile_pairs(probing, listed, ["cell"]).select("probing", "listed") \
        .mapInArrow(_links(radius), "a bigint, b bigint")
    groups = connected_components(links)
    rooted = (classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("component", "fingerprint")))
    firsts = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    return (marked.join(rooted.select("fingerprint", "root").join(firsts, "root"), "fingerprint")
            .select(key, "fingerprint", "component_id", "root"))


def one_per_group(df: DataFrame, shingle_words: int, radius: int, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The rows of ``df`` whose key is the smallest of their near-duplicate group, all columns kept.

    Of rows that repeat that key, all stay: they are one document. A group in which no row has a key
    keeps the row with the smallest digest; other rows without a key are copies of a row that has one.
    """
    @F.pandas_udf("bigint")
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", shingle_words) for t in texts], "<u8").view("<i8"))

    groups = _rooted(df, shingle_words, radius, key, text)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    roots = groups.where(F.col("component_id").isNull()).select("fingerprint", "root").distinct()
    keyless = (df.where(F.col(key).isNull()).select(F.struct(*quoted_columns(df)).alias("row"), mark(text).alias("fingerprint"))
               .join(roots, "fingerprint").groupBy("root")
               .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")).select("row.*"))
    return df.join(kept, key, "left_semi").select(*quoted_columns(df)).unionByName(keyless)
