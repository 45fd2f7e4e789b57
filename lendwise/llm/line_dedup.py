"""Runs of lines that repeat earlier text, found with a suffix array over line ids.

Texts become sequences of line ids. Only lines that occur again can belong to a repeated
run, so the others just separate runs. A run must have a number of words to count, and a
repeated run of any length is the union of its shortest pieces with that many words. So the
suffixes of what remains need to be compared only up to the end of such pieces, those that
begin and those that end at each line.

One sort by range over the cluster brings equal pieces together, in document order. The
first of them is the original, and each one that follows an equal piece is a later copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root
from lendwise.llm.columns import quoted_columns

#: A line ends with a line break, a sentence or a part of one; white space after it belongs to it. Passages often
#: begin or end within a sentence, and only their whole lines are found.
_LINE = re.compile(r"[^\n.!?,;:。！？，；：、]*(?:[.!?,;:。！？，；：、]+|\n|\Z)\s*")
#: Characters of scripts without spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each counts as a word.
_UNSPACED = re.compile("[\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff]")
LEAST_WORDS = 25
#: Stands for a missing key; such rows come first.
NO_KEY = -(1 << 63)
#: Size of one of Spark's bitmaps, and of all those together that tell which lines occur again (32 MB).
LEAST_BITS, MOST_BITS = 1 << 15, 1 << 28
#: With this seed digests equal those of Spark's ``xxhash64``.
SPARK_SEED = 42

DOCUMENT = ("doc", "content")
LINES = "doc bigint, content bigint, ids array<bigint>, words array<int>"
#: The first or last piece of a partition.
_EDGE = pa.struct([("part", pa.int32()), ("last", pa.bool_()), ("head", pa.int64()), ("digest", pa.int64())])


def split_lines(text: str) -> list[str]:
    """The text's lines; joined they are the text."""
    return [line for line in _LINE.findall(text) if line]


def _count_words(words: list[str]) -> int:
    """The number of words in a line that white space has split."""
    line = " ".join(words)
    if line.isascii() or not _UNSPACED.search(line):
        return len(words)
    spaced, characters = _UNSPACED.subn(" ", line)
    return characters + sum(any(map(str.isalnum, word)) for word in spaced.split())


def _line_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [t or "" for t in part.column("text").to_pylist()]
            lines = [split_lines(t) for t in texts]
            ends = np.cumsum([0, *map(len, lines)], dtype=np.int32)
            words = list(map(str.split, chain.from_iterable(lines)))
            ids = np.fromiter(map(xxhash.xxh64_intdigest, map(" ".join, words)), np.uint64, len(words)).view(np.int64)
            content = np.array([xxhash.xxh64_intdigest(t, SPARK_SEED) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(content), pa.ListArray.from_arrays(ends, pa.array(ids)),
                 pa.ListArray.from_arrays(ends, pa.array(list(map(_count_words, words)), pa.int32()))],
                names=["doc", "content", "ids", "words"])


def _runs(owner: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each line's run: lines of one owner that stand together. They are sorted by both."""
    opens = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(line) != 1)))
    ends = np.append(opens[1:], len(line))
    return np.repeat(opens, ends - opens), np.repeat(ends, ends - opens)


def _shortest(start: np.ndarray, end: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of the shortest pieces with ``least`` words from and up to each place of a run."""
    place = np.arange(len(start))
    last = np.maximum(np.searchsorted(words, words[:-1] + least) - 1, place)
    first = np.minimum(np.searchsorted(words, words[1:] - least, side="right") - 1, place)
    return (np.concatenate([place[last < end], first[first >= start]]),
            np.concatenate([last[last < end], place[first >= start]]))


def _again(sequences: DataFrame) -> np.ndarray:
    """Bits that tell which lines may occur again: for each id that does, the one that its last binary digits number.

    Some other lines share a bit with these. That makes more pieces to compare, but no other result. Only the bits
    reach the driver, at most ``MOST_BITS`` of them.
    """
    lines = sequences.agg(F.sum(F.size("ids"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (4 * lines).bit_length()))
    place = F.col("id").bitwiseAND(bits - 1) + 1  # Spark's bitmaps count from 1
    found = (sequences.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("copies")).where("copies > 1")
             .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    held = np.zeros((bits // LEAST_BITS, LEAST_BITS // 8), np.uint8)
    for row in found.collect():
        held[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return held.ravel()


def _pieces(least_words: int, again: Broadcast):
    """The shortest pieces with ``least_words`` words from and up to each line, in runs of lines that may occur again.

    A function for ``mapInArrow`` on rows of ``LINES``; ``again`` holds the bits of ``_again``. ``head`` is the id of a
    piece's first line and ``digest`` one of the ids of all its lines.
    """
    def pieces(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, words = (part.column(c).flatten().to_numpy() for c in ("ids", "words"))
        sizes = np.diff(part.column("ids").offsets)
        owner, line = np.repeat(np.arange(part.num_rows), sizes), np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        bit = ids & (8 * len(again.value) - 1)
        kept = np.flatnonzero(again.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
        owner, line, ids, words = owner[kept], line[kept].astype(np.int32), ids[kept], words[kept]
        start, end = _runs(owner, line)
        before = np.append(0, np.cumsum(words, dtype=np.int64))
        a, b = _shortest(start, end, before, least_words)
        enough = before[b + 1] - before[a] >= least_words
        a, b = np.divmod(np.unique(a[enough] * len(ids) + b[enough]), max(len(ids), 1))
        held = memoryview(ids.tobytes())
        digests = [xxhash.xxh64_intdigest(held[i:j]) for i, j in zip((8 * a).tolist(), (8 * b + 8).tolist())]
        return pa.RecordBatch.from_arrays(
            [*(part.column(c).take(pa.array(owner[a])) for c in DOCUMENT), pa.array(line[a]), pa.array((b - a + 1).astype(np.int32)),
             pa.array(ids[a]), pa.array(np.array(digests, np.uint64).view(np.int64))],
            names=[*DOCUMENT, "line", "size", "head", "digest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                yield pieces(batch.slice(first, 256))

    return run


def _later_copies(pieces: DataFrame) -> DataFrame:
    """(doc, content, line, size) of the pieces that follow an equal one when all are sorted.

    Their place is the last sort key, so equal pieces may lie in many partitions. The first piece of a
    partition is compared with the last one of the partition before. Repeated rows have one place, so they lie
    together in one partition and count once.
    """
    order = ["head", "digest", *DOCUMENT, "line"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, last = TaskContext.get().partitionId(), None, None

        def rows(batch: pa.RecordBatch, edge: dict | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*DOCUMENT, "line", "size")),
                                               pa.array([edge] * batch.num_rows, _EDGE)], names=[*DOCUMENT, "line", "size", "edge"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in order], 1)
            if before is None:
                before = keys[0]
                yield rows(batch.slice(0, 1), {"part": part, "last": False, "head": before[0], "digest": before[1]})
            same = keys == np.concatenate([[before], keys[:-1]])
            yield rows(batch.filter(pa.array(same[:, :2].all(1) & ~same[:, 2:].all(1))), None)
            before, last = keys[-1], batch.slice(batch.num_rows - 1)
        if last is not None:
            yield rows(last, {"part": part, "last": True, "head": before[0], "digest": before[1]})

    found = (pieces.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(compare, "doc bigint, content bigint, line int, size int, "
                                  "edge struct<part: int, last: boolean, head: bigint, digest: bigint>").checkpoint())
    edges = found.where("edge IS NOT NULL").select("edge.*").orderBy("part", "last").collect()  # two for each partition
    joined = [edge.part for before, edge in zip(edges[1::2], edges[2::2]) if before[2:] == edge[2:]]
    return found.where(F.col("edge").isNull() | (~F.col("edge.last") & F.col("edge.part").isin(joined))).drop("edge")


def repeated_runs(df: DataFrame, key: str = "doc_id", text: str = "text",
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc, content, lines): the lines of each text that repeat earlier text.

    ``doc`` is the key, ``content`` a digest of the text and ``lines`` the places, from
    0 and ascending, of all lines in repeated runs of at least ``least_words`` words. The
    first copy in order of key and place isn't listed. Lines are equal if
    their words are. Repeated rows are one document, and a null or empty text has no lines.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("doc"), F.col(text).alias("text"))
    sequences = rows.mapInArrow(_line_ids, LINES).checkpoint()
    again = df.sparkSession.sparkContext.broadcast(_again(sequences))
    pieces = sequences.mapInArrow(_pieces(least_words, again),
                                  "doc bigint, content bigint, line int, size int, head bigint, digest bigint")
    return (_later_copies(pieces)
            .groupBy(*DOCUMENT).agg(F.collect_set(F.struct("line", "size")).alias("pieces"))
            .select(*DOCUMENT, F.array_sort(F.array_distinct(F.flatten(F.transform(
                "pieces", lambda p: F.sequence(p["line"], p["line"] + p["size"] - 1))))).alias("lines")))


def cut_repeats(df: DataFrame, key: str = "doc_id", text: str = "text",
                least_words: int = LEAST_WORDS) -> DataFrame:
    """(row, lines, rest): each row of ``df``, the lines of ``repeated_runs`` in its text and the text without them.

    ``lines`` is null for a text without such lines; ``rest`` is then the text. It is null if nothing but white
    space is left after cutting.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([None if lines is None else _without(text, lines) for text, lines in zip(texts, places)],
                         dtype=object)

    rows = df.select(F.struct(*quoted_columns(df)).alias("row"), F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("doc"),
                     F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("content"))
    left = (rows.join(repeated_runs(df, key, text, least_words), list(DOCUMENT), "left")
            .withColumn("left", cut(F.when(F.col("lines").isNotNull(), F.col("row")[text]), "lines")))
    rest = F.when(F.col("lines").isNull(), F.col("row")[text]).when(F.col("left").rlike(r"\S"), F.col("left"))
    return left.select("row", "lines", rest.alias("rest"))


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text",
                    least_words: int = LEAST_WORDS) -> DataFrame:
    """``df`` with the lines of ``repeated_runs`` cut from its texts, all columns kept.

    A text of which nothing but white space is left is a copy of earlier text; its row is dropped.
    Texts without such lines stay as they are, null and empty ones too.
    """
    left = cut_repeats(df, key, text, least_words).where(F.col("lines").isNull() | F.col("rest").isNotNull())
    return left.select(*[(F.col("rest") if c == text else F.col("row")[c]).alias(c) for c in df.columns])


def _without(text: str, places: np.ndarray) -> str:
    repeated = set(places.tolist())
    return "".join(line for i, line in enumerate(split_lines(text)) if i not in repeated)
