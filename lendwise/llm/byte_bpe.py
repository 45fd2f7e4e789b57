"""Byte-level BPE encoding and decoding with a bitmap-indexed rank queue.

The queue has one bucket per merge rank. A bucket holds positions in a linked
list of tokens, and a three-level bitmap marks the buckets in use, so the next
rank to merge is three find-first-set steps away however long a pre-token is.
Entries are never removed when a neighbour changes; they are recognised as
stale, by the rank now stored for their position, when their bucket is taken.

Many pre-tokens share one linked list. They are separate segments, between
which no pair is ever formed, so taking a bucket merges that pair in all of them
with a few array operations.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.batches import bound_batches
from lendwise.llm.token_units import UnitEncoder, expand

#: Split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.int64(1 << 40)


class RankBitmap:
    """Which ranks have a bucket: 64-bit words, marked in turn by two upper levels."""

    def __init__(self, size: int):
        self._levels = [[0] * (size // 64 + 1), [0] * (size // 4096 + 1), [0] * (size // 262144 + 1)]

    def add(self, rank: int) -> None:
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def discard(self, rank: int) -> None:
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] &= ~(1 << bit)
            if level[rank]:
                return

    def first(self) -> int:
        """The smallest marked rank, or -1."""
        at = next((i for i, word in enumerate(self._levels[2]) if word), -1)
        for level in reversed(self._levels if at >= 0 else []):
            word = level[at]
            at = at * 64 + (word & -word).bit_length() - 1
        return at


class ByteBPE:
    """A vocabulary given as merge ranks: token bytes to rank, which is also the token's id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(pattern)
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.token_lengths = np.array([len(t) for t in self.token_bytes], np.int64)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._size = len(self.token_bytes)
        pairs = [(ranks[token[:cut]] * self._size + ranks[token[cut:]], rank)
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks]
        pairs.sort()
        self._pairs, self._pair_ranks = (np.array(x, np.int64) for x in zip(*pairs))

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBPE:
        """Read a rank file: lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return cls(ranks, pattern)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens; a negative token has no neighbour."""
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        known = (self._pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self._pair_ranks[at], NO_RANK)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of byte segments laid end to end: (all ids in order, ids per segment).

        Equals merging, in each segment by itself, the leftmost pair of lowest
        rank until no pair has a rank.
        """
        n = len(data)
        segment = np.repeat(np.arange(len(lengths)), lengths)
        # One spare element at the end stands for "no neighbour".
        token = np.append(self._byte_ids[data], -1)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        ends = np.cumsum(lengths)[lengths > 0]
        after[ends - 1] = n
        before[np.concatenate([[0], ends[:-1]]) if n else []] = n
        after[n] = before[n] = n
        rank_at = self._rank(token, token[after])
        buckets: dict[int, list[np.ndarray]] = {}
        marked = RankBitmap(self._size)

        def push(positions: np.ndarray) -> None:
            ranks = rank_at[positions]
            positions, ranks = positions[ranks < NO_RANK], ranks[ranks < NO_RANK]
            if not len(positions):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
                if rank in buckets:
                    buckets[rank].append(positions[a:b])
                else:
                    buckets[rank] = [positions[a:b]]
                    marked.add(rank)

        push(np.arange(n))
        while (rank := marked.first()) >= 0:
            held = buckets.pop(rank)
            marked.discard(rank)
            at = held[0] if len(held) == 1 else np.unique(np.concatenate(held))
            at = at[rank_at[at] == rank]  # the others are stale
            if not len(at):
                continue
            # Of pairs that overlap in a row, every second one merges, from the left.
            index = np.arange(len(at))
            opens = np.append(True, after[at[:-1]] != at[1:])
            at = at[(index - np.maximum.accumulate(np.where(opens, index, 0))) % 2 == 0]
            # A merge may form a pair of lower rank, which must then go first: in
            # that segment, what lies further right waits in the bucket.
            second = after[at]
            joined = np.append(False, second[:-1] == before[at[1:]])
            left = np.where(joined, rank, token[before[at]])
            merged = np.full(len(at), rank)
            lower = np.minimum(self._rank(left, merged), self._rank(merged, token[after[second]])) < rank
            if lower.any():
                seg = segment[at]
                earlier = np.cumsum(lower) - lower
                opens = np.append(True, seg[1:] != seg[:-1])
                base = np.maximum.accumulate(np.where(opens, earlier, 0))
                now = earlier == base
                waiting, at, second = at[~now], at[now], second[now]
            else:
                waiting = at[:0]
            beyond = after[second]
            token[at] = rank
            after[at] = beyond
            before[beyond] = at
            before[n] = n
            rank_at[second] = NO_RANK
            token[second] = -1
            touched = np.unique(np.concatenate([at, before[at]]))
            touched = touched[touched < n]
            rank_at[touched] = self._rank(token[touched], token[after[touched]])
            # Waiting pairs may also have parity partners that were left out above.
            push(np.concatenate([touched, waiting, after[waiting][after[waiting] < n]]))
        alive = token[:n] >= 0
        return token[:n][alive], np.bincount(segment[alive], minlength=len(lengths))

    def encode_units(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids in order, ids per string) of strings split by the pattern."""
        found = [self._split.findall(s) for s in strings]
        numbers: dict[str, int] = {}  # each distinct pre-token is merged once
        which = np.fromiter((numbers.setdefault(piece, len(numbers)) for pieces in found
                             for piece in pieces), np.int64)
        parts = [piece.encode("utf-8", "replace") for piece in numbers]
        ids, per_part = self.merge(np.frombuffer(b"".join(parts), np.uint8),
                                   np.array([len(p) for p in parts], np.int64))
        lengths = per_part[which]
        ends = np.cumsum([0, *map(len, found)])
        total = np.append(0, np.cumsum(lengths))
        return (ids[expand((np.cumsum(per_part) - per_part)[which], lengths)],
                total[ends[1:]] - total[ends[:-1]])

    def encode(self, text: str) -> list[int]:
        return self.encode_units([text])[0].tolist()

    def decode(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=4)
def worker_encoder(path: str) -> tuple[ByteBPE, UnitEncoder]:
    """The vocabulary of a rank file and its unit cache, one of each in a worker process."""
    bpe = ByteBPE.from_file(path)
    return bpe, UnitEncoder(bpe.encode_units)


def shipped(df: DataFrame, path: str) -> str:
    """Send a small vocabulary file to all executors; its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(df: DataFrame, ranks_path: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Token ids of every whole text and the bytes they decode to.

    Returns ``key``, ``token_ids`` (array of int) and ``decoded`` (binary). A null
    text counts as empty and has no ids. Repeated rows each give their row, an
    empty table gives none, and other columns are neither read nor returned.
    """
    bound_batches(df.sparkSession)
    name = shipped(df, ranks_path)
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = pa.schema([("key", pa.int64()), ("token_ids", pa.list_(pa.int32())),
                        ("decoded", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = worker_encoder(SparkFiles.get(name))
        for batch in batches:
            for row, texts, ids, counts in encoder.encode_column(batch.column("text")):
                ends = np.append(0, np.cumsum(counts))
                decoded = [bpe.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(row, len(texts)).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(decoded, pa.binary())], schema=schema)

    return (rows.mapInArrow(run, "key bigint, token_ids array<int>, decoded binary")
            .withColumnRenamed("key", key))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Replace ids and bytes by ``n_tokens`` and SHA-256 digests, for comparing runs and tools."""
    joined = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        *[c for c in encoded.columns if c not in ("token_ids", "decoded")],
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
