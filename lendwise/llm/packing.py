"""Pack tokenised documents into training sequences of several context sizes.

Each document's tail below the longest context is routed to the smallest tier
that holds it, so short documents train in short windows and are seldom cut.
Long windows are packed first; the gap that a document leaves is filled with the
longest shorter pieces that fit, and a last piece is cut to close it exactly. So
every window but the last of a task is full. Consecutive windows of one tier form
step groups of equal token budget, so that training steps take equally long.

Packing happens in the task that reads the documents: there is no shuffle, and a
task that runs again makes the same sequences.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendwise.llm.batches import bound_batches
from lendwise.llm.byte_bpe import SPLIT_PATTERN, shipped

#: Context sizes in tokens, ascending. Powers of two.
TIERS = (256, 512, 1024, 2048)
#: Tokens of one training step: each tier's step group has as many.
STEP_TOKENS = 65_536
#: Documents are packed in lots of about this many tokens, which bounds a task's memory.
LOT_TOKENS = 2_000_000

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, context int, step_group bigint")


def byte_characters() -> dict[int, int]:
    """Byte to character as byte-level vocabularies write it: printable bytes stay, others follow 255."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer file in an encoder that needs no cache; one in a worker process.

    Its ids are merge ranks, so both give the same ids. Special tokens' strings in a text are ordinary text.
    """
    byte_of = {character: byte for byte, character in byte_characters().items()}
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    ranks = {bytes(byte_of.get(ord(c), ord(c)) for c in token): rank for token, rank in vocabulary.items()}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(path: str, text: str) -> np.ndarray:
    """The text's ids. Runs of white space too long for the encoder's pattern take the file's own, slower tokenizer."""
    try:
        return worker_tokenizer(path).encode_to_numpy(text, disallowed_special=())
    except ValueError:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


class TierPacker:
    """Turns (document, start, length) pieces into sequences; keeps what fills no window yet."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tuple(sorted(tiers))
        # Per tier: (length, document, start), ascending, so bisect finds the best fit.
        self.waiting: list[list[tuple[int, int, int]]] = [[] for _ in self.tiers]

    def route(self, document: int, start: int, length: int) -> None:
        insort(self.waiting[bisect_left(self.tiers, length)], (length, document, start))

    def _take(self, room: int, top: int) -> tuple[int, int, int] | None:
        """The longest waiting piece of at most ``room`` tokens from tiers up to ``top``."""
        for tier in range(top, -1, -1):
            if at := bisect_right(self.waiting[tier], (room, float("inf"), 0)):
                return self.waiting[tier].pop(at - 1)
        return None

    def _fill(self, top: int) -> list[tuple[int, int, int]]:
        """Pieces of one window of tier ``top``: the longest that fit, then one cut to size."""
        room, pieces = self.tiers[top], []
        while room and (piece := self._take(room, top)):
            pieces.append(piece)
            room -= piece[0]
        if room and (longer := next((w for w in self.waiting[:top + 1] if w), None)):
            length, document, start = longer.pop(0)
            pieces.append((room, document, start))
            self.route(document, start + room, length - room)
        return pieces

    def windows(self, last: bool = False) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """(context size, pieces) of every full window, the longest tier first.

        What can't fill a window of its tier waits for more documents, or with
        ``last`` goes to the longest windows, of which the final one isn't full.
        """
        for top in range(len(self.tiers) - 1, -1, -1):
            while self.waiting[top] and self._held(top) >= self.tiers[top]:
                yield self.tiers[top], self._fill(top)
        if last:
            for piece in [p for tier in self.waiting for p in tier]:
                self.waiting[-1].append(piece)
            for tier in self.waiting[:-1]:
                tier.clear()
            self.waiting[-1].sort()
            while self.waiting[-1]:
                yield self.tiers[-1], self._fill(len(self.tiers) - 1)

    def _held(self, top: int) -> int:
        total = 0
        for tier in self.waiting[top::-1]:
            for piece in tier:
                total += piece[0]
                if total >= self.tiers[top]:
                    return total
        return total


def pack_documents(df: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id",
                   text: str = "text", tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence: see ``PIECES``.

    A document is its text's ids and ``end_id``; a null or empty text is only
    that id. ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    numbers, ``start`` counts the document's ids before it, ``offset`` those before
    it in its sequence. ``context`` is the size to which the sequence is padded. Rows
    with the same key are packed each by itself, an empty table gives no rows, and
    columns beside the two named ones are not read.
    """
    bound_batches(df.sparkSession)
    name = shipped(df, tokenizer_path)
    rows = df.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    fields = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context",
              "step_group")
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(),
             pa.int32(), pa.int64()]
    schema = pa.schema(list(zip(fields, types)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        packer = TierPacker(tiers)
        first_id = TaskContext.get().partitionId() << 33  # leaves 2**33 sequences to each task
        documents: dict[int, tuple[int, np.ndarray]] = {}  # of pieces not packed yet
        made = dict.fromkeys(packer.tiers, 0)
        sequence = number = held = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out: list[tuple] = []
            for context, pieces in packer.windows(last):
                group = first_id + made[context] * context // step_tokens * len(made) \
                    + packer.tiers.index(context)
                offset = 0
                for length, document, start in pieces:
                    owner, ids = documents[document]
                    out.append((owner, start, length, ids[start:start + length].tobytes(), len(ids),
                                first_id + sequence, offset, context, group))
                    offset += length
                made[context] += 1
                sequence += 1
            waiting = {piece[1] for tier in packer.waiting for piece in tier}
            for document in [d for d in documents if d not in waiting]:
                del documents[document]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), types)], schema=schema)

        for batch in batches:
            for owner, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                ids = np.append(token_ids(path, text.as_py() or ""), end_id).astype("<u4")
                documents[number] = owner, ids
                longest, length = packer.tiers[-1], len(ids)
                for start in range(0, length, longest):
                    packer.route(number, start, min(longest, length - start))
                number += 1
                held += length
                if held >= LOT_TOKENS:
                    yield from packed(last=False)
                    held = 0
        yield from packed(last=True)

    return rows.mapInArrow(run, PIECES)
