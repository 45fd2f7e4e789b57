"""Encode texts by looking up whole space-separated units in a bounded cache.

The split pattern of the byte-level vocabularies never joins text across a
space that a visible character follows: the space always opens the next match.
Texts can therefore be cut before each such space and every distinct unit
encoded once, whatever tokenizer does the encoding. A worker keeps the ids of
the units it has met, so a common word costs one dictionary lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space that another space or the end follows: only then do cuts differ from str.split.
_INNER_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")

MAX_CACHED_UNITS = 400_000
MAX_CACHED_CHARS = 8_000_000
#: Bytes of text whose new units are learned together, and whose ids are looked up together.
LEARNED_BYTES, LOOKED_UP_BYTES = 4_000_000, 2_000_000
#: New units handed to the tokenizer at a time.
ENCODED_UNITS = 50_000


def cut_units(text: str) -> list[str]:
    """The text's units; each but the first stands for itself with a space before it."""
    return _CUT.split(text) if _INNER_SPACE.search(text) else text.split(" ")


def parts(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, list[str]]]:
    """Consecutive parts of a string column, of about ``max_bytes`` bytes or one long text each.

    Yields the row that a part starts at and its texts, nulls as empty texts.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(column):
        held = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, held + max_bytes, side="right")))
        yield start, [text or "" for text in column.slice(start, end - start).to_pylist()]
        start = end


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the ranges [start, start + length), one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class UnitEncoder:
    """Token ids of whole texts through a cache of units.

    ``encode_units`` maps a list of strings to (all ids in order, ids per string).
    A cache that would exceed ``MAX_CACHED_UNITS`` units or ``MAX_CACHED_CHARS``
    characters forgets what the texts at hand don't have, which bounds a worker's memory.
    """

    def __init__(self, encode_units: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode_units = encode_units
        self._codes: dict = {}
        self._chars = 0
        self._ids = np.empty(0, np.int32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)

    def _forget(self, needed: set) -> None:
        """Keep only the units in ``needed``."""
        keys = [key for key in needed if key in self._codes]
        codes = np.fromiter(map(self._codes.__getitem__, keys), np.int64, len(keys))
        self._lengths = self._lengths[codes]
        self._ids = self._ids[expand(self._starts[codes], self._lengths)]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._codes = dict(zip(keys, range(len(keys))))
        self._chars = sum(len(key) for key in keys)

    def _learn(self, keys: list) -> None:
        strings = [" " + key if isinstance(key, str) else key[0] for key in keys]
        ids, lengths = self._encode_units(strings)
        lengths = np.asarray(lengths, np.int64)
        self._codes.update(zip(keys, range(len(self._codes), len(self._codes) + len(keys))))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._ids = np.concatenate([self._ids, np.asarray(ids, np.int32)])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._chars += sum(map(len, strings))

    def prepare(self, texts: list[str]) -> None:
        """Encode the units of ``texts`` that the cache lacks, all in one call.

        Call it with the texts of one or more ``encode`` calls that follow.
        """
        seen: set = set()
        for text in texts:
            first, *rest = cut_units(text)
            seen.update(rest)
            seen.add((first,))
        new = [key for key in seen if key not in self._codes]
        if len(self._codes) + len(new) > MAX_CACHED_UNITS or self._chars > MAX_CACHED_CHARS:
            self._forget(seen)
        for start in range(0, len(new), ENCODED_UNITS):
            self._learn(new[start:start + ENCODED_UNITS])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of prepared texts in order, and the number of ids of each text."""
        units = [cut_units(text) for text in texts]
        for parts in units:
            parts[0] = (parts[0],)
        codes = np.fromiter(map(self._codes.__getitem__, chain.from_iterable(units)), np.int64)
        lengths = self._lengths[codes]
        per_text = np.add.reduceat(lengths, np.cumsum([0, *map(len, units)])[:-1]) if texts \
            else np.empty(0, np.int64)
        return self._ids[expand(self._starts[codes], lengths)], per_text

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, list[str], np.ndarray, np.ndarray]]:
        """Encode a string column part by part: (first row, texts, all ids, ids per text)."""
        for first, texts in parts(column, LEARNED_BYTES):
            self.prepare(texts)
            for row, some in parts(pa.array(texts, pa.large_string()), LOOKED_UP_BYTES):
                yield first + row, some, *self.encode(some)
