"""Token counts per field and section of a document from one encoding of the whole.

Counting each part by itself gives other numbers than the tokens a model reads,
because a token may span the border of two parts. Here the document is encoded once, every
token keeps its span, and spans are joined to the parts' intervals. A token that
crosses a border belongs to the part named by the ``boundary`` rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.batches import bound_batches
from lendwise.llm.byte_bpe import shipped, worker_encoder

BOUNDARY_RULES = ("first", "last")
NEWLINE = 10


def count_section_tokens(df: DataFrame, ranks_path: str, fields: Sequence[str] = ("text",),
                         key: str = "doc_id", boundary: str = "first") -> DataFrame:
    """One row per line of every field: its span in characters and its number of tokens.

    A document is its fields joined by newlines, null fields as empty; a section is
    one line of it, with the newline that ends it. Returns ``key``, ``field`` (the
    column's name), ``section`` (from 0 within the document), ``start_char``,
    ``end_char`` and ``n_tokens``. With the rule "first" a token counts for the section of its
    first byte, with "last" for that of its last, so a document's counts always
    add up to its tokens. An empty document has one empty section. Repeated rows
    each give their sections.
    """
    if boundary not in BOUNDARY_RULES:
        raise ValueError(f"boundary must be one of {BOUNDARY_RULES}, not {boundary!r}")
    bound_batches(df.sparkSession)
    name, names = shipped(df, ranks_path), list(fields)
    columns = [f"field_{i}" for i in range(len(names))]
    rows = df.select(F.col(key).cast("bigint").alias("key"),
                     *[F.col(f).alias(c) for f, c in zip(names, columns)])
    schema = pa.schema([("key", pa.int64()), ("field", pa.string()), ("section", pa.int32()),
                        ("start_char", pa.int64()), ("end_char", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = worker_encoder(SparkFiles.get(name))
        for batch in batches:
            whole = pc.binary_join_element_wise(*[batch.column(c) for c in columns], "\n", null_handling="replace")
            field_lines = np.cumsum([pc.fill_null(pc.count_substring(batch.column(c), "\n"), 0).to_numpy(zero_copy_only=False)
                                     + 1 for c in columns], axis=0)
            for row, chosen, ids, counts in encoder.encode_column(whole):
                data = np.frombuffer("".join(chosen).encode("utf-8", "replace"), np.uint8)
                token_ends = np.cumsum(bpe.token_lengths[ids])
                token_at = token_ends - (bpe.token_lengths[ids] if boundary == "first" else 1)
                text_ends = np.append(0, token_ends)[np.cumsum(counts)]
                text_starts = np.append(0, text_ends[:-1])
                # A section starts with its document and after each newline; the
                # first of two equal starts is that of an empty document.
                lines = np.flatnonzero(data == NEWLINE) + 1
                starts = np.concatenate([text_starts, lines])
                owner = np.concatenate([np.arange(len(chosen)),
                                        np.searchsorted(text_ends, lines - 1, side="right")])
                order = np.lexsort((starts, owner))
                starts, owner = starts[order], owner[order]
                ends = np.append(starts[1:], len(data))
                n_tokens = np.searchsorted(token_at, ends) - np.searchsorted(token_at, starts)
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                first = np.searchsorted(owner, np.arange(len(chosen)))
                section = np.arange(len(owner)) - first[owner]
                field = (section >= field_lines[:, row + owner]).sum(axis=0)
                base = chars[text_starts[owner]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column("key").to_numpy(zero_copy_only=False)[row + owner], pa.int64()),
                     pa.array(np.array(names)[field]), pa.array(section, pa.int32()),
                     pa.array(chars[starts] - base), pa.array(chars[ends] - base),
                     pa.array(n_tokens)], schema=schema)

    return (rows.mapInArrow(run, "key bigint, field string, section int, start_char bigint, "
                                 "end_char bigint, n_tokens bigint")
            .withColumnRenamed("key", key))
