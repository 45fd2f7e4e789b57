"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLD_OUT_PARTS = 5


def held_out(key: str = "doc_id") -> F.Column:
    """True for the fifth of the keys that no classifier learns from."""
    part = F.crc32(F.col(key).cast("string").cast("binary")) % HOLD_OUT_PARTS
    return F.coalesce(part == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents that aren't held out.

    The choice depends on the keys alone. So few keys go to every executor, and
    the documents are not shuffled.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
