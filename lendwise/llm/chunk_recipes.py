"""Exact duplicates by content-defined chunks.

Texts are cut at sentence ends, so equal passages give equal chunks wherever they
stand. Each distinct chunk gets an identifier, verified by comparing the chunks that
share a digest. A document is then the ordered list of its chunks' identifiers, its
recipe, and two texts are equal exactly when their recipes are. Chunks travel once, after
each task has dropped its repeats; from then on only recipes do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root

#: A chunk has at least 1,024 characters and ends at the next sentence end, or after 8,192; the last is what remains.
CHUNK_PATTERN = r"(?s).{1024}[^.!?\n]{0,7167}+[.!?\n]?|.+"
#: A text is common if it makes up at least this part of all rows, so there are at most as many common texts.
COMMON_PART = 1000

Digest = Callable[[Column], Sequence[Column]]


def fold_ascii(text: str | Column) -> Column:
    """The text with A-Z in lower case and nothing else changed."""
    text = F.col(text) if isinstance(text, str) else text
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def chunk_digest(chunk: Column) -> list[Column]:
    """128 bits of a chunk, as two numbers."""
    return [F.xxhash64(chunk), F.xxhash64(chunk, F.lit(1))]


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def _clashing_chunks(texts: DataFrame, digest: Digest) -> DataFrame | None:
    """One row, ``numbers``: a number from 1 for each chunk whose digest a smaller, different chunk has.

    None if every digest stands for a single chunk, as any that this module's own digest meets should.
    """
    chunk = F.col("chunk")
    marked = texts.select(F.explode(_chunks(F.col("text"))).alias("chunk")).select(F.array(*digest(chunk)).alias("digest"), "chunk")
    distinct = marked.groupBy("digest", "chunk").agg(F.count(F.lit(1)).alias("n"))
    clashing = distinct.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest").checkpoint()
    if clashing.isEmpty():
        return None
    ranked = (marked.join(clashing, "digest", "left_semi").distinct()
              .withColumn("number", F.row_number().over(Window.partitionBy("digest").orderBy("chunk")) - 1))
    return (ranked.where("number > 0")
            .agg(F.map_from_entries(F.collect_list(F.struct("chunk", F.col("number").cast("bigint")))).alias("numbers")))


def text_recipes(df: DataFrame, key: str = "doc_id", text: str = "text", digest: Digest = chunk_digest) -> DataFrame:
    """(key, recipe, text_sha256) of every row; recipes are equal exactly if the texts are, A-Z in lower case."""
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), fold_ascii(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    clashing = _clashing_chunks(rows, digest)
    rows = rows.withColumn("numbers", F.lit(None).cast("map<string,bigint>") if clashing is None else clashing.scalar())

    def identifier(chunk: Column) -> Column:
        return F.array(*digest(chunk), *([] if clashing is None else [F.coalesce(F.col("numbers")[chunk], F.lit(0))]))

    return rows.select("key", F.flatten(F.transform(_chunks(F.col("text")), identifier)).alias("recipe"),
                       F.sha2("text", 256).alias("text_sha256"))


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", digest: Digest = chunk_digest) -> DataFrame:
    """Every row's key with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are after A-Z are lower-cased; a null text counts as empty. Of equal
    texts the row with the largest key stays. Rows that repeat this key all stay, as they are one document. A
    row without a key stays only if no row of its group has one. An empty table gives no rows,
    and other columns are not read.
    """
    recipes = text_recipes(df, key, text, digest).checkpoint()
    groups = recipes.groupBy("recipe").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Rows of common texts find their group in a broadcast of at most COMMON_PART rows; so no task gets a whole group.
    common = F.col("group_size") * COMMON_PART >= recipes.select(F.count(F.lit(1))).scalar()
    few = F.broadcast(groups.where(common))
    found = recipes.join(few, "recipe").unionByName(
        recipes.join(few, "recipe", "left_anti").join(groups.where(~common), "recipe"))
    return found.select(F.col("key").alias(key), "keep_id", "group_size",
                        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
