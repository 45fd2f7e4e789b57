"""From raw documents to packed training sequences, in stages stored as Parquet.

Toxic documents go first, then those of low quality, then passages that repeat
earlier text, then all but one of each group of near copies. The rest is tokenised
and packed. Run it with ``run(spark, folder)``, where ``folder`` holds the tables
``documents`` and ``labels``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.config import table_path
from lendwise.llm import jobs, line_dedup, packing, rule_quality, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(model) < jobs.TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that reach the quality threshold."""
    model = rule_quality.fit_rules(docs, jobs.table(spark, folder, "labels"))
    return docs.where(rule_quality.quality_score(model) >= jobs.QUALITY_THRESHOLD)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines of passages that an earlier document has."""
    return line_dedup.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_per_group(docs, jobs.SHINGLE_WORDS, jobs.SIMHASH_RADIUS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the documents that are left."""
    return packing.pack_documents(docs, jobs.vocabulary(jobs.TOKENIZER_FILE), jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read again."""
    docs, target = jobs.table(spark, folder, "documents"), table_path(spark, folder, f"corpus-{uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
