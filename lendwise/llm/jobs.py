"""Jobs over a folder of tables: each applies one operator with production settings.

Every function takes the session and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings``, and reads the whole table it is about. The
tokenizer jobs also need vocabulary files, in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root
from lendwise.llm import (byte_bpe, chunk_recipes, embedding_dedup, filter_audit, hard_negatives, line_dedup, packing, prefix_forest,
                          rule_quality, simhash, token_counts, toxicity, url_rules)
from lendwise.llm.labelled import held_out

RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
END_ID = 1

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS, SIMHASH_RADIUS = 3, 2
COSINE = 0.93
NEIGHBOURS, QUERY_STEP = 10, 100
ANCHOR_STEP = 50

#: The longest rule that fits a URL decides.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_verdict(documents: DataFrame, score: F.Column, threshold: float) -> DataFrame:
    return (documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = table(spark, folder, "documents")
    model = rule_quality.fit_rules(documents, table(spark, folder, "labels"))
    return _with_verdict(documents, rule_quality.quality_score(model), QUALITY_THRESHOLD)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return url_rules.judge_urls(table(spark, folder, "pages"), URL_RULES)


def token_id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    encoded = byte_bpe.encode_documents(table(spark, folder, "documents"), vocabulary(RANKS_FILE))
    return byte_bpe.token_digests(encoded)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels"))
    return _with_verdict(documents, toxicity.toxicity_score(model), TOXICITY_THRESHOLD)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary(TOKENIZER_FILE), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near copies of every vector, within its label."""
    return embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), COSINE)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors found for every hundredth key."""
    vectors = table(spark, folder, "embeddings")
    return prefix_forest.nearest_vectors(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors, NEIGHBOURS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat a passage of an earlier one, and a digest of the text without them.

    The digest is null where no text is left.
    """
    cut = line_dedup.cut_repeats(table(spark, folder, "documents"))
    return cut.select("row.doc_id", F.col("lines").alias("repeated_lines"),
                      F.when(F.col("rest").isNotNull(), F.xxhash64("rest")).alias("rest_digest"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens in every line of every document."""
    return token_counts.count_section_tokens(table(spark, folder, "documents"), vocabulary(RANKS_FILE))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z, and the document of each that stays."""
    return chunk_recipes.exact_duplicates(table(spark, folder, "documents"))


def document_filters(documents: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, ``lang`` and, in columns A to E, the filters that it fails.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 3% of the characters are in A-Z.
    D: it has one of the symbols #$%&*|. E: a document with a smaller doc_id has the same text. A null text
    counts as empty. A document without a doc_id never fails E and makes no other fail it.
    """
    checkpoint_root(documents.sparkSession)
    measured = (documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
                .withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
                .select("doc_id", "lang", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("distinct"),
                        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"), F.length("text").alias("characters"),
                        F.col("text").rlike("[#$%&*|]").alias("D"), F.unhex(F.sha2("text", 256)).alias("digest"))
                .withColumns({"A": F.col("n") < 200, "B": 100 * F.col("distinct") < 50 * F.col("n"),
                              "C": 100 * F.col("capitals") > 3 * F.col("characters")})
                .select("doc_id", "lang", "A", "B", "C", "D", "digest").checkpoint())  # read twice, measured once
    first = (measured.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    return (measured.join(first, ["digest", "doc_id"], "left")
            .withColumn("E", F.col("first").isNull() & F.col("doc_id").isNotNull()).drop("digest", "first"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order, by language, and how much of that was good or toxic."""
    labels = (table(spark, folder, "labels").where(F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")))
    rows = (document_filters(table(spark, folder, "documents")).join(labels, "doc_id", "left")
            .withColumn("lang", F.coalesce("lang", F.lit(""))))
    return filter_audit.audit_filters(rows, {name: name for name in "ABCDE"}, "lang",
                                      {"good_lost": "good", "toxic_lost": "toxic"})


def contrast_rows(embeddings: DataFrame) -> DataFrame:
    """Usable rows with components as whole 256ths; every seventh key has the next of ten labels, as label noise."""
    component = F.col("embedding").cast("array<double>")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return (embeddings.select("vec_id", shifted.alias("label"), component.alias("embedding"))
            .where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
            .withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 256.0))))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth key, rows of other labels that score nearly as high as its nearest rows of its own."""
    rows = contrast_rows(table(spark, folder, "embeddings"))
    return hard_negatives.hard_negatives(rows.where(F.col("vec_id") % ANCHOR_STEP == 0), rows)
