"""The whole corpus pipeline over documents of the test data with odd rows added."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir


@pytest.fixture
def folder(spark, tmp_path):
    """Documents with a dotted column name, rows without a text or a key, and a copy in other spacing."""
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    best = documents.join(spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").where("quality = 1 AND toxic = 0"), "doc_id") \
        .where(F.length("text") > 3000).orderBy("doc_id").first()
    odd = [(10 ** 6, None), (10 ** 6 + 1, ""), (None, "No key here."), (None, None), (10 ** 6 + 2, best.text.replace(" ", "  "))]
    more = spark.createDataFrame(odd, "doc_id bigint, text string")
    documents.unionByName(more, allowMissingColumns=True).withColumn("meta.lang", F.col("lang")) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{data_dir('sf0.01')}/labels.parquet", f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_pipeline_keeps_clean_documents_once(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas().set_index("doc_id")
    kept = set(pieces.doc_id.dropna().astype(int))
    assert 10 ** 6 + 2 not in kept
    for wrong in (labels.toxic == 1, labels.quality == 0):
        # Most go, even though so few labels make for weak classifiers; their accuracy has tests of its own.
        assert len(kept & set(labels[wrong].index)) < wrong.sum() / 3
    assert len(kept) > 0.5 * ((labels.toxic == 0) & (labels.quality == 1)).sum()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    whole = 0
    for doc_id, own in pieces.dropna(subset="doc_id").sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids[-1] == 1 and len(ids) == own.doc_tokens.iloc[0]
        whole += tokenizer.decode(ids[:-1]) == texts[doc_id]
    assert whole > 0.5 * len(kept)  # the others lost a repeated passage


def test_empty_table(spark, folder, tmp_path):
    empty = tmp_path / "empty"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
