"""Exact duplicates against plain grouping of the texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from lendwise.llm.chunk_recipes import exact_duplicates

FOLD = str.maketrans(ascii_uppercase, ascii_lowercase)


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[(text or "").translate(FOLD)].append(key)
    out = []
    for text, keys in groups.items():
        keep = max((k for k in keys if k is not None), default=None)
        out += [(k, keep, len(keys), k == keep, hashlib.sha256(text.encode()).hexdigest()) for k in keys]
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(5)
    passages = [" ".join(rng.choice(["Ärger", "émeute", "plain", "Words", "ÉTÉ"]) for _ in range(n)) + ". "
                for n in (3, 40, 300, 900)]
    texts = ["".join(rng.choice(passages) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    texts += ["x" * 20_000, "x" * 20_001, "", None, "\n", "É", "é", "A\nb", "a\nB"]
    rows = [(i, rng.choice(texts)) for i in range(200)] + [(i + 200, t) for i, t in enumerate(texts)]
    return [*rows, (7, "Twice."), (7, "Twice."), (None, "Nobody's"), (None, "nobody's"), (None, "")]


def test_groups_equal_plain_grouping(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("kept", F.lit("other")).repartition(5)
    assert sorted(map(tuple, exact_duplicates(df).collect()), key=repr) == expected(rows)


def test_chunks_that_share_a_digest_stay_apart(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = exact_duplicates(df, digest=lambda chunk: [F.length(chunk).cast("bigint") % 7])
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
