"""Tokenizers, packing and token counts against the libraries whose vocabularies they use."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lendwise.llm import byte_bpe, packing, token_counts
from lendwise.llm.token_units import UnitEncoder, cut_units

SCHEMA = "doc_id bigint, text string, key string, token_ids string"  # two names clash on purpose
ODD_TEXTS = [None, "", " ", "a  b", "a\n \nb", " \n\t x ", "don't 'll 's", "é" * 300, "日本語 テキスト", "a" * 5000,
             "=" * 3001, "ab" * 2000, "😀 😀😀", "<|endoftext|>", "x\u00a0 \u2028y", "same text", "same text"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBPE.from_file(vocabulary("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(bpe):
    ranks = {token: rank for rank, token in enumerate(bpe.token_bytes)}
    return tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "k", "t") for i, t in enumerate(ODD_TEXTS)], SCHEMA).repartition(3)


def test_ids_equal_the_library_on_random_text(bpe, reference):
    rng = random.Random(3)
    parts = ["a", "b", "the", "ing", " ", " ", "\n", ".", "=", "-", "é", "10", "'s", "\t", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(500)]
    texts += ["".join(rng.choices("aeinthgsr=-", k=3000)) for _ in range(10)]
    encoder = UnitEncoder(bpe.encode_units)
    encoder.prepare(texts)
    ids, counts = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == \
        [reference.encode_ordinary(t) for t in texts]


def test_units_rejoin_to_the_text():
    for text in ODD_TEXTS[1:]:
        assert " ".join(cut_units(text)) == text


def test_encoded_table(documents, reference):
    rows = byte_bpe.encode_documents(documents, vocabulary("byte_bpe_50k.tiktoken")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_digests(documents, reference):
    encoded = byte_bpe.encode_documents(documents, vocabulary("byte_bpe_50k.tiktoken"))
    for row in byte_bpe.token_digests(encoded).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        ids = " ".join(map(str, reference.encode_ordinary(text)))
        assert row.ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packed_pieces_hold_every_id_once(spark, documents):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    more = spark.createDataFrame([(100 + i, "word " * (i * 37 % 5000), "k", "t") for i in range(200)], SCHEMA)
    table = documents.unionByName(more).repartition(2)
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    pieces = packing.pack_documents(table, vocabulary("byte_bpe_50k.json"), 1).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        expected = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == expected
        assert set(own.doc_tokens) == {len(expected)}
    assert pieces.doc_id.nunique() == len(texts)
    padding = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        padding += sequence.context.iloc[0] - sequence.length.sum()
        assert sequence.length.sum() <= sequence.context.iloc[0]
    assert padding < 2 * max(packing.TIERS)  # one open window for each of two tasks


def test_section_counts_add_up(documents, reference):
    for boundary in token_counts.BOUNDARY_RULES:
        rows = token_counts.count_section_tokens(documents, vocabulary("byte_bpe_50k.tiktoken"),
                                                 ["text", "key"], boundary=boundary).toPandas()
        for doc_id, own in rows.sort_values("section").groupby("doc_id"):
            whole = (ODD_TEXTS[doc_id] or "") + "\nk"
            assert "".join(whole[a:b] for a, b in zip(own.start_char, own.end_char)) == whole
            assert own.n_tokens.sum() == len(reference.encode_ordinary(whole))
            assert own.field.tolist() == ["text"] * (len(own) - 1) + ["key"]


def test_a_token_over_a_border_follows_the_rule(spark):
    table = spark.createDataFrame([(1, "a\n\n\nb")], "doc_id bigint, text string")  # "\n\n" is one token
    counts = {rule: [r.n_tokens for r in token_counts.count_section_tokens(
        table, vocabulary("byte_bpe_50k.tiktoken"), boundary=rule).orderBy("section").collect()]
        for rule in token_counts.BOUNDARY_RULES}
    assert counts["first"] != counts["last"]
    assert sum(counts["first"]) == sum(counts["last"])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert byte_bpe.encode_documents(empty, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
    assert packing.pack_documents(empty, vocabulary("byte_bpe_50k.json"), 1).count() == 0
    assert token_counts.count_section_tokens(empty, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
