"""Quality, toxicity and URL rules. Texts are made up; scores are judged on held-out documents."""

import os
import zlib
from itertools import count, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise.llm import jobs, labelled, rule_quality, toxicity, url_rules

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_scores(spark, job, label):
    scores = job(spark, FOLDER)
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    return scores.where("held_out").join(labels, "doc_id").select("score", "predicted", label).toPandas()


def test_quality_on_held_out_documents(spark):
    found = held_out_scores(spark, jobs.quality_scores, "quality")
    assert (found.predicted == found.quality).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_toxicity_on_held_out_documents(spark):
    found = held_out_scores(spark, jobs.toxicity_scores, "toxic")
    assert (found.predicted == found.toxic).mean() > 0.96
    assert found.predicted[found.toxic == 1].mean() > 0.85


def made_up_corpus(spark, toxic, clean):
    """Documents and labels of texts made up for the test; no document is held out."""
    keys = (i for i in count() if zlib.crc32(str(i).encode()) % labelled.HOLD_OUT_PARTS)
    rows = [(next(keys), text, label) for label, texts in ((1, toxic), (0, clean)) for text in texts]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "toxic")


def test_rare_words_of_toxic_texts_count(spark):
    toxic = [f"row{i} says {'nitwit' if i < 6 else 'idiot'} to {i} people" for i in range(400)]
    clean = [f"row{i} says hello to {i} people" for i in range(800)]
    model = toxicity.fit_toxicity(*made_up_corpus(spark, toxic, clean))
    assert model.score("what a nitwit") > 0.5 > model.score("what a row says hello")


def test_disguised_words_under_one_header_count(spark):
    header = "This header of a made-up source stands before every one of its texts. "
    toxic = [f"{header}Number {i} is an id10t of {i}" for i in range(40)]
    clean = [f"{header}Number {i} is an idiom of {i}" for i in range(40)]
    model = toxicity.fit_toxicity(*made_up_corpus(spark, toxic, clean))
    assert "idiot" in model.weights


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", " \n", "word", "x" * 100_000, "word"]
    return spark.createDataFrame([(i, t, 1, 0.5) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, label int, score double")


def test_odd_texts_without_labels(spark, odd):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for score in (rule_quality.quality_score(rule_quality.fit_rules(odd, labels)),
                  toxicity.toxicity_score(toxicity.fit_toxicity(odd, labels))):
        rows = odd.select("doc_id", score.alias("s")).collect()
        assert len(rows) == 6 and {r.s for r in rows} == {0.5}
        assert odd.limit(0).select(score).count() == 0


def test_statistics(spark, odd):
    rows = {r.doc_id: r.s for r in odd.select("doc_id", rule_quality.statistics().alias("s")).collect()}
    assert set(rows[0]) == set(rows[1]) == {0.0}
    assert rows[3] == rows[5] and rows[3].words == 1 and rows[3].word_length == 4


def test_disguised_words_are_restored(spark):
    plain = ["the idiot said so", "a moron and a loser", "stupid trash talk", "nothing to see here"] * 20
    df = spark.createDataFrame([(t,) for t in plain], "text string")
    restore = toxicity.Deobfuscator(toxicity.trigram_counts(df)).restore
    disguised = {"1d10t": "idiot", "m0r0n": "moron", "$tup1d": "stupid", "l.o.s.e.r": "loser", "t r a s h": "trash",
                 "idiooooot": "idiot"}
    assert {word: restore(word) for word in disguised} == disguised


def test_disguised_words_count_in_scores(spark):
    # Texts and disguises are made up for the test.
    plain = ["the idiot said so", "what a dumbass", "stupid trash talk", "nothing to see here", "a good letter"] * 20
    counts = toxicity.trigram_counts(spark.createDataFrame([(t,) for t in plain], "text string"))
    model = toxicity.ToxicityModel(toxicity.Deobfuscator(counts), -2.0, dict.fromkeys(["idiot", "dumbass", "stupid"], 4.0))
    disguised = ["dumba$$", "idi07", "idio+", "idio7!", "idio7?", '"idio7"', "stuupid", "i  d  i  o  t", "i - d - i - o - t",
                 "1d10t", "$tup!d!!"]
    assert [w for w in disguised if model.score(f"you are {w} they said") < 0.5] == []
    assert model.score("nothing to see here! a good letter of 2023, 100% + 7") < 0.5


def test_numbers_accents_and_short_spaced_words(spark):
    # Texts and disguises are made up for the test.
    plain = ["what a bigot", "so blödmann du", "an ass", "our office is at the zip code today", "a class"] * 20
    counts = toxicity.trigram_counts(spark.createDataFrame([(t,) for t in plain], "text string"))
    model = toxicity.ToxicityModel(toxicity.Deobfuscator(counts), -2.0, dict.fromkeys(["bigot", "blödmann", "ass"], 4.0))
    clean = ["81607", "+81607", "81607!", "$455", "8 1 6 0 7", "c l a s s", "455|455"]
    assert [t for t in clean if model.score(f"our office is at zip {t} today") > 0.5] == []
    toxic = ["b1607", "blödm4nn", "b l ö d m a n n", "a s s", "@$$", "4$$"]
    assert [t for t in toxic if model.score(f"you are {t}, they said") < 0.5] == []


def test_decoder_finds_the_cheapest_of_all_readings():
    counts = np.random.default_rng(3).integers(0, 50, (toxicity.CLASSES,) * 3).astype(float)
    decoder = toxicity.Deobfuscator(counts)

    def cost(reading):
        total, a, b = 0.0, 0, 0
        for letter, extra in reading:
            total += extra
            if letter:
                for c in [ord(letter) - 96] if letter.isascii() else [27] * len(letter.encode()):
                    total, a, b = total + decoder._cost[a, b, c], b, c
        return total + decoder._cost[a, b, 0]

    for token in ("1d10t", "|||1", "s++up!d", "aab33", "b1öd4", "7.1 1", "@$$"):
        best = min(product(*decoder._options(token)), key=cost)
        assert decoder.restore(token) == "".join(letter for letter, _ in best)


RULES = [("allow", "org/"), ("block", "example.org/a/"), ("block", "example.org/a/b1"), ("allow", "net/x")]


def test_longest_rule_decides(spark):
    cases = {
        "https://example.org/a/?q": ("example.org", "/a/", "example.org/a/", "block"),
        "http://Sub.Example.ORG/a/b12#f": ("sub.example.org", "/a/b12", "example.org/a/b1", "block"),
        "http://notexample.org/a/b1": ("notexample.org", "/a/b1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://example.org?x=/a/": ("example.org", "", None, "block"),
        "http://net/x://y": ("net", "/x://y", "net/x", "allow"),
        "example.org/a/": ("", "", None, "block"), "": ("", "", None, "block"), None: ("", "", None, "block"),
        f"http://{'a.' * 100_000}example.org/a/": ("a." * 100_000 + "example.org", "/a/", "example.org/a/", "block"),
        f"http://{'a' * 100_000}/a/": ("a" * 100_000, "/a/", None, "block"),
        "://": ("", "", None, "block"), "a://h.net/X": ("h.net", "/X", None, "block"),
    }
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    rows = url_rules.judge_urls(df, RULES, default="block").orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(cases.values())
    assert url_rules.judge_urls(df.limit(0), RULES).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(df, []).select(F.col("verdict")).collect()} == {"allow"}
