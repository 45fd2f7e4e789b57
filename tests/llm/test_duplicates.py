"""Near-duplicate and search operators against brute force. All texts and vectors are made up."""

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lendwise.llm import embedding_dedup, jobs, line_dedup, prefix_forest, simhash
from lendwise.llm.components import connected_components

DOCUMENTS = "doc_id bigint, text string, cell int, lines string"  # two names clash on purpose


def groups(nodes, linked):
    """Smallest node of each node's component, by brute force."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 299), (7, 7)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == groups({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_groups(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "\u00a0", "one", "ONE", "two words"]
    for _ in range(30):
        text = rng.choices(words, k=120)
        texts.append(" ".join(text))
        for _ in range(3):
            text = [*text]
            text[rng.randrange(120)] = "changed"
            texts.append("\n".join(text))
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCUMENTS)
    prints = [simhash.fingerprint(t or "", 3) for t in texts]
    for radius in (0, 2, 3):
        linked = [(i, j) for i in range(len(texts)) for j in range(i)
                  if (prints[i] ^ prints[j]).bit_count() <= radius]
        expected = groups(range(len(texts)), linked)
        rows = simhash.near_duplicate_groups(df, 3, radius).collect()
        assert {r.doc_id: r.component_id for r in rows} == expected
    kept = simhash.one_per_group(df, 3, 3)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.near_duplicate_groups(df.limit(0), 3, 2).count() == 0


def test_groups_without_keys_keep_one_row(spark):
    rows = [(1, "a text with a key", 1, "x"), (None, "a text with a key", 2, "x"), (None, "no key at all here", 3, "x"),
            (None, "No key at  all here", 4, "x"), (None, "no key at all here", 5, "x"), (None, "quite another one", 6, "x"),
            (None, None, 7, "x")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, DOCUMENTS).repartition(3), 3, 2).collect()
    cells = sorted(r.cell for r in kept)
    assert len(cells) == 4 and cells[0] == 1 and cells[1] in (3, 4, 5) and cells[2:] == [6, 7]


def test_simhash_bits_are_majorities():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d e", b"d e a")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 2)
    assert simhash.fingerprint("A b  c\td E a", 3) == expected


def vectors(spark):
    rng = np.random.default_rng(2)
    rows = []
    for group in range(40):
        centre = rng.standard_normal(16)
        rows += [(centre + rng.standard_normal(16) * rng.choice([0, 0.05, 0.12, 0.2])) for _ in range(8)]
    rows = [(i, [float(x) for x in v], int(i % 3)) for i, v in enumerate(rows)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 16, [nan] + [1.0] * 15, [inf] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    rows += [(1100 + i, rows[0][1], label) for i, label in enumerate([0, 0, None, None])]
    return rows, spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(4)


def usable(v):
    return v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and np.any(v)


def test_vector_links_and_groups(spark):
    rows, df = vectors(spark)
    unit = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float))
            for i, v, label in rows if usable(v) and label is not None}
    label = {i: lab for i, _, lab in rows}
    linked = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    expected = groups(label, linked)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df, 0.93).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in pair for pair in linked) for i in label}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert embedding_dedup.near_duplicate_vectors(df.limit(0), 0.93).count() == 0


def test_nearest_vectors(spark):
    rows, df = vectors(spark)
    known = {i: np.float32(v).astype(float) for i, v, _ in rows if usable(v)}
    found = prefix_forest.nearest_vectors(df.where("vec_id % 10 = 0"), df, 5).toPandas()
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        exact = sorted((np.sqrt(((v - known[query]) ** 2).sum()), i) for i, v in known.items() if i != query)
        hits += len({i for _, i in exact[:5]} & set(own.vec_id))
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        distance = {i: d for d, i in exact}
        assert own.score.tolist() == pytest.approx([distance[i] for i in own.vec_id], rel=1e-12)
        assert list(zip(own.score, own.vec_id)) == sorted(zip(own.score, own.vec_id))
    queries = [i for i in known if i % 10 == 0]
    assert set(found.query_id) == set(queries)
    assert hits >= 0.9 * 5 * len(queries)
    few = prefix_forest.nearest_vectors(df.where("vec_id = 1"), df.where("vec_id < 4"), 10)
    assert few.count() == 3
    assert prefix_forest.nearest_vectors(df, df.limit(0), 10).count() == 0


def test_recall_over_all_vectors(spark):
    df = jobs.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "embeddings")
    rows = df.toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    found = prefix_forest.nearest_vectors(df, df, 10).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    found, hits = {r.query_id: r.ids for r in found}, 0
    for i, vector in zip(ids, vectors):
        distance = np.where(ids == i, np.inf, ((vectors - vector) ** 2).sum(1))
        hits += np.isin(found[i], ids[np.argsort(distance)[:10]]).sum()
    assert hits >= 0.93 * 10 * len(ids)


def repeated_by_brute_force(texts, least):
    """Lines of every run of ``least`` words or more that occurs earlier."""
    places = [(d, i, " ".join(line.split())) for d, t in texts for i, line in enumerate(line_dedup.split_lines(t or ""))]
    out = {}
    for p in range(len(places)):
        for q in range(p):
            n = 0
            while (p + n < len(places) and places[p + n][0] == places[p][0] and places[q + n][0] == places[q][0]
                   and places[p + n][2] == places[q + n][2]):
                n += 1
            if sum(len(places[p + k][2].split()) for k in range(n)) >= least:
                out.setdefault(places[p][0], set()).update(places[p + k][1] for k in range(n))
    return {d: sorted(lines) for d, lines in out.items()}


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(12)]
    texts = [(0, None), (1, ""), (2, "\n\n"), (3, "x. " * 30), (4, "no end")]
    for i in range(5, 45):
        chosen = [rng.choice(lines) + rng.choice([". ", ".\n", "\n", "... ", "! ", "? ", ", ", "; "]) for _ in range(rng.randint(1, 14))]
        texts.append((i, " ".join(chosen)))
    texts += [(50, texts[20][1]), (51, texts[20][1] + texts[21][1])]
    texts += [(52 + i, "Own. " + texts[20][1].replace(" ", space)) for i, space in enumerate(["  ", "\t", "\u00a0"])]
    df = spark.createDataFrame([(*t, 1, "x") for t in texts], DOCUMENTS).repartition(3)
    for least in (4, 10, 25):
        found = {r.doc: r.lines for r in line_dedup.repeated_runs(df, least_words=least).collect()}
        assert found == repeated_by_brute_force(texts, least), least


def test_lines_are_looked_up_where_they_are(spark, monkeypatch):
    # Made-up texts. With few bits most lines seem to occur again, which must not change what is found.
    texts = [(i, " ".join(f"line {j} of {i if j % 9 else 'all'}." for j in range(i, i + 400))) for i in range(40)]
    texts += [(40 + i, "Own. " + texts[i][1][900:1900]) for i in range(20)]
    df = spark.createDataFrame([(*t, 1, "x") for t in texts + texts[:5]], DOCUMENTS)
    expected = {r.doc: r.lines for r in line_dedup.repeated_runs(df).collect()}
    assert set(expected) == set(range(40, 60))
    monkeypatch.setattr(line_dedup, "MOST_BITS", line_dedup.LEAST_BITS)
    monkeypatch.setattr(type(df), "join", None)  # the rows of all lines would be shuffled for it
    assert {r.doc: r.lines for r in line_dedup.repeated_runs(df).collect()} == expected


def test_cutting_repeats_keeps_the_first_copy(spark):
    passage = "This invented sentence has seven words. " * 2 + "Another one follows it here. " * 3
    rows = [(2, "Own start. " + passage + "Own end.", 1, "x"), (1, "First. " + passage, 1, "x"),
            (3, passage, 1, "x"), (4, None, 1, "x"), (5, "", 1, "x"), (None, "Own.", 1, "x"),
            (6, "Alone.", 1, "x"), (6, "Alone.", 1, "x")]
    df = spark.createDataFrame(rows, DOCUMENTS)
    left = line_dedup.without_repeats(df, least_words=20)
    assert left.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(1, "First. " + passage), (2, "Own start. Own end."), (4, None), (5, ""), (None, "Own."),
         (6, "Alone."), (6, "Alone.")], key=str)
    assert line_dedup.without_repeats(df.limit(0)).count() == 0


def test_questions_and_exclamations_are_lines(spark):
    passage = "Does this invented question repeat itself here? It surely does so again! " * 3
    df = spark.createDataFrame([(i, own + passage, 1, "x") for i, own in enumerate(["One start! ", "Other start? "])],
                               DOCUMENTS)
    left = {r.doc_id: r.text for r in line_dedup.without_repeats(df).collect()}
    assert left == {0: "One start! " + passage, 1: "Other start? "}


def test_passages_may_begin_and_end_within_a_sentence(spark):
    passage = ("invented words that run on for a while, then some more of them after a comma; and, as such sentences do, "
               "yet another part that closes the long passage made up for this test, ")
    rows = [(0, f"One text has {passage}and ends.", 1, "x"), (1, f"Quite another one, {passage}or goes on.", 1, "x")]
    left = {r.doc_id: r.text for r in line_dedup.without_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert left[0] == rows[0][1]
    assert left[1] == "Quite another one, invented words that run on for a while, or goes on."


def test_unspaced_scripts_count_by_characters(spark):
    passage = "这是为测试而编写的一段重复文字。它没有空格，但是足够长，应当被找到！"
    df = spark.createDataFrame([(0, "第一篇。" + passage, 1, "x"), (1, "另一篇。" + passage, 1, "x")], DOCUMENTS)
    left = {r.doc_id: r.text for r in line_dedup.without_repeats(df).collect()}
    assert left == {0: "第一篇。" + passage, 1: "另一篇。"}


def test_job_digests_the_texts_that_are_left(spark, tmp_path):
    passage = "This invented sentence has six words. " * 5
    rows = [(0, passage, 1, "x"), (1, "Own. " + passage, 1, "x"), (2, passage, 1, "x"), (3, None, 1, "x")]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.repeated_lines, r.rest_digest) for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    digest = {t: xxhash.xxh64_intdigest(t, 42) for t in (passage, "Own. ")}
    signed = {t: d - (d >> 63 << 64) for t, d in digest.items()}
    assert found == {0: (None, signed[passage]), 1: ([1, 2, 3, 4, 5], signed["Own. "]), 2: ([0, 1, 2, 3, 4], None), 3: (None, None)}


def test_copies_are_found_across_partitions(spark):
    # Made-up pieces: one very common, so that it fills several partitions, and one of its own for each document.
    rows = [(doc, 0, line, 3, 7, 7) for doc in range(300) for line in (0, 5)] + [(doc, 0, 9, 3, 8, doc) for doc in range(300)]
    pieces = spark.createDataFrame(rows, "doc bigint, content bigint, line int, size int, head bigint, digest bigint").repartition(5)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = [(r.doc, r.line) for r in line_dedup._later_copies(pieces).collect()]
        twice = [(r.doc, r.line) for r in line_dedup._later_copies(pieces.union(pieces)).collect()]
    finally:
        spark.conf.unset(merging)
    assert sorted(found) == [(doc, line) for doc in range(300) for line in (0, 5)][1:]
    assert sorted(set(twice)) == sorted(found)  # a repeated row is no copy of itself
