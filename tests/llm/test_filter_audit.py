"""Filter interactions against running the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from lendwise.llm.filter_audit import audit_filters, coalition_weights
from lendwise.llm.jobs import document_filters


def replay(rows, names):
    """(part, order, step) -> kept, removed, redundant, unique fails, marked rows removed; and sums over all orders."""
    steps, sums = {}, {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in permutations(names):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = sum(name in r[1] for r in mine)
                steps[part, "".join(order), step] = (len(left), len(gone), failing - len(gone),
                                                     sum(r[1] == {name} for r in mine), sum(r[2] for r in gone))
                sums[part, name] = sums.get((part, name), 0) + len(gone)
    return steps, sums


def test_steps_and_shares_equal_a_replay(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), {f for f in "PQRS" if rng.random() < 0.3}, rng.random() < 0.4) for _ in range(300)]
    df = spark.createDataFrame([(p, *[(f in fails) or None for f in "PQRS"], m) for p, fails, m in rows],
                               "part string, P boolean, Q boolean, R boolean, S boolean, marked boolean")
    got = audit_filters(df, {f: f for f in "PQRS"}, "part", {"lost": "marked"}).collect()
    steps, sums = replay(rows, "PQRS")
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.lost) for r in got} == steps
    assert all(r.shapley == sums[r.part, r.filter_order[r.step - 1]] for r in got) and len(got) == len(steps)


def test_weights_share_out_everything():
    for n in (2, 5):
        totals = [sum(column) for column in zip(*coalition_weights(n))]
        assert totals[:-1] == [0] * (2 ** n - 1) and totals[-1] > 0


def test_filter_count_is_checked(spark):
    with pytest.raises(ValueError):
        audit_filters(spark.range(1).selectExpr("true A", "'' part"), {"A": "A"}, "part", {})


def test_document_filters(spark):
    varied = " ".join(f"w{i}" for i in range(250))
    rows = [(1, varied, "en"), (2, varied, None), (2, varied, None), (3, None, "en"), (4, "", "de"),
            (5, "same " * 300, "en"), (6, varied + " $\x0b\x1cx", "en"), (7, "ABC " + varied.replace("w", "W"), "fr"),
            (None, varied, "en"), (8, "Same " * 300, "en")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    got = [(r.doc_id, "".join(f for f in "ABCDE" if r[f])) for r in document_filters(df).collect()]
    first, want = {}, []
    for key, text, _ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    for key, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)),
                 key is not None and first[text] < key)
        want.append((key, "".join(f for f, failed in zip("ABCDE", fails) if failed)))
    assert sorted(got, key=repr) == sorted(want, key=repr)
