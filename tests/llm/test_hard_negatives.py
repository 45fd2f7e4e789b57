"""Hard negatives against scores of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from lendwise.llm import hard_negatives as mining


def brute_force(rows, anchors, positives=5, negatives=3, least=50, most=95):
    out = []
    for key, label, vector in anchors:
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), k, g) for k, g, other in rows if k != key)
        same, others = ([(-s, k) for s, k, g in scored if (g == label) == own] for own in (True, False))
        for score, positive in same[:positives]:
            fitting = [(s, k) for s, k in others if least * score <= 100 * s <= most * score][:negatives]
            out += [(key, positive, rank, k, score, s) for rank, (s, k) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.fixture
def small_blocks(monkeypatch):
    for name, size in {"BLOCK_ROWS": 16, "TILE_ANCHORS": 8, "ZONES": 5, "HELD_TILES": 2}.items():
        monkeypatch.setattr(mining, name, size)


@pytest.mark.parametrize("spread", [3, 60, 2 ** 28])
def test_equals_brute_force(spark, small_blocks, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread, (6, 5))
    labels = rng.integers(0, 6, 300)
    vectors = centres[labels] + rng.integers(-spread // 2, spread // 2 + 1, (300, 5))
    rows = [(i, int(g), v.tolist()) for i, (g, v) in enumerate(zip(labels, vectors))]
    rows += [(i + 300, 2, rows[0][2]) for i in range(60)] + [(500, 9, [0] * 5), (501, 9, [-1] * 5), rows[17]]
    odd = [(None, 1, [1] * 5), (600, None, [1] * 5), (601, 1, None), (602, 1, [1, None, 1, 1, 1]), (603, 1, [1, 1]), (604, 1, [])]
    schema = "vec_id bigint, label int, embedding array<bigint>"
    df = spark.createDataFrame(rows + odd, schema).selectExpr("*", "'other' AS score").repartition(4)
    anchors = [r for r in rows if r[0] % 10 == 0]
    got = mining.hard_negatives(spark.createDataFrame(anchors + odd, schema), df)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, anchors)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id bigint, label int, embedding array<bigint>")
    assert mining.hard_negatives(empty, empty).collect() == []


def test_neighbours_on_the_curve_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = mining.hilbert_keys(cells, 3)
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
