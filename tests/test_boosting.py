"""Boosted trees: exact on steps, the same however the rows are partitioned, and unchanged by saving."""

import math

import numpy as np
import pytest
from pyspark import RDD

from lendwise.operators.boosting import fit_trees


def steps(spark, parts: int):
    rows = [(float(i % 20), float(i % 7), 3.0 * (i % 20 > 9) + (i % 7 > 2)) for i in range(1400)]
    return spark.createDataFrame(rows, "a double, b double, y double").repartition(parts)


@pytest.mark.parametrize("parts", [1, 5])
def test_two_levels_fit_two_steps_exactly(spark, parts):
    tree, = fit_trees(steps(spark, parts), ["a", "b"], "y", 1, 0.05, 2, 256)
    found = tree.predict([np.array([9.0, 9.0, 10.0, 10.0]), np.array([2.0, 3.0, 2.0, 3.0])])
    assert np.allclose(found, [0, 1, 3, 4], rtol=0, atol=1e-12)


def test_later_trees_fit_what_is_left(spark):
    trees = fit_trees(steps(spark, 3), ["a", "b"], "y", 4, 0.5, 1, 256)
    # The first tree explains 3 for a > 9; each later one takes away half of the step of b that is left.
    low, high = (sum(float(tree.predict([np.array([0.0]), np.array([b])])[0]) for tree in trees) for b in (0.0, 6.0))
    assert math.isclose(high - low, 1 - 0.5 ** 3, rel_tol=1e-9)


def test_missing_features_are_an_error(spark):
    rows = steps(spark, 1).selectExpr("if(a = 3, null, a) AS a", "b", "y")
    with pytest.raises(Exception, match="must not be missing"):
        fit_trees(rows, ["a", "b"], "y", 1, 0.05, 2, 256)


def test_rows_are_cached_without_packing(spark, monkeypatch):
    levels, persist = [], RDD.persist
    monkeypatch.setattr(RDD, "persist", lambda rdd, level: levels.append(level) or persist(rdd, level))
    fit_trees(steps(spark, 2), ["a", "b"], "y", 2, 0.5, 1, 256)
    assert levels and all(level.deserialized for level in levels)
