"""How filters that run one after another share their removals.

What a filter removes depends on which filters ran before it. All of that follows from one
small table: how many rows each coalition of filters removes together. Differences between its
entries are the removals of a step in any order. A filter's removals summed over all orders, its Shapley
value times their number, solve a least-squares problem over the coalitions, weighted by the
Shapley kernel and constrained to share out exactly what all filters remove. The problem's
matrix is the same for every table, so it is solved once, in rationals, and applied as whole-number weights.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solution of ``matrix @ x = right`` by elimination, exactly."""
    rows = [a + b for a, b in zip(matrix, right)]
    for at in range(len(rows)):
        pivot = next(i for i in range(at, len(rows)) if rows[i][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for i in range(len(rows)):
            if i != at:
                rows[i] = [x - rows[i][at] * y for x, y in zip(rows[i], rows[at])]
    return [row[len(matrix):] for row in rows]


def coalition_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters the weight of every coalition's removals in the filter's sum over all orders.

    A coalition is a number whose set bits are its filters. The normal equations of the weighted
    least squares are bordered by the constraint and its multiplier.
    """
    coalitions, full = range(2 ** n), 2 ** n - 1
    matrix = [[Fraction(0)] * n + [Fraction(1)] for _ in range(n)] + [[Fraction(1)] * n + [Fraction(0)]]
    right = [[Fraction(0)] * len(coalitions) for _ in range(n)] + [[Fraction(c == full) for c in coalitions]]
    for coalition in coalitions[1:-1]:
        members = [i for i in range(n) if coalition >> i & 1]
        kernel = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            right[i][coalition] += kernel
            for j in members:
                matrix[i][j] += kernel
    return [[int(weight * factorial(n)) for weight in row] for row in _solve(matrix, right)[:n]]


def audit_filters(rows: DataFrame, filters: dict[str, str], part: str, marks: dict[str, str]) -> DataFrame:
    """One row for each value of ``part``, order of the filters and step.

    ``filters`` maps one-letter names to boolean columns that are true where a row fails the
    filter, ``marks`` names of results to boolean columns: each counts the marked rows that a step removes.
    A null in either counts as false. Besides these, a row holds ``filter_order``, ``step`` from 1, and the number of
    rows ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing no other filter) and ``shapley`` (the filter's removals summed over all
    orders). An empty table gives no rows. There may be up to seven filters, as every order is listed.
    """
    names, n = "".join(filters), len(filters)
    if not 2 <= n <= 7 or len(names) != n:
        raise ValueError("two to seven filters with names of one letter are needed")
    failed = sum((F.when(F.col(column), 1 << i).otherwise(0) for i, column in enumerate(filters.values())), F.lit(0))
    fails = rows.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(column)).alias(name) for name, column in marks.items()])

    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removals = (fails.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** n - 1))))
                .groupBy("part", "coalition")
                .agg(F.sum("rows").alias("all"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("rows", *marks)]))
    table = (removals.groupBy("part").agg(F.max("all").alias("all"), F.sort_array(F.collect_list(
        F.struct("coalition", "rows", *marks))).alias("by")))
    shares = [sum((F.col("by")[c]["rows"] * w for c, w in enumerate(weights) if w), F.lit(0))
              for weights in coalition_weights(n)]

    def place(name: F.Column) -> F.Column:
        return F.instr(F.lit(names), name) - 1

    def members(first: F.Column) -> F.Column:
        """The coalition of the first filters of an order."""
        return F.aggregate(F.slice(F.split("filter_order", ""), F.lit(1), first), F.lit(0),
                           lambda found, name: found + F.call_function("shiftleft", F.lit(1), place(name)))

    orders = ",".join(map("".join, permutations(names)))
    steps = (table.withColumn("shares", F.array(*shares))
             .withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
             .withColumn("before", members(F.col("step") - 1)).withColumn("after", members(F.col("step")))
             .withColumn("own", F.col("after") - F.col("before")))

    def removed(coalition: str | F.Column, of: str = "rows") -> F.Column:
        return F.get("by", F.col(coalition) if isinstance(coalition, str) else coalition)[of]

    here = removed("after") - removed("before")
    everyone = F.lit(2 ** n - 1)
    return steps.select(
        "part", "filter_order", "step", (F.col("all") - removed("after")).alias("kept"), here.alias("removed"),
        (removed("own") - here).alias("redundant"),
        (removed(everyone) - removed(everyone - F.col("own"))).alias("unique_fails"),
        *[(removed("after", m) - removed("before", m)).alias(m) for m in marks],
        F.get("shares", place(F.substring("filter_order", F.col("step"), F.lit(1)))).alias("shapley"))
