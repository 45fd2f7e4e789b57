"""Positions and running sums in a total order without funnelling rows through one task.

A window with no partition, or with one huge partition, runs in a single
task. Instead the rows are range-partitioned on the (group, order) keys, which
splits even a very large group over many tasks, and materialised once with a
checkpoint so every later step sees the same partitioning. Then:

* a row's position is the number of rows in earlier range partitions (one
  small aggregate with a row per partition) plus its offset inside its
  partition;
* a running sum is the total of the group's earlier range partitions plus a
  running sum inside the (partition, group) block, a window whose partitions
  are at most one range partition in size.

The order keys must be unique within a group, which makes the results
deterministic under task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root


def _ranged(df: DataFrame, keys, num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, adaptive execution sizes the range partitions
    # to the data; the checkpoint below fixes whatever partitioning it picks.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions \
        else df.repartitionByRange(*keys)
    ranged = (ranged
                .sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_in_part", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    # Materialise the partitioned rows once, so the per-partition figures and
    # the rows they are joined back to come from the same partitioning.
    return ranged.checkpoint(eager=True)


def global_positions(df: DataFrame, order_cols, name: str, start: int = 1,
                     num_partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the row's position in ``order_cols`` order, from ``start``."""
    ranged = _ranged(df, list(order_cols), num_partitions)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: a bounded broadcast.
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.col("_offset") + F.col("_in_part") + F.lit(start))
                  .drop("_part", "_in_part", "_offset"))


def group_positions(df: DataFrame, group_cols, order_cols, name: str, start: int = 1,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: position within each group in ``order_cols`` order, from ``start``,
    without gaps (a ``row_number`` that also works for very large groups)."""
    group_cols = list(group_cols)
    positioned = global_positions(df, [*group_cols, *order_cols], "_pos", 0, num_partitions)
    if not group_cols:
        return positioned.withColumn(name, F.col("_pos") + F.lit(start)).drop("_pos")
    first = positioned.groupBy(*group_cols).agg(F.min("_pos").alias("_first"))
    return (positioned.join(first, group_cols)
                      .withColumn(name, F.col("_pos") - F.col("_first") + F.lit(start))
                      .drop("_pos", "_first"))


def running_sum_before(df: DataFrame, group_cols, order_cols, value: str, name: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows in
    ``order_cols`` order (0 for the first row; NULL values count as 0)."""
    return running_before(df, group_cols, order_cols, {name: value}, num_partitions=num_partitions)


def running_before(df: DataFrame, group_cols, order_cols, sums: dict[str, str], latest: dict[str, str] | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Add columns that look back over the group's earlier rows in ``order_cols`` order.

    ``sums`` maps names to columns whose sum they hold (NULL values count as 0), ``latest`` names to columns
    whose latest non-NULL value they hold. With events and questions in one table this is an as-of
    join: both are merged in time order, and even a very large group is split over many tasks.
    """
    group_cols, latest = list(group_cols), latest or {}
    ranged = _ranged(df, [*group_cols, *order_cols], num_partitions)
    block = ["_part", *group_cols]
    place = F.col("_in_part")
    totals = ranged.groupBy(*block).agg(
        *[F.coalesce(F.sum(value), F.lit(0)).alias(f"_sum_{name}") for name, value in sums.items()],
        *[F.max_by(value, F.when(F.col(value).isNotNull(), place)).alias(f"_last_{name}") for name, value in latest.items()])
    earlier = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *block, *[F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_sum_{name}") for name in sums],
        *[F.last(f"_last_{name}", ignorenulls=True).over(earlier).alias(f"_last_{name}") for name in latest])
    if not group_cols:
        offsets = F.broadcast(offsets)  # one row per range partition
    inside = Window.partitionBy(*block).orderBy("_in_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    added = {name: F.col(f"_sum_{name}") + F.coalesce(F.sum(value).over(inside), F.lit(0)) for name, value in sums.items()}
    added |= {name: F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col(f"_last_{name}"))
              for name, value in latest.items()}
    return (ranged.join(offsets, block).withColumns(added)
            .drop("_part", "_in_part", *[f"_sum_{name}" for name in sums], *[f"_last_{name}" for name in latest]))
