"""Stored versions of the clean bars, and what changed from one to another.

A snapshot keeps its bars by month and, beside them, a digest of every block: the bars of one month whose
tickers fall into one bucket. Most blocks of two versions are equal, so comparing the digests first leaves
only the blocks that differ to be read and compared bar by bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY, VALUES = ["ticker", "bar_date"], ["close", "volume"]
BLOCK = ["month", "bucket"]
BUCKETS = 64
NO_MONTH = "none"


def write_snapshot(bars: DataFrame, path: str) -> None:
    """Store ``bars`` (ticker, bar_date, close, volume; each key once) and their digests, overwriting ``path``."""
    spark = bars.sparkSession
    month = F.coalesce(F.date_format("bar_date", "yyyy-MM"), F.lit(NO_MONTH))
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(BUCKETS)).cast("int")
    (bars.select(*KEY, *VALUES, month.alias("month"), bucket.alias("bucket")).repartition(*BLOCK)
     .write.mode("overwrite").partitionBy("month").parquet(f"{path}/bars"))
    columns = [*KEY, *VALUES, *[F.col(c).isNull() for c in (*KEY, *VALUES)]]  # a hash passes over nulls
    (_read(spark, path).groupBy(*BLOCK)
     .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*columns)).alias("first_half"),
          F.bit_xor(F.xxhash64(F.lit(1), *columns)).alias("second_half"))
     .write.mode("overwrite").parquet(f"{path}/digests"))


def _read(spark: SparkSession, path: str) -> DataFrame:
    """The bars of a snapshot; months are texts, whatever they look like."""
    schema = "ticker string, bar_date date, close double, volume bigint, bucket int, month string"
    return spark.read.schema(schema).parquet(f"{path}/bars")


def differing_blocks(spark: SparkSession, old: str, new: str) -> DataFrame:
    """(month, bucket) of the blocks that aren't equal in two snapshots or are in one only."""
    schema = "month string, bucket int, n bigint, first_half bigint, second_half bigint"
    both = spark.read.schema(schema).parquet(f"{old}/digests", f"{new}/digests")
    return both.groupBy(*both.columns).count().where("count = 1").select(*BLOCK).distinct()


def snapshot_changes(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Every bar that was inserted, changed or deleted between two snapshots, with its values in both."""
    blocks = differing_blocks(spark, old, new)  # at most BUCKETS rows a month
    months = [r.month for r in blocks.select("month").distinct().collect()]

    def rows(path: str, is_new: bool) -> DataFrame:
        return (_read(spark, path).where(F.col("month").isin(months)).join(F.broadcast(blocks), BLOCK, "left_semi")
                .select(*KEY, F.struct(*VALUES).alias("values"), F.lit(is_new).alias("is_new")))

    # Grouping, unlike a join, also matches keys with nulls.
    pairs = rows(old, False).unionByName(rows(new, True)).groupBy(*KEY).agg(
        F.max(F.when(~F.col("is_new"), F.col("values"))).alias("old"), F.max(F.when(F.col("is_new"), F.col("values"))).alias("new"))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (pairs.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*KEY, "change", *[F.col(side)[c].alias(f"{side}_{c}") for c in VALUES for side in ("old", "new")]))
