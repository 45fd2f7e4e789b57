"""Keyed Parquet tables that streaming batches merge into.

A table is partitioned by a bucket number: a hash of its key or, for dated rows, the
month and a hash, so that a day's batch stays within a month. A batch
rewrites only the buckets its keys fall in, with Spark's dynamic partition
overwrite, so a batch costs the size of the touched buckets rather than the
whole table. The merged rows are checkpointed before they are written back,
which cuts the lineage to the files being replaced; the write is therefore
safe to retry, and rerunning a batch after a failure gives the same table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.config import checkpoint_root

BUCKET = "bucket"
DEFAULT_BUCKETS = 64
MONTH_BUCKETS = 8


def bucket_of(*keys, buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def month_bucket_of(key: str, date, buckets: int = MONTH_BUCKETS):
    """Bucket of a dated row; all buckets of a month are greater than those of earlier months."""
    date = F.col(date) if isinstance(date, str) else date
    return (F.year(date) * 12 + F.month(date)) * buckets + bucket_of(key, buckets=buckets)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows (with their bucket column), empty if nothing is stored yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def touched_buckets(rows: DataFrame) -> list[int]:
    """Distinct bucket ids of ``rows``: at most the bucket count, never data."""
    return sorted(r[0] for r in rows.select(BUCKET).distinct().collect())


def replace_buckets(merged: DataFrame, path: str, whole: bool = False) -> None:
    """Overwrite exactly the buckets present in ``merged`` (all of them with ``whole``)."""
    checkpoint_root(merged.sparkSession)
    stable = merged.repartition(BUCKET).checkpoint(eager=True)  # so that each bucket is one file
    (stable.write.mode("overwrite")
           .option("partitionOverwriteMode", "static" if whole else "dynamic")
           .partitionBy(BUCKET)
           .parquet(path))


def bucket_rows(spark: SparkSession, path: str, schema: T.StructType, buckets: list[int]) -> DataFrame:
    """Stored rows of the given buckets (partition-pruned read)."""
    stored = read_store(spark, path, schema)
    return stored.where(F.col(BUCKET).isin(buckets)) if buckets else stored.limit(0)


class VersionedTable:
    """A table that is replaced as a whole: each version gets its own folder, so readers never find files missing.

    Readers take the newest complete version. A version written again, as by a retried batch, replaces itself. Of the
    versions that this object wrote, the two newest stay; older ones are removed.
    """

    def __init__(self, path: str):
        self.path, self._written = path, []

    def _folder(self, version: int) -> str:
        return posixpath.join(self.path, f"version={version:012d}")

    def publish(self, df: DataFrame, version: int) -> DataFrame:
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(self._folder(version))
        self._written = [v for v in self._written if v != version] + [version]
        while len(self._written) > 2:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder(self._written.pop(0)))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return spark.read.parquet(self._folder(version))

    def read(self, spark: SparkSession, schema: T.StructType | str, before: int | None = None) -> DataFrame:
        """The newest version, or the newest one older than ``before``; empty if there is none."""
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.path, "version=*", "_SUCCESS"))
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = sorted(f.getPath().getParent().getName() for f in found)
        if before is not None:
            folders = [f for f in folders if f < posixpath.basename(self._folder(before))]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(posixpath.join(self.path, folders[-1]))
