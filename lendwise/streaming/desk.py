"""Streams of trade tickets and rate forecasts.

Ticket metrics are appended exactly once per trade_id: the stream drops
repeated trade_ids with Spark's stateful de-duplication (kept in the
checkpoint, so a restart remembers what was processed), and each batch writes
its own folder, overwritten on retry.

Book allocations are restated per book: each batch merges its forecasts into
a forecast store bucketed by book, then recomputes every book of the touched
buckets from all its forecasts so far. Each recomputed book leaves a marker
row, so a bucket whose books all became invalid is still rewritten.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import schemas
from lendwise.config import checkpoint_root
from lendwise.operators import allocation as alloc_ops
from lendwise.operators import tickets as ticket_ops
from lendwise.streaming import store


def start_ticket_metrics_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                                processing_time: str | None = None,
                                max_files_per_trigger: int | None = None):
    """Append metrics of newly arrived trade_ids to ``target``."""
    reader = spark.readStream.schema(schemas.TRADE_TICKETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    tickets = reader.parquet(source).dropDuplicates(["trade_id"])
    metrics = ticket_ops.ticket_metrics(tickets)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(target, f"batch_id={batch_id}"))

    writer = (metrics.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()


def read_ticket_metrics(spark: SparkSession, target: str) -> DataFrame:
    cols = ["trade_id", "position_size", "risk_reward", "shares_used", "total_cost"]
    return spark.read.parquet(target).select(*cols)


class BookStore:
    def __init__(self, base: str):
        self.base = base.rstrip("/")
        self.forecasts = posixpath.join(self.base, "forecasts")
        self.allocation = posixpath.join(self.base, "allocation")

    def read_allocation(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.allocation)
        return rows.where(F.col("ticker").isNotNull()).select(
            "book_id", "ticker", "predicted_rate", "cap", "shares", "alloc_rank")


def merge_forecasts(batch: DataFrame, books: DataFrame, target: BookStore) -> None:
    """Merge a batch of forecasts and restate the books of the touched buckets."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    fields = schemas.RATE_FORECASTS.fieldNames()
    incoming = (alloc_ops.unique_forecasts(batch, fields)
                .withColumn(store.BUCKET, store.bucket_of("book_id"))
                .checkpoint(eager=True))
    buckets = store.touched_buckets(incoming)
    if not buckets:
        return
    stored = store.bucket_rows(spark, target.forecasts, schemas.RATE_FORECASTS, buckets)
    merged = alloc_ops.unique_forecasts(stored.unionByName(incoming), [*fields, store.BUCKET])
    store.replace_buckets(merged, target.forecasts)

    current = store.bucket_rows(spark, target.forecasts, schemas.RATE_FORECASTS, buckets) \
                   .drop(store.BUCKET)
    allocated = alloc_ops.allocate_lending_books(books, current)
    markers = current.select("book_id").distinct().select(
        "book_id", F.lit(None).cast("string").alias("ticker"),
        F.lit(None).cast("double").alias("predicted_rate"), F.lit(None).cast("bigint").alias("cap"),
        F.lit(None).cast("bigint").alias("shares"), F.lit(None).cast("int").alias("alloc_rank"))
    rows = allocated.unionByName(markers).withColumn(store.BUCKET, store.bucket_of("book_id"))
    store.replace_buckets(rows, target.allocation)


def start_book_allocation_stream(spark: SparkSession, source: str, books: DataFrame, target: BookStore,
                                 checkpoint: str, *, processing_time: str | None = None,
                                 max_files_per_trigger: int | None = None):
    """Allocate books as their forecasts arrive, restating a book on every new forecast."""
    reader = spark.readStream.schema(schemas.RATE_FORECASTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_forecasts(batch, books, target)

    writer = (reader.parquet(source).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()
