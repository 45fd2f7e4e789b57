"""Memory bound for texts that Spark hands to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of a batch, as its rows may be long texts; a limit that the session has set stays."""
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))
