"""The daily allocation, refreshed every few seconds from newly arrived bars.

The stream's keyed state holds each ticker's winning bars by month. So a batch is merged without reading
any stored bars: only the months of its records are looked up. A daily allocation needs few bars of a ticker, its
tail: the latest ones and the last close before them. The state hands on the tails that a batch
changed, and a small table keeps those of all tickers. Predictions and shares come from that table alone, however
long the history is.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lendwise.functions.numeric import positive_or_null
from lendwise.operators import allocation as alloc_ops
from lendwise.operators import market as market_ops
from lendwise.operators import model as model_ops
from lendwise.operators.daily import TAIL_DATES, latest_feature_rows
from lendwise.streaming.feed import feed_stream
from lendwise.streaming.store import VersionedTable

#: Bars of a tail. The latest market dates of all tickers together are then among the tails' dates.
TAIL_BARS = TAIL_DATES + 1
DEFAULT_REFRESH_SECONDS = 15
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

TAIL = "ticker string, day int, close double, volume bigint"
PREDICTIONS = "Ticker string, PredictedBorrowRate double, LastClose double, AvgDailyVolume double"
ALLOCATION = "Ticker string, PredictedBorrowRate double, AllocationShares bigint"
#: A month's bars: one element for each bar in every array.
_MONTH = ("days array<int>, revisions array<int>, arrivals array<bigint>, records array<bigint>, closes array<double>, "
          "volumes array<bigint>")

_RECORD = {"month": int, "day": int, "revision": int, "arrival": int, "record_id": int, "close": float, "volume": int}


class TailProcessor(StatefulProcessor):
    """Merges a ticker's new records into its months and returns its tail if that may have changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.months = handle.getMapState("months", "month int", _MONTH)
        self.span = handle.getValueState("span", "first int, last int")

    def _bars(self, month: int) -> dict[int, tuple]:
        """day -> (revision, arrival, record, close, volume)"""
        if not self.months.containsKey((month,)):
            return {}
        days, *columns = self.months.getValue((month,))
        return dict(zip(days, zip(*columns)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        touched: dict[int, dict[int, tuple]] = {}
        changed = False
        for batch in rows:
            # A column of whole numbers with gaps arrives as floats, which the state's arrays would drop.
            columns = [[None if pd.isna(v) else kind(v) for v in batch[c].tolist()] for c, kind in _RECORD.items()]
            for month, day, *bar in zip(*columns):
                if month not in touched:
                    touched[month] = self._bars(month)
                known = touched[month].get(day)
                if known is None or tuple(bar[:3]) > known[:3]:
                    touched[month][day] = tuple(bar)
                    changed = True
        if not changed:
            return
        for month, bars in touched.items():
            self.months.updateValue((month,), (list(bars), *map(list, zip(*bars.values()))))
        first, last = self.span.get() if self.span.exists() else (min(touched), max(touched))
        first, last = min(first, *touched), max(last, *touched)
        self.span.update((first, last))

        tail: list[tuple] = []
        priced = False  # whether the last close before the latest bars is found
        for month in range(last, first - 1, -1):
            for day, bar in sorted((touched[month] if month in touched else self._bars(month)).items(), reverse=True):
                if len(tail) < TAIL_BARS or bar[3] is not None:
                    priced = len(tail) >= TAIL_BARS
                    tail.append((key[0], day, bar[3], bar[4]))
                if priced:
                    break
            if priced:
                break
        frame = pd.DataFrame(tail, columns=["ticker", "day", "close", "volume"])
        yield frame.astype({"day": "int32", "close": "float64", "volume": "Int64"})

    def close(self) -> None:
        pass


class AllocationStore:
    """Folder layout of the tables that the refresh keeps current."""

    def __init__(self, base: str):
        self.tails, self.predictions, self.allocation = (
            VersionedTable(posixpath.join(base, name)) for name in ("tails", "predictions", "allocation"))

    def read_predictions(self, spark: SparkSession) -> DataFrame:
        return self.predictions.read(spark, PREDICTIONS)

    def read_allocation(self, spark: SparkSession) -> DataFrame:
        return self.allocation.read(spark, ALLOCATION)


def daily_predictions(bars: DataFrame, model=None) -> DataFrame:
    """Predictions with LastClose and AvgDailyVolume for the latest market date
    of ``bars``. Without a model the latest rate stands in for the forecast."""
    latest = latest_feature_rows(bars)
    if model is None:
        predictions = latest.withColumnRenamed("SyntheticBorrowRate", "PredictedBorrowRate")
    else:
        predictions = model_ops.predict_rates(model, latest, out="PredictedBorrowRate")
    return market_ops.attach_market_stats(predictions.select("Ticker", "PredictedBorrowRate"), market_ops.market_stats(bars))


def refresh_allocation(changed: DataFrame, target: AllocationStore, batch_id: int, model=None) -> None:
    """Put the ``changed`` tails in place of the tickers' old ones, then replace predictions and allocation."""
    spark = changed.sparkSession
    changed = changed.persist()  # taken from the state once
    try:
        old = target.tails.read(spark, TAIL, before=batch_id)
        others = old.join(changed.select("ticker").distinct(), "ticker", "left_anti")
        tails = target.tails.publish(others.unionByName(changed), batch_id)
    finally:
        changed.unpersist()
    bars = tails.withColumn("bar_date", F.date_from_unix_date("day")).drop("day")
    predictions = target.predictions.publish(daily_predictions(bars, model), batch_id)
    allocation = alloc_ops.allocate_single_book(predictions)
    target.allocation.publish(allocation.select("Ticker", "PredictedBorrowRate", "AllocationShares"), batch_id)


def start_allocation_refresh(spark: SparkSession, source: str, target: AllocationStore, checkpoint: str, model=None, *,
                             refresh_seconds: int | None = DEFAULT_REFRESH_SECONDS, max_files_per_trigger: int | None = None):
    """Keep predictions and the daily allocation current, every ``refresh_seconds`` (5 to 60), as
    new bar files land at ``source``. With None it processes what has arrived and stops."""
    if refresh_seconds is not None and not 5 <= refresh_seconds <= 60:
        raise ValueError("refresh_seconds must be between 5 and 60")
    day = F.unix_date("bar_date")
    records = feed_stream(spark, source, max_files_per_trigger).select(
        "ticker", (F.year("bar_date") * 12 + F.month("bar_date")).alias("month"), day.alias("day"), "revision",
        F.unix_micros("received_at").alias("arrival"), "record_id", positive_or_null("close").alias("close"), "volume")
    tails = records.groupBy("ticker").transformWithStateInPandas(TailProcessor(), TAIL, "Update", "None")
    writer = (tails.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: refresh_allocation(batch, target, batch_id, model)))
    writer = writer.trigger(availableNow=True) if refresh_seconds is None else \
        writer.trigger(processingTime=f"{refresh_seconds} seconds")
    before = spark.conf.get(PROVIDER_KEY, None)
    spark.conf.set(PROVIDER_KEY, ROCKS_DB)  # map state needs it; a query keeps the setting it started with
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_KEY)
        else:
            spark.conf.set(PROVIDER_KEY, before)
