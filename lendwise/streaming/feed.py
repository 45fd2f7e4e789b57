"""Keeping clean bars and the rate panel current from the bar feed.

Each micro-batch merges its records into the stored winning records by
(ticker, bar_date) under the revision rule, so replays change nothing and late
records or corrections land wherever they belong. Only the months that a batch has bars of are rewritten.

From the bars that a batch really changed follow the dates on which a ticker's rate can
differ (see :func:`affected_ranges`). Only those are computed again, from the stored closes just
before them; all other rows of the rate panel keep their values.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import schemas
from lendwise.config import checkpoint_root
from lendwise.functions.numeric import positive_or_null
from lendwise.operators import bars as bar_ops
from lendwise.operators import panel as panel_ops
from lendwise.streaming import store

CALENDAR_SCHEMA = T.StructType([T.StructField("bar_date", T.DateType())])
TICKER_SCHEMA = T.StructType([T.StructField("ticker", T.StringType())])
#: The rate panel as stored, with the last known close of every date, from which later rates can go on.
STORED_RATES = T.StructType([*schemas.RATE_PANEL.fields, T.StructField("filled_close", T.DoubleType())])
#: Rows after a changed close whose rates still depend on it.
RATE_MEMORY = panel_ops.VOL_WINDOW


class FeedStore:
    """Folder layout of the tables a feed stream maintains."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")
        self.winners = posixpath.join(self.base, "bars_by_month")
        self.calendar = posixpath.join(self.base, "calendar")
        self.changes = posixpath.join(self.base, "changed_bars")
        self.quarantine_log = posixpath.join(self.base, "bar_quarantine_log")
        self.rates = posixpath.join(self.base, "rates_by_month")
        self.tickers = posixpath.join(self.base, "tickers")

    def clean_bars(self, spark: SparkSession) -> DataFrame:
        """The current clean bars."""
        winners = store.read_store(spark, self.winners, schemas.BAR_FEED).drop(store.BUCKET)
        return bar_ops.clean_winners(winners)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The current quarantine: unusable records that still win their bar."""
        winners = store.read_store(spark, self.winners, schemas.BAR_FEED).drop(store.BUCKET)
        return bar_ops.quarantine_reasons(winners)

    def rate_panel(self, spark: SparkSession) -> DataFrame:
        """The stored rate panel."""
        return store.read_store(spark, self.rates, STORED_RATES).select(*schemas.RATE_PANEL.fieldNames())

    def known_tickers(self, spark: SparkSession) -> DataFrame:
        """All tickers that have bars."""
        if not store.path_exists(spark, self.tickers):
            return spark.createDataFrame([], TICKER_SCHEMA)
        return spark.read.schema(TICKER_SCHEMA).parquet(self.tickers)

    def market_dates(self, spark: SparkSession) -> DataFrame:
        if not store.path_exists(spark, self.calendar):
            return spark.createDataFrame([], CALENDAR_SCHEMA)
        return spark.read.schema(CALENDAR_SCHEMA).parquet(self.calendar)


def changed_bars(incoming: DataFrame, target: FeedStore, fresh: bool = False) -> DataFrame:
    """The ``incoming`` winners that beat the stored record of their bar, or are its first.

    ``old_close`` is the stored clean close; ``new_date`` and ``new_ticker`` mark bars whose date
    or ticker the store has not seen.
    """
    spark = incoming.sparkSession
    key, order = list(bar_ops.BAR_KEY), bar_ops.WIN_ORDER
    stored = store.read_store(spark, target.winners, schemas.BAR_FEED)
    stored = stored.limit(0) if fresh else stored.where(F.col(store.BUCKET).isin(store.touched_buckets(incoming)))
    old = stored.select(*key, F.struct(*order).alias("old"), positive_or_null("close").alias("old_close"))
    dates = target.market_dates(spark).withColumn("old_date", F.lit(True))
    tickers = target.known_tickers(spark).withColumn("old_ticker", F.lit(True))
    return (incoming.join(old, key, "left").where(F.col("old").isNull() | (F.struct(*order) > F.col("old")))
            .join(dates.limit(0) if fresh else dates, "bar_date", "left")
            .join(tickers.limit(0) if fresh else tickers, "ticker", "left")
            .select(*incoming.columns, "old_close", F.col("old_date").isNull().alias("new_date"),
                    F.col("old_ticker").isNull().alias("new_ticker")))


def merge_bar_records(records: DataFrame, target: FeedStore, batch_id: int | None = None, fresh: bool = False) -> DataFrame:
    """Merge raw feed records into the stored winners; returns the bars that this changed.

    With a ``batch_id`` the changes are written down before anything else. So a batch that stopped midway and runs
    again knows what it changed the first time. With ``fresh`` the records replace the stored tables instead.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    fields = schemas.BAR_FEED.fieldNames()
    incoming = (bar_ops.winning_records(records.select(*fields))
                .withColumn(store.BUCKET, store.month_bucket_of("ticker", "bar_date")).checkpoint())
    if batch_id is None:
        changes = changed_bars(incoming, target, fresh).checkpoint()
    else:
        path = posixpath.join(target.changes, f"batch_id={batch_id}")
        if not store.path_exists(spark, posixpath.join(path, "_SUCCESS")):
            changed_bars(incoming, target, fresh).write.mode("overwrite").parquet(path)
        changes = spark.read.parquet(path)
    buckets = store.touched_buckets(changes)
    if not buckets and not fresh:
        return changes

    won = changes.select(*fields, store.BUCKET)
    stored = store.bucket_rows(spark, target.winners, schemas.BAR_FEED, [] if fresh else buckets)
    kept = stored.join(won, list(bar_ops.BAR_KEY), "left_anti").select(*won.columns)
    store.replace_buckets(won.unionByName(kept), target.winners, whole=fresh)
    if batch_id is not None:
        bar_ops.quarantine_reasons(won).write.mode("overwrite").parquet(
            posixpath.join(target.quarantine_log, f"batch_id={batch_id}"))
    for path, name, known in ((target.calendar, "bar_date", target.market_dates(spark)),
                              (target.tickers, "ticker", target.known_tickers(spark))):
        seen = changes.select(name).distinct()
        every = seen if fresh else known.unionByName(seen).distinct()
        every.checkpoint().write.mode("overwrite").parquet(path)
    return changes


def new_date_runs(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """(first, last): places in the ``calendar`` of new market dates, those that follow one another as one run.

    So a ticker has a row for each run and not for each date.
    """
    firsts = F.filter("new", lambda place: ~F.array_contains("new", place - 1))
    lasts = F.filter("new", lambda place: ~F.array_contains("new", place + 1))
    return (changes.where("new_date").select("bar_date").distinct().join(calendar, "bar_date")
            .select(F.array_sort(F.collect_list("place")).alias("new"))
            .select(F.inline(F.arrays_zip(firsts.alias("first"), lasts.alias("last")))))


def affected_ranges(changes: DataFrame, bars: DataFrame, tickers: DataFrame, calendar: DataFrame) -> DataFrame:
    """(ticker, first, last): the runs of market dates, as places in the ``calendar``, whose rates may have changed.

    A changed close counts until the ticker's next known close, and in the rates of the ten rows after that. A new market
    date adds a row for every ticker and counts in the ten rows after it. A new ticker needs
    all rows. Overlapping runs are merged. ``bars`` are the clean bars after the change.
    """
    end = calendar.select(F.max("place")).scalar()
    following = panel_ops.ticker_order().rowsBetween(1, Window.unboundedFollowing)
    priced = changes.where(~positive_or_null("close").eqNullSafe(F.col("old_close"))).select("ticker", "bar_date")
    until = (bars.join(priced.select("ticker").distinct(), "ticker", "left_semi")
             .withColumn("next", F.min(F.when(F.col("close").isNotNull(), F.col("bar_date"))).over(following))
             .join(priced, ["ticker", "bar_date"], "left_semi").select("ticker", "bar_date", "next"))
    places = F.broadcast(calendar)  # one row per trading day
    by_price = (until.join(places, "bar_date")
                .join(places.select(F.col("bar_date").alias("next"), F.col("place").alias("next_place")), "next", "left")
                .select("ticker", F.col("place").alias("first"), (F.col("next_place") - 1 + RATE_MEMORY).alias("last")))
    by_date = (tickers.crossJoin(F.broadcast(new_date_runs(changes, places)))
               .select("ticker", "first", (F.col("last") + RATE_MEMORY).alias("last")))
    by_ticker = changes.where("new_ticker").select("ticker", F.lit(0).alias("first"), F.lit(None).cast("int").alias("last"))
    runs = by_price.unionByName(by_date).unionByName(by_ticker.distinct()).withColumn(
        "last", F.least(F.coalesce("last", end), end))

    before = Window.partitionBy("ticker").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    up_to = before.rowsBetween(Window.unboundedPreceding, 0)
    apart = F.col("first") > F.coalesce(F.col("reach"), F.lit(-2)) + 1
    return (runs.withColumn("reach", F.max("last").over(before)).withColumn("run", F.count_if(apart).over(up_to))
            .groupBy("ticker", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def restate_rates(spark: SparkSession, target: FeedStore, changes: DataFrame, fresh: bool = False) -> None:
    """Bring the stored rate panel up to date with bars that changed; other rows keep their stored values."""
    earliest = changes.select(F.min("bar_date")).first()[0]
    if earliest is None:
        return
    sorted_dates = target.market_dates(spark).select(F.sort_array(F.collect_list("bar_date")).alias("dates"))
    calendar = sorted_dates.select(F.posexplode("dates").alias("place", "bar_date")).checkpoint()
    tickers = target.known_tickers(spark)
    bars = store.read_store(spark, target.winners, schemas.BAR_FEED).where(
        F.col(store.BUCKET) >= (earliest.year * 12 + earliest.month) * store.MONTH_BUCKETS)
    bars = bar_ops.clean_winners(bars).select("ticker", "bar_date", "close", "volume")

    # The rows to compute, and before each run as many as its first rate looks back.
    wanted = (affected_ranges(changes, bars, tickers, calendar)
              .select("ticker", "first", F.explode(F.sequence(F.greatest(F.col("first") - RATE_MEMORY, F.lit(0)), "last"))
                      .alias("place"))
              .groupBy("ticker", "place").agg(F.max(F.col("place") >= F.col("first")).alias("affected"))
              .join(F.broadcast(calendar), "place")
              .withColumn(store.BUCKET, store.month_bucket_of("ticker", "bar_date")).checkpoint())
    stored = store.bucket_rows(spark, target.rates, STORED_RATES, [] if fresh else store.touched_buckets(wanted))
    before = stored.select(F.col("Ticker").alias("ticker"), F.col("Date").alias("bar_date"), F.col("filled_close").alias("known"))
    panel = (wanted.join(bars, ["ticker", "bar_date"], "left").join(before, ["ticker", "bar_date"], "left")
             .withColumn("close", F.when(F.col("affected"), F.col("close")).otherwise(F.col("known"))))
    rates = (panel_ops.with_synthetic_rate(panel).where("affected")
             .select(F.col("bar_date").alias("Date"), F.col("ticker").alias("Ticker"), F.col("rate").alias("SyntheticBorrowRate"),
                     "filled_close", store.BUCKET))
    touched = store.touched_buckets(wanted.where("affected"))
    done = wanted.where("affected").select(F.col("ticker").alias("Ticker"), F.col("bar_date").alias("Date"))
    kept = stored.where(F.col(store.BUCKET).isin(touched)).join(done, ["Ticker", "Date"], "left_anti")
    store.replace_buckets(rates.unionByName(kept), target.rates, whole=fresh)


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bar feed as a stream of records from Parquet files landing at ``source``."""
    reader = spark.readStream.schema(schemas.BAR_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_feed_stream(spark: SparkSession, source: str, target: FeedStore, checkpoint: str, *,
                      rates: bool = False, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None):
    """Start the feed stream: merge bars, and restate the rates they change if ``rates`` is set.

    With ``processing_time`` (for example ``"15 seconds"``) the query keeps
    running; without it, it processes what has
    arrived and stops. The checkpoint makes restarts resume exactly where the
    last committed batch ended.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        changes = merge_bar_records(batch, target, batch_id)
        if rates:
            restate_rates(batch.sparkSession, target, changes)

    writer = (feed_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()
