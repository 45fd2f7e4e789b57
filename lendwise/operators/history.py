"""What the bar feed had delivered at any time in the past.

A bar can have several records: a first delivery, perhaps late, and corrections. Each record gets the
span of time in which it was the known one, from its own arrival until one arrives that wins over it. So a
single pass over the records answers for every past evening.

:func:`evening_forecasts` recomputes only what was different then. An evening's figures for a ticker
equal today's unless one of its bars settled later, or the market's latest dates weren't all known yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root
from lendwise.functions.numeric import nan_to_null, positive_or_null, ratio_change
from lendwise.functions.ordering import running_before
from lendwise.operators import features as feature_ops
from lendwise.operators.allocation import unique_forecasts
from lendwise.operators.bars import BAR_KEY, WIN_ORDER, utc_date
from lendwise.operators.daily import TAIL_DATES
from lendwise.operators.market import ADV_WINDOW
from lendwise.operators.panel import ticker_order, with_synthetic_rate
from lendwise.schemas import LABEL_COLUMN

AS_OF = ("as_of",)


def bar_versions(feed: DataFrame) -> DataFrame:
    """Records that were the known ones of their bar for a time, with ``known_from`` and ``known_until``.

    ``known_until`` is NULL for the record that still is. ``feed`` holds distinct records; if it is
    partitioned by ticker, no rows move.
    """
    stronger = (Window.partitionBy(*BAR_KEY).orderBy(*[F.desc(c) for c in WIN_ORDER])
                .rowsBetween(Window.unboundedPreceding, -1))
    return (feed.select(*BAR_KEY, positive_or_null("close").alias("close"), "volume", *WIN_ORDER)
            .withColumn("known_until", F.min("received_at").over(stronger))
            .where(F.col("known_until").isNull() | (F.col("known_until") > F.col("received_at")))
            .select(*BAR_KEY, "close", "volume", F.col("received_at").alias("known_from"), "known_until"))


def known_calendars(feed: DataFrame, dates: int = TAIL_DATES + 1) -> DataFrame:
    """Per market date ``as_of``: the ``dates`` latest market dates known that evening, latest first.

    ``incomplete`` tells whether a date was missing that has come in since. There is one row per trading day.
    The table is stored, as conditions on its calendars would else be tested for every record of the feed.
    """
    checkpoint_root(feed.sparkSession)
    seen = feed.groupBy("bar_date").agg(F.min(utc_date("received_at")).alias("seen")).checkpoint()
    every = seen.select(F.sort_array(F.collect_list(F.struct("bar_date", "seen")), asc=False)).scalar()

    def latest(keep) -> Column:
        return F.transform(F.slice(F.filter("every", keep), 1, dates), lambda day: day["bar_date"])

    past = seen.select(F.col("bar_date").alias("as_of"), every.alias("every"))
    known = latest(lambda day: (day["bar_date"] <= F.col("as_of")) & (day["seen"] <= F.col("as_of")))
    return past.select("as_of", known.alias("calendar"),
                       (known != latest(lambda day: day["bar_date"] <= F.col("as_of"))).alias("incomplete")).checkpoint()


def unsettled_evenings(versions: DataFrame, calendars: DataFrame) -> DataFrame:
    """(ticker, bars, as_of): the evenings on which something about a ticker differed from today.

    ``bars`` holds all versions of the ticker's bars, at most a few for each trading day.
    """
    days = calendars.select(F.collect_list(F.struct("as_of", "incomplete"))).scalar()
    bar = F.struct("bar_date", "close", "volume", utc_date("known_from").alias("since"), utc_date("known_until").alias("until"))
    late = F.when(F.col("known_until").isNull() & (utc_date("known_from") > F.col("bar_date")),
                  F.struct("bar_date", utc_date("known_from").alias("settled")))
    per_ticker = versions.groupBy("ticker").agg(F.collect_list(bar).alias("bars"), F.collect_list(late).alias("late"))
    open_days = F.filter("days", lambda day: day["incomplete"] | F.exists(
        "late", lambda b: (b["bar_date"] <= day["as_of"]) & (day["as_of"] < b["settled"])))
    return (per_ticker.withColumn("days", days)
            .select("ticker", "bars", F.explode(F.transform(open_days, lambda day: day["as_of"])).alias("as_of")))


def known_panels(evenings: DataFrame, calendars: DataFrame) -> DataFrame:
    """The aligned panel of each ticker and evening over the latest dates known then.

    As in the daily job, the first of the dates stands for all earlier ones: it holds the last close before the others.
    """
    as_of = F.col("as_of")

    def was_known(b: Column) -> Column:
        return (b["bar_date"] <= as_of) & (b["since"] <= as_of) & (b["until"].isNull() | (as_of < b["until"]))

    first = F.element_at("calendar", F.least(F.size("calendar"), F.lit(TAIL_DATES)))
    rows = (evenings.where(F.exists("bars", was_known))
            .join(F.broadcast(calendars.where(F.size("calendar") > 0)), "as_of")  # one row per trading day
            .select("ticker", "as_of", "calendar", F.filter("bars", was_known).alias("known"), first.alias("first"))
            .withColumn("earlier", F.array_max(F.transform(
                F.filter("known", lambda b: (b["bar_date"] < F.col("first")) & b["close"].isNotNull()),
                lambda b: F.struct(b["bar_date"], b["close"].alias("close"))))["close"])
            .withColumn("recent", F.map_from_entries(F.transform(
                F.filter("known", lambda b: b["bar_date"] >= F.col("first")),
                lambda b: F.struct(b["bar_date"], F.struct(b["close"].alias("close"), b["volume"].alias("volume"))))))
            .select("ticker", "as_of", "first", "earlier", "recent", F.explode("calendar").alias("bar_date")))
    bar, before = F.col("recent")[F.col("bar_date")], F.col("bar_date") < F.col("first")
    return rows.select("ticker", "as_of", "bar_date", F.when(before, F.col("earlier")).otherwise(bar["close"]).alias("close"),
                       bar["volume"].alias("volume"))


def evening_forecasts(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stand-in forecasts that differed or may have differed on past evenings.

    Returns the forecasts (as_of, Ticker, PredictedBorrowRate, AvgDailyVolume) and the (as_of, Ticker) they
    cover. A pair without a forecast had none that evening; all other pairs had today's.
    """
    calendars = known_calendars(feed)
    evenings = unsettled_evenings(bar_versions(feed), calendars)
    trailing = ticker_order(*AS_OF).rowsBetween(-(ADV_WINDOW - 1), 0)
    rated = (with_synthetic_rate(known_panels(evenings, calendars), by=AS_OF)
             .select("as_of", F.col("ticker").alias("Ticker"), F.col("bar_date").alias("Date"), F.col("rate").alias(LABEL_COLUMN),
                     F.avg("volume").over(trailing).alias("AvgDailyVolume"),
                     F.max("bar_date").over(Window.partitionBy("ticker", *AS_OF)).alias("latest")))
    forecasts = feature_ops.rate_features(rated, by=AS_OF).where("Date = latest").select(
        "as_of", "Ticker", F.col(LABEL_COLUMN).alias("PredictedBorrowRate"), "AvgDailyVolume")
    return forecasts, evenings.select("as_of", F.col("ticker").alias("Ticker"))


def market_stats_at(forecasts: DataFrame, feed: DataFrame, window: int = ADV_WINDOW) -> DataFrame:
    """Per forecast: close and mean volume that the feed had delivered when it was made, and its own inputs' gaps to them.

    A date is among the ``window`` latest known ones from its first record's arrival until as many later dates have
    arrived. So a record counts in its ticker's mean for one span of time: it adds its volume at
    the start and takes it back at the end. These events and the forecasts are merged in time order, and each forecast
    finds the running sum before it. The close is likewise set and unset. ``feed`` holds distinct records.
    """
    asked = unique_forecasts(forecasts, ("forecast_id", "ticker", "last_close", "avg_daily_volume", "produced_at"))
    seen = feed.groupBy("bar_date").agg(F.min("received_at").alias("seen"))
    every = seen.select(F.collect_list(F.struct("bar_date", "seen"))).scalar()
    later = F.array_sort(F.transform(F.filter("every", lambda day: day["bar_date"] > F.col("bar_date")), lambda day: day["seen"]))
    # One row per trading day: until when it is the latest known date, and until when among the latest ones.
    days = (seen.withColumn("every", every).withColumn("later", later)
            .select("bar_date", "seen", F.get("later", F.lit(0)).alias("last_until"), F.get("later", F.lit(window - 1)).alias("counts_until")))

    # At one time, ends come before starts and both before forecasts.
    end, start, question = (F.lit(n) for n in range(3))
    versions = bar_versions(feed).join(F.broadcast(days), "bar_date")
    none = F.lit(None)

    def events(until: str, value: F.Column, opposite: F.Column, name: str) -> DataFrame:
        stop = F.least("known_until", until)
        spans = versions.where(stop.isNull() | (stop > F.col("known_from")))
        both = F.array(F.struct(F.col("known_from").alias("at"), start.alias("kind"), value.alias(name)),
                       F.struct(stop.alias("at"), end.alias("kind"), opposite.alias(name)))
        return spans.select("ticker", F.inline(both)).where(F.col("at").isNotNull())

    volumes = events("counts_until", F.col("volume"), -F.col("volume"), "volume").where(F.col("volume").isNotNull()) \
        .withColumn("n", F.when(F.col("kind") == start, 1).otherwise(-1))
    closes = events("last_until", F.struct("close"), F.struct(none.cast("double").alias("close")), "priced")
    steps = days.where(F.col("last_until").isNull() | (F.col("last_until") > F.col("seen"))).select(
        F.collect_list(F.struct(F.col("seen").alias("at"), start.alias("kind"), F.col("bar_date").alias("day")))).scalar()
    dates = asked.select("ticker").distinct().select("ticker", F.inline(steps))
    questions = asked.withColumnRenamed("produced_at", "at").withColumn("kind", question)
    merged = questions
    for events_of in (volumes, closes, dates):
        merged = merged.unionByName(events_of, allowMissingColumns=True)
    told = running_before(merged, ["ticker"], ["at", "kind", "forecast_id"], {"total": "volume", "count": "n"},
                          {"known_date": "day", "known": "priced"}).where(F.col("kind") == question)
    known = told.withColumns({"known_close": F.col("known")["close"],
                              "known_volume": F.when(F.col("count") > 0, F.col("total") / F.col("count"))})
    return known.select("forecast_id", "ticker", "known_date", "known_close", "known_volume",
                        ratio_change(nan_to_null("last_close"), "known_close").alias("close_gap"),
                        ratio_change(nan_to_null("avg_daily_volume"), "known_volume").alias("volume_gap"))
