"""Moving-average crossover signals and their back-test over the aligned panel.

Windows count market dates per ticker; all share one partitioning and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.numeric import rolling_mean, running_product
from lendwise.operators.panel import ticker_order, with_price_returns

SHORT = 5
LONG = 20


def crossover_signal(panel: DataFrame, short: int = SHORT, long: int = LONG) -> DataFrame:
    """Add sma_short, sma_long (full windows only) and signal = 1 when short > long."""
    out = (panel.withColumn("sma_short", rolling_mean("close", ticker_order(), short))
                .withColumn("sma_long", rolling_mean("close", ticker_order(), long)))
    signal = F.when(F.col("sma_short") > F.col("sma_long"), F.lit(1)).otherwise(F.lit(0))
    return out.withColumn("signal", signal.cast("int"))


def strategy_returns(panel: DataFrame, short: int = SHORT, long: int = LONG) -> DataFrame:
    """Add strategy_return (previous signal x today's return, NULL as 0) and the
    cumulative growth of one unit invested."""
    out = crossover_signal(with_price_returns(panel), short, long)
    prev = F.lag("signal", 1).over(ticker_order())
    out = (out.withColumn("prev_signal", prev)
              .withColumn("strategy_return",
                          F.coalesce(F.col("prev_signal") * F.col("price_return"), F.lit(0.0))))
    return out.withColumn("cumulative",
                          running_product(F.lit(1.0) + F.col("strategy_return"), ticker_order()))


def backtest_summary(returns: DataFrame) -> DataFrame:
    """Per ticker: final growth, days in the market, best and worst day."""
    return (returns.groupBy("ticker")
                   .agg(F.max_by("cumulative", "bar_date").alias("final_value"),
                        F.count(F.when(F.col("prev_signal") == 1, True)).cast("int").alias("days_in"),
                        F.max("strategy_return").alias("best_day"),
                        F.min("strategy_return").alias("worst_day")))

