"""Walk-forward back-test of the rate model: one model a year, trained on what was known before it.

Every year's model sees only rows whose outcome lies before the year, so the training window grows by a
year each time and no model is scored on dates that it has learned from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.allocation import allocate_single_book
from lendwise.operators.model import RateModel, predict_rates, train_rate_model
from lendwise.schemas import FEATURE_COLUMNS, LABEL_COLUMN


def next_day_rows(features: DataFrame) -> DataFrame:
    """Feature rows whose next market date is known, with that date's rate as ``label`` and their ``year``."""
    return (features.where(F.col("NextDate").isNotNull() & F.col("NextRate").isNotNull())
            .select("Date", "Ticker", *FEATURE_COLUMNS, F.col(LABEL_COLUMN).alias("last_rate"), "AvgDailyVolume",
                    "NextDate", F.col("NextRate").alias("label"), F.year("Date").alias("year")))


def train_yearly_models(rows: DataFrame, **params) -> dict[int, RateModel]:
    """A model for every year of ``rows`` that has earlier rows to learn from.

    The driver sees only the list of years. Each model is fitted by the whole cluster, so they follow one another.
    """
    models = {}
    for year, in rows.select("year").distinct().orderBy("year").collect():
        earlier = rows.where(F.year("NextDate") < year)
        if not earlier.isEmpty():
            models[year] = train_rate_model(earlier, label="label", **params)
    return models


def yearly_results(rows: DataFrame, models: dict[int, RateModel]) -> DataFrame:
    """Per year with a model: squared errors and lending income of its forecasts, beside naive and perfect ones.

    Every date is allocated once for each of the three forecasts, all in one pass. Income counts the rates that came
    true on the next market date.
    """
    schema = ("year int, n_train bigint, n_dates bigint, model_mse double, last_rate_mse double, model_income double, "
              "last_rate_income double, perfect_income double")
    if not models:
        return rows.sparkSession.createDataFrame([], schema)
    scored = reduce(DataFrame.unionByName, (predict_rates(model, rows.where(F.col("year") == year), out="model")
                                            for year, model in models.items()))
    forecasts = {"model": F.col("model"), "last_rate": F.col("last_rate"), "perfect": F.col("label")}
    tried = F.explode(F.array(*[F.struct(F.lit(name).alias("forecast"), value.alias("PredictedBorrowRate"))
                                for name, value in forecasts.items()]))
    filled = allocate_single_book(
        scored.select("year", "Date", "Ticker", "label", "AvgDailyVolume", tried.alias("tried"))
              .select("*", "tried.*").drop("tried"), by=("Date", "forecast"))

    def of(name: str, value) -> F.Column:
        return F.when(F.col("forecast") == name, value)

    error = (F.col("PredictedBorrowRate") - F.col("label")) ** 2
    income = F.col("label") * F.col("AllocationShares")
    results = filled.groupBy("year").agg(
        F.count_distinct("Date").alias("n_dates"),
        *[F.avg(of(name, error)).alias(f"{name}_mse") for name in ("model", "last_rate")],
        *[F.sum(of(name, income)).alias(f"{name}_income") for name in forecasts])
    # Rows by the year of their outcome; there is one row a year, so the running sum is short.
    trained = rows.groupBy(F.year("NextDate").alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    sizes = (results.select("year").join(trained, F.col("outcome") < F.col("year"))
             .groupBy("year").agg(F.sum("rows").alias("n_train")))
    return results.join(sizes, "year").select(*[part.split()[0] for part in schema.split(", ")])
