"""Forecast of each city's mean temperature a day ahead, learned from the collected readings.

A city may report daily or a few times a year. So a linear model weighs what is known by the
evening before: the last daily mean and the mean of all earlier ones, each with the season and hours that
it was taken in, and the season of the day to come. The last day counts for less the longer ago it is.
"""

from __future__ import annotations

from datetime import date
from math import pi

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.functions import utc_date
from cityscope.plans.inputs import flat_readings
from cityscope.session import fresh_dir
from cityscope.sinks.tables import write_overwrite
from cityscope.tables import materialize

FIRST_DAY = date(2025, 1, 1)
# Seasons turn around south of the tropics and hardly matter between them.
TROPIC = 23.4
# Days after which the last reading's deviation counts for about a third.
FADE_DAYS = 3.0
# With fewer days to learn from, the last daily mean is the forecast.
MIN_TRAINING_DAYS = 100


def _cycle(angle: Column, name: str) -> dict[str, Column]:
    return {f"{name}_cos": F.cos(angle), f"{name}_sin": F.sin(angle)}


def known_before(flat: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per city and day that has an earlier one: ``id``, ``day``, ``temp_mean``, ``previous`` and the features.

    Features come from the city's earlier days and the calendar alone. A city has at most one row a day in its window.
    """
    timed = flat.filter("temp is not null and dt is not null").select("id", "lat", "temp", utc_date("dt").alias("day"),
                                                                       F.unix_seconds("dt").alias("second"))
    days = timed.withColumns(_cycle(F.col("second") * (2 * pi / 86400), "hour")).groupBy("id", "day").agg(
        F.avg("temp").alias("temp_mean"), F.avg("lat").alias("lat"), *[F.avg(c).alias(c) for c in ("hour_cos", "hour_sin")])
    days = days.withColumns(_cycle(F.dayofyear("day") * (2 * pi / 365.25), "year"))
    before = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    traits = ["temp_mean", "hour_cos", "hour_sin", "year_cos", "year_sin"]
    rows = days.select("id", "day", "temp_mean", "year_cos", "year_sin", F.last("day").over(before).alias("last_day"),
                       F.coalesce(F.last("lat", ignorenulls=True).over(before), F.lit(0.0)).alias("lat"),
                       *[F.last(c).over(before).alias(f"last_{c}") for c in traits],
                       *[F.avg(c).over(before).alias(f"usual_{c}") for c in traits]).filter("last_day is not null")
    fade = F.exp(-F.datediff("day", "last_day") / F.lit(FADE_DAYS))
    features = {}
    for trait in traits:
        parts = {"usual": F.col(f"usual_{trait}"), "off": F.col(f"last_{trait}") - F.col(f"usual_{trait}")}
        parts["recent"] = parts["off"] * fade
        if trait.startswith("year"):
            parts["today"] = F.col(trait)
            zones = {"north": F.col("lat") > TROPIC, "south": F.col("lat") < -TROPIC}
            parts = {f"{k}_{zone}": F.when(inside, v).otherwise(0.0) for k, v in parts.items() for zone, inside in zones.items()}
        features |= {f"{trait}_{k}": v for k, v in parts.items()}
    return rows.select("id", "day", "temp_mean", F.col("last_temp_mean").alias("previous"), *[v.alias(k) for k, v in features.items()]), list(features)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute errors of the forecast and of taking the last daily mean instead."""
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("temp_mean")))
    return forecasts.agg(F.count(F.lit(1)).alias("days"), error("forecast").alias("forecast_error"), error("previous").alias("previous_error"))


def next_day_temperature(spark: SparkSession, root: str, path: str | None = None, first_day: date = FIRST_DAY) -> DataFrame:
    """Learn from the days before ``first_day``, forecast every day from then on, and compare with what was measured.

    The fitted model is saved under ``path`` as ``model``, and the mean errors as ``errors``.
    """
    path = path or fresh_dir(spark, "temperature_forecast")
    rows, features = known_before(flat_readings(spark, root))
    rows = materialize(rows, "known_before")
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    past, ahead = vectors.filter(F.col("day") < F.lit(first_day)), vectors.filter(F.col("day") >= F.lit(first_day))
    if past.count() < MIN_TRAINING_DAYS:
        scored = ahead.withColumn("forecast", F.col("previous"))
    else:
        fit = LinearRegression(labelCol="temp_mean", predictionCol="forecast", regParam=0.01, elasticNetParam=0.0).fit(past)
        fit.write().overwrite().save(f"{path}/model")
        scored = LinearRegressionModel.load(f"{path}/model").transform(ahead)
    forecasts = materialize(scored.select("id", "day", "temp_mean", "forecast", "previous"), "forecasts")
    write_overwrite(forecast_errors(forecasts), f"{path}/errors")
    return forecasts.drop("previous")
