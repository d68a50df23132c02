"""Learned models over the fact tables, trained and applied with Spark ML.

* ``climate_clusters``: k-means over per-city climate profiles (temperature, daily range, rain,
  humidity), to group cities of similar observed weather.
* ``forecast_correction``: a regression of the forecast temperature error on slot features, fitted
  on forecast-observation pairs before a cut-off and applied to the pairs after it.
* ``rain_nowcast``: a logistic regression of whether a city's next observation (within six hours)
  is rainy, from the observation at hand and the one before it.

Every feature is a per-row or per-group expression computed by Spark; the fitted pipelines are
saved under a shared folder so a later run can load them and score new rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import time as tm
from stratus.operators import sequences as seq
from stratus.operators import skill

CUTOFF = dt.datetime(2025, 8, 1)  # UTC time that splits training rows (before) from test rows
NOWCAST_HORIZON_SECONDS = 6 * 3600  # the next observation must follow within this time
PROBABILITY_FLOOR = 1e-9  # keep probabilities strictly inside (0, 1)


def _before_cutoff(c: str) -> Column:
    return F.col(c) < F.lit(CUTOFF).cast("timestamp")


def _day_angle(ts: str, offset: str) -> list[Column]:
    """Local time of day as a point on the unit circle (so 23:00 and 01:00 are close)."""
    secs = F.pmod(tm.epoch_seconds(ts) + F.coalesce(F.col(offset), F.lit(0)), F.lit(86400))
    angle = secs * (2 * math.pi / 86400)
    return [F.sin(angle), F.cos(angle)]


def _imputed_features(names: list[str]) -> tuple[Imputer, VectorAssembler]:
    filled = [f"{n}_f" for n in names]
    return (Imputer(inputCols=names, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="features"))


# --- climate groups ---------------------------------------------------------------------------

CLIMATE_FEATURES = ["mean_temp", "mean_daily_range", "rain_share", "mean_humidity"]


def climate_profiles(current: DataFrame) -> DataFrame:
    """Per city id: mean temperature, mean daily temperature range, share of rainy observation
    times and mean humidity.  Aggregates are partial per (id, day) first, so a city with a large
    share of rows is folded by many tasks before the per-city step."""
    rows = current.filter(F.col("id").isNotNull() & F.col("date_unix").isNotNull())
    times = rows.groupBy("id", "date_unix").agg(
        F.bool_or(tm.is_rain("weather_main")).alias("rainy"),
        F.avg("main_temp").alias("t"), F.avg("main_humidity").alias("h"), F.min("name").alias("name"))
    daily = times.groupBy("id", tm.utc_date("date_unix").alias("d")).agg(
        F.sum("t").alias("t_sum"), F.count("t").alias("t_n"),
        (F.max("t") - F.min("t")).alias("range"),
        F.sum(F.col("rainy").cast("int")).alias("rainy"), F.count(F.lit(1)).alias("times"),
        F.sum("h").alias("h_sum"), F.count("h").alias("h_n"), F.min("name").alias("name"))
    return daily.groupBy("id").agg(
        F.min("name").alias("name"),
        (F.sum("t_sum") / F.sum("t_n")).alias("mean_temp"),
        F.avg("range").alias("mean_daily_range"),
        (F.sum("rainy") / F.sum("times")).alias("rain_share"),
        (F.sum("h_sum") / F.sum("h_n")).alias("mean_humidity"),
        F.sum("times").alias("observation_times"))


def climate_clusters(current: DataFrame, k: int = 4, seed: int = 7,
                     model_path: str | None = None) -> DataFrame:
    """Each city id with its climate cluster (0..k-1) and its profile.

    Features are standardised so temperature in degrees and rain as a share weigh alike.  With
    fewer cities than ``k`` every city is its own cluster.
    """
    profiles = climate_profiles(current).filter(F.col("mean_temp").isNotNull()).cache()
    cities = profiles.count()
    k = max(1, min(k, cities))
    imputer, assembler = _imputed_features(CLIMATE_FEATURES)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="scaled", predictionCol="cluster", maxIter=50)
    model = Pipeline(stages=[imputer, assembler, scaler, kmeans]).fit(profiles)
    if model_path:
        model.write().overwrite().save(model_path)
    out = model.transform(profiles).select(
        "id", "name", F.col("cluster").cast("int").alias("cluster"), *CLIMATE_FEATURES, "observation_times")
    return out


# --- forecast correction -----------------------------------------------------------------------

CORRECTION_FEATURES = ["main_temp", "main_feels_like", "main_humidity", "clouds_all", "wind_speed",
                       "precipitation_probability", "lead_hours", "day_sin", "day_cos", "latitude",
                       "longitude", "point_bias", "point_hour_bias"]


def _correction_frame(pairs: DataFrame) -> DataFrame:
    sin, cos = _day_angle("date_unix", "timezone")
    return pairs.select(
        "*",
        (F.col("lead_seconds") / 3600.0).alias("lead_hours"),
        sin.alias("day_sin"), cos.alias("day_cos"),
        F.floor(F.pmod(tm.epoch_seconds("date_unix") + F.coalesce(F.col("timezone"), F.lit(0)),
                       F.lit(86400)) / 10800).cast("int").alias("slot_of_day"),
    )


def point_biases(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean training error per point, and per point and three-hour slot of the local day."""
    by_point = train.groupBy("latitude", "longitude").agg(F.avg("error").alias("point_bias"))
    by_hour = train.groupBy("latitude", "longitude", "slot_of_day").agg(
        F.avg("error").alias("point_hour_bias"))
    return by_point, by_hour


def _with_point_bias(frame: DataFrame, by_point: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Join the bias tables by key.  They hold one row per point (and slot), so they are
    broadcast when their counted size allows: a point holding most slots then stays spread over
    many tasks.  Beyond that size they are shuffled."""
    return (frame.join(by_point, ["latitude", "longitude"], "left")
            .join(by_hour, ["latitude", "longitude", "slot_of_day"], "left"))


def forecast_correction(forecast: DataFrame, current: DataFrame,
                        model_path: str | None = None) -> DataFrame:
    """Test pairs (slot time on or after the cut-off) with the forecast, the observation and the
    corrected forecast.  The model learns the forecast error from training pairs only; test
    observations are never read by the fit."""
    # The trees are fitted on samples drawn by the place of a row, so another order would give another model.
    pairs = _correction_frame(skill.temperature_pairs(forecast, current, by_poll=False))
    pairs = pairs.withColumn("_train", _before_cutoff("date_unix")).cache()
    by_point, by_hour = point_biases(pairs.filter("_train"))
    if model_path:
        # The bias tables are inputs of the fitted model: kept beside it, read back with it.
        by_point.write.mode("overwrite").parquet(f"{model_path}/point_bias")
        by_hour.write.mode("overwrite").parquet(f"{model_path}/point_hour_bias")
        spark = pairs.sparkSession
        by_point = spark.read.parquet(f"{model_path}/point_bias")
        by_hour = spark.read.parquet(f"{model_path}/point_hour_bias")
    frame = _with_point_bias(pairs, by_point, by_hour)
    features = [F.col(c).cast("double").alias(c) for c in CORRECTION_FEATURES]
    frame = frame.select("date_unix", "datetime_extracted", "observed", "error", "_train", *features)
    imputer, assembler = _imputed_features(CORRECTION_FEATURES)
    gbt = GBTRegressor(featuresCol="features", labelCol="error", predictionCol="predicted_error",
                       maxDepth=4, maxIter=40, stepSize=0.1, subsamplingRate=0.8, seed=3)
    model = Pipeline(stages=[imputer, assembler, gbt]).fit(frame.filter("_train"))
    if model_path:
        model.write().overwrite().save(f"{model_path}/pipeline")
    scored = model.transform(frame.filter(~F.col("_train")))
    return scored.select(
        "latitude", "longitude", "date_unix", "datetime_extracted",
        F.col("main_temp").alias("forecast_temp"), F.col("observed").alias("observed_temp"),
        (F.col("main_temp") - F.col("predicted_error")).alias("corrected_temp"))


# --- rain nowcast ------------------------------------------------------------------------------

NOWCAST_FEATURES = ["rainy_now", "rainy_before", "humidity", "clouds", "pressure", "pressure_change",
                    "temp", "temp_change", "wind", "visibility", "hours_since_previous", "day_sin",
                    "day_cos"]


def observation_times(current: DataFrame) -> DataFrame:
    """One row per (id, date_unix), both present: rainy if any condition row is rain, with the
    poll's measurements averaged over its rows."""
    rows = current.filter(F.col("id").isNotNull() & F.col("date_unix").isNotNull())
    return rows.groupBy("id", "date_unix").agg(
        F.bool_or(tm.is_rain("weather_main")).alias("rainy"),
        F.avg("main_humidity").alias("humidity"), F.avg("clouds_all").alias("clouds"),
        F.avg("main_pressure").alias("pressure"), F.avg("main_temp").alias("temp"),
        F.avg("wind_speed").alias("wind"), F.avg("visibility").alias("visibility"),
        F.max("timezone").alias("timezone"))


def nowcast_examples(current: DataFrame) -> DataFrame:
    """Observation times whose next time at the same id follows within the horizon, with the
    label (the next time is rainy) and features from this time and the one before."""
    times = observation_times(current)
    bucket = seq.day_bucket(F.col("date_unix"))
    t = seq.with_next(times, ["id"], ["date_unix"], ["date_unix", "rainy"], bucket)
    t = seq.with_previous(t, ["id"], ["date_unix"], ["date_unix", "rainy", "pressure", "temp"], bucket)
    gap = tm.seconds_between("next_date_unix", "date_unix")
    sin, cos = _day_angle("date_unix", "timezone")
    return t.filter(F.col("next_date_unix").isNotNull() & (gap <= NOWCAST_HORIZON_SECONDS)).select(
        "id", "date_unix", F.col("next_rainy").alias("label"),
        F.col("rainy").cast("double").alias("rainy_now"),
        F.col("prev_rainy").cast("double").alias("rainy_before"),
        F.col("humidity").cast("double").alias("humidity"), F.col("clouds").cast("double").alias("clouds"),
        F.col("pressure").cast("double").alias("pressure"),
        (F.col("pressure") - F.col("prev_pressure")).cast("double").alias("pressure_change"),
        F.col("temp").cast("double").alias("temp"),
        (F.col("temp") - F.col("prev_temp")).cast("double").alias("temp_change"),
        F.col("wind").cast("double").alias("wind"), F.col("visibility").cast("double").alias("visibility"),
        (tm.seconds_between("date_unix", "prev_date_unix") / 3600.0).cast("double").alias("hours_since_previous"),
        sin.alias("day_sin"), cos.alias("day_cos"),
    )


def rain_nowcast(current: DataFrame, model_path: str | None = None) -> DataFrame:
    """Test examples (on or after the cut-off) with the label and the predicted chance of rain."""
    ex = nowcast_examples(current).withColumn("_train", _before_cutoff("date_unix")).cache()
    imputer, assembler = _imputed_features(NOWCAST_FEATURES)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="scaled", labelCol="y", regParam=0.01, maxIter=100)
    train = ex.filter("_train").withColumn("y", F.col("label").cast("double"))
    model = Pipeline(stages=[imputer, assembler, scaler, lr]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(ex.filter(~F.col("_train")))
    p = vector_to_array("probability")[1]
    return scored.select("id", "date_unix", "label",
                         F.least(F.greatest(p, F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR))
                         .alias("probability"))


def load_model(path: str) -> PipelineModel:
    """A pipeline saved by one of the jobs above, ready to ``transform`` new rows."""
    return PipelineModel.load(path)
