"""Jobs that fit and apply the learned models, saving each fitted model in the job's workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import models
from stratus.session import checkpoint_root, ensure_utc
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table


def _workspace(spark: SparkSession, job: str) -> Workspace:
    ensure_utc(spark)
    checkpoint_root(spark)
    return Workspace.create(spark, job)


def run_climate_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ids grouped by observed climate; the fitted pipeline is kept for new profiles."""
    ws = _workspace(spark, "climate_kmeans")
    return models.climate_clusters(read_table(spark, tables_dir, "current_weather"),
                                   model_path=ws.path("models", "climate_kmeans"))


def run_forecast_correction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast temperatures after the cut-off, corrected by a model fitted on earlier pairs."""
    ws = _workspace(spark, "forecast_correction_model")
    return models.forecast_correction(read_table(spark, tables_dir, "forecast_weather"),
                                      read_table(spark, tables_dir, "current_weather"),
                                      model_path=ws.path("models", "forecast_correction"))


def run_rain_nowcast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each city's next observation is rainy, for observations after the cut-off."""
    ws = _workspace(spark, "rain_nowcast_model")
    return models.rain_nowcast(read_table(spark, tables_dir, "current_weather"),
                               model_path=ws.path("models", "rain_nowcast"))
